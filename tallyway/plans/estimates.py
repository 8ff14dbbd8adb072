"""Queries that fit a model to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.models import (
    bootstrap,
    clusters,
    faults,
    forecast,
    imputation,
    neighbours,
    network_index,
    robust_trend,
    saturdays,
    series_trends,
    split_proposals,
    weather,
)
from tallyway.network import Network
from tallyway.operators.calendars import distinct_years
from tallyway.operators.profiles import profile_vectors
from tallyway.plans.daily import site_traffic_profile
from tallyway.session import checkpoint
from tallyway.settings import DEFAULT_SETTINGS, Settings


def fit_network_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a monthly traffic index that is robust to site openings, closures and missing months."""
    counts = Network(spark, input_dir, settings).monthly_counts
    return network_index.fit_network_index(counts, settings.base_year)


def robust_monthly_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate network-wide monthly growth, limiting the influence of outliers from faulty counters."""
    return robust_trend.robust_monthly_trend(
        Network(spark, input_dir, settings).comparison
    )


def bootstrap_annual_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate annual growth with a 95% confidence interval that accounts for within-site correlation."""
    return bootstrap.bootstrap_annual_trend(
        Network(spark, input_dir, settings).comparison
    )


def similar_sites(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 5,
) -> DataFrame:
    """Find each site's `k` nearest neighbours by weekly and seasonal profile, for use as control counters."""
    return neighbours.similar_sites(
        profile_vectors(site_traffic_profile(spark, input_dir, settings)), k
    )


def cluster_site_profiles(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 4,
) -> DataFrame:
    """Cluster sites into `k` traffic types, such as commuter and leisure routes."""
    return clusters.cluster_site_profiles(
        profile_vectors(site_traffic_profile(spark, input_dir, settings)), k
    )


def fit_weather_sensitivity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the sensitivity of each site's traffic to temperature, rain, snow and day type."""
    network = Network(spark, input_dir, settings)
    return weather.fit_weather_sensitivity(
        network.daily_counts, network.weather, network.calendar
    )


def weather_adjusted_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate traffic growth, controlling for weather effects such as a warm or wet year."""
    network = Network(spark, input_dir, settings)
    return weather.weather_adjusted_growth(
        network.daily_counts, network.weather, network.calendar, settings.base_year
    )


def impute_missing_days(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute counts for days lost to outages, and for holdout days used to evaluate accuracy."""
    network = Network(spark, input_dir, settings)
    return imputation.impute_missing_days(
        network.daily_counts, network.weather, network.calendar
    )


def complete_daily_counts(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_silent_years: int = 10,
) -> DataFrame:
    """Return each site's daily series with outages filled by imputed counts, for computing annual totals.

    Covers all years in the data. A gap spanning more than `max_silent_years` full years is treated as a closure
    or a mistyped year rather than an outage: the days on both sides are kept, but the gap is not imputed.
    """
    network = Network(spark, input_dir, settings)
    daily = checkpoint(network.daily_counts)
    calendar = network.calendar_of(distinct_years(daily, bridge=max_silent_years))
    return imputation.complete_daily_counts(
        daily, network.weather, calendar, max_silent_years
    )


def predict_daily_counts(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    year: int = 2013,
) -> DataFrame:
    """Predict each site's daily counts for `year` from earlier years, and return them with the actual counts."""
    network = Network(spark, input_dir, settings)
    return forecast.predict_daily_counts(
        network.daily_counts, network.weather, network.calendar, year
    )


def forecast_monthly_adt(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    year: int = 2013,
) -> DataFrame:
    """Forecast each site's monthly traffic for `year` from earlier years, and return it with the published values."""
    return forecast.forecast_monthly_adt(
        Network(spark, input_dir, settings).monthly_counts, year
    )


def diagnose_counter_faults(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect counter faults (stuck values, partial failures, spikes, drift) and real level shifts in all years."""
    network = Network(spark, input_dir, settings).by_site()
    daily = checkpoint(network.daily_counts)
    n_tasks = network.tasks("daily_records")
    return faults.diagnose_counter_faults(
        daily, network.weather, network.calendar_of(distinct_years(daily)), n_tasks
    )


def propose_site_splits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose missing split rules by finding new counters that offset a sustained drop at an existing site."""
    network = Network(spark, input_dir, settings)
    return split_proposals.propose_site_splits(
        network.comparison,
        network.monthly_counts,
        network.daily_counts,
        network.input("site_splits"),
    )


def decompose_monthly_traffic(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each site's smoothed trend, seasonal component and seasonally adjusted monthly traffic."""
    return series_trends.decompose_monthly_traffic(
        Network(spark, input_dir, settings).monthly_counts
    )


def site_trend_significance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each site for a monotonic trend, reporting its slope and significance adjusted for multiple testing."""
    return series_trends.site_trend_significance(
        Network(spark, input_dir, settings).monthly_counts
    )


def recover_legacy_day_types(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    hide_one_in: int = 4,
) -> DataFrame:
    """Estimate Monday-to-Friday and Saturday traffic for legacy years, whose weekday value combines both.

    Published Saturday values are held out for one in `hide_one_in` site-years to measure the estimation error.
    Pass 0 to disable the holdout.
    """
    network = Network(spark, input_dir, settings)
    return saturdays.recover_legacy_day_types(
        network.monthly_values, network.day_counts, settings.legacy_until, hide_one_in
    )
