"""Queries for traffic growth and its uncertainty."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyway.functions.dates import QuarterScheme
from tallyway.functions.day_types import MON_FRI, WORKDAY
from tallyway.network import Network
from tallyway.operators import indices, reports, scenarios, trends, volume
from tallyway.plans.monthly import annual_comparison, quarterly_comparison
from tallyway.settings import DEFAULT_SETTINGS, Settings

CUTOFFS = (
    datetime.date(2013, 1, 1),
    datetime.date(2013, 7, 1),
    datetime.date(2014, 1, 1),
)


def monthly_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute network-wide growth per month, with a margin of two standard errors."""
    return trends.monthly_trend(Network(spark, input_dir, settings).comparison)


def quarterly_trend(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quarters: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compare network-wide quarterly traffic with the same months of the previous year."""
    network = Network(spark, input_dir, settings)
    return trends.quarterly_trend(network.comparison, network.day_counts, quarters)


def annual_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute network-wide growth per year, with its standard error."""
    return trends.annual_trend(Network(spark, input_dir, settings).comparison)


def summer_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute network-wide growth per year using only the summer months."""
    return trends.season_trend(
        Network(spark, input_dir, settings).comparison, trends.SUMMER_MONTHS
    )


def winter_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute network-wide growth per year using only the winter months."""
    return trends.season_trend(
        Network(spark, input_dir, settings).comparison, trends.WINTER_MONTHS
    )


def site_growth(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    since: int = reports.GROWTH_SINCE,
    day_type: str = WORKDAY,
    site: str | None = None,
) -> DataFrame:
    """Compute each site's monthly growth relative to the same month of year `since`, optionally for one `site`."""
    counts = Network(spark, input_dir, settings).monthly_counts
    return reports.site_growth(
        counts if site is None else counts.filter(counts.site_id == site),
        since,
        day_type,
    )


def month_snapshot(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    year: int = reports.SNAPSHOT_YEAR,
    month: int = reports.SNAPSHOT_MONTH,
    day_type: str = MON_FRI,
) -> DataFrame:
    """Return each registered site's display name and traffic change for one reporting month."""
    network = Network(spark, input_dir, settings)
    return reports.month_snapshot(
        network.comparison, network.input("sites"), year, month, day_type
    )


def quarterly_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute year-over-year growth per quarter as the mean of per-site growth."""
    return reports.quarterly_growth(quarterly_comparison(spark, input_dir, settings))


def calendar_quarter_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute growth per standard calendar quarter, for comparison with other quarterly statistics."""
    site_quarters = quarterly_comparison(
        spark, input_dir, settings, QuarterScheme.CALENDAR
    )
    return reports.mean_site_growth(site_quarters, ["year", "quarter"])


def annual_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute annual growth as the mean of per-site growth. Also valid for partial years."""
    return reports.annual_growth(annual_comparison(spark, input_dir, settings))


def growth_ranking(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all sites by annual growth, for each comparison basis and day type."""
    network = Network(spark, input_dir, settings)
    site_years = trends.annual_comparison(network.comparison, network.day_counts)
    return indices.growth_ranking(site_years, network.input("sites"))


def chained_traffic_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chain the annual growth rates into a long-run index (base year = 100)."""
    return indices.chained_traffic_index(
        annual_trend(spark, input_dir, settings), settings.base_year
    )


def correction_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how merging split sites and shifting mislabelled series affect annual growth."""
    network = Network(spark, input_dir, settings).by_site()
    splits = network.input("site_splits")
    shifts = network.input("site_shifts")
    n_tasks = network.tasks("monthly_records")
    return scenarios.correction_impact(
        network.monthly_values, network.day_counts, splits, shifts, settings, n_tasks
    )


def trend_as_of(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: tuple[datetime.date, ...] = CUTOFFS,
) -> DataFrame:
    """Compute point-in-time annual growth as of each cutoff date, excluding later revisions."""
    network = Network(spark, input_dir, settings)
    records = network.input("monthly_records")
    splits = network.input("site_splits")
    return scenarios.trend_as_of(records, network.day_counts, splits, cutoffs, settings)


def trend_from_daily_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute monthly growth from the daily counts and compare it with growth from the published values."""
    network = Network(spark, input_dir, settings).by_site()
    measured = reports.monthly_adt(network.daily_counts, network.calendar)
    splits = network.input("site_splits")
    published = network.monthly_values
    n_tasks = network.tasks("monthly_records")
    return scenarios.trend_from_daily_counts(
        measured, published, network.day_counts, splits, settings, n_tasks
    )


def explain_volume_change(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each month's year-over-year volume change into growth, split, calendar and coverage effects."""
    network = Network(spark, input_dir, settings)
    return volume.explain_volume_change(
        network.monthly_counts, network.comparison, network.day_counts
    )
