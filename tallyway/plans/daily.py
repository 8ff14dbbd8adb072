"""Queries for daily counts, weather and the metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.network import Network
from tallyway.operators import (
    calendars,
    cleaning,
    profiles,
    reports,
    series,
    sketches,
    weather,
)
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.tables import read_input


def daily_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest version of the measured count for each site and date, unless it was withdrawn."""
    return Network(spark, input_dir).daily_counts


def weather_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weather site's readings, which are used for the whole network."""
    return Network(spark, input_dir, settings).weather


def consensus_weather(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily weather as the mode across all sites, including dates missing from the weather site."""
    return weather.consensus_weather(
        Network(spark, input_dir, settings).newest_days, settings.weather_site
    )


def daily_wide(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    how: str = "inner",
) -> DataFrame:
    """Join daily counts with the calendar and weather. Use `how='left'` to keep dates without weather data."""
    network = Network(spark, input_dir, settings)
    return reports.daily_wide(
        network.daily_counts, network.weather, network.calendar, how
    )


def weather_response(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how traffic varies with temperature, rain and snow, relative to each site's baseline."""
    network = Network(spark, input_dir, settings)
    return weather.weather_response(
        network.daily_counts, network.weather, network.calendar
    )


def holiday_effect(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each holiday's effect on traffic, relative to the same weekday in the surrounding weeks."""
    network = Network(spark, input_dir, settings)
    date_roles = profiles.holiday_roles(
        calendars.calendar_listing(network.dates, network.holidays)
    )
    records = cleaning.filter_records_by_date(
        network.input("daily_records"), date_roles
    )
    return profiles.holiday_effect(cleaning.daily_counts(records), date_roles)


def site_traffic_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each site's weekday and month factors, which distinguish commuter routes from leisure routes."""
    network = Network(spark, input_dir, settings)
    return profiles.site_traffic_profile(
        network.daily_counts, network.calendar, network.holidays
    )


def direction_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each site's traffic share by direction and identify the busier direction."""
    return profiles.direction_balance(
        daily_counts(spark, input_dir), read_input(spark, input_dir, "sites")
    )


def rolling_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each site's daily series with trailing weekly and yearly means and a year-to-date total."""
    return series.rolling_traffic(Network(spark, input_dir).by_site().daily_counts)


def peak_days(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 10,
) -> DataFrame:
    """Return the busiest days per site and year, with their day type and weather."""
    network = Network(spark, input_dir, settings)
    return series.peak_days(
        network.daily_counts, network.weather, network.calendar, top
    )


def expand_short_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each site's annual average daily traffic, even if only a few days were measured."""
    return series.expand_short_counts(daily_counts(spark, input_dir))


def backtest_short_counts(
    spark: SparkSession, input_dir: str, lengths: tuple[int, ...] = (1, 7, 14, 28)
) -> DataFrame:
    """Backtest the accuracy of annual estimates from temporary counters, by count duration and month."""
    return series.backtest_short_counts(daily_counts(spark, input_dir), lengths)


def approx_daily_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quantiles of daily traffic across all sites, per month and day type."""
    network = Network(spark, input_dir, settings)
    return sketches.approx_daily_quantiles(network.daily_counts, network.calendar)


def approx_active_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct sites and site-days with measurements, without cleaning the records."""
    return sketches.approx_active_sites(read_input(spark, input_dir, "daily_records"))
