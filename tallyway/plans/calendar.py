"""Queries for holidays and day types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.network import Network
from tallyway.operators import calendars
from tallyway.settings import DEFAULT_SETTINGS, Settings


def holiday_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each year's fixed-date and Easter-based public holidays."""
    return Network(spark, input_dir, settings).holidays


def calendar_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every date with its weekday and day type. Holidays are treated as Sundays."""
    return Network(spark, input_dir, settings).calendar


def calendar_listing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every date with its weekday and holiday name, if any."""
    network = Network(spark, input_dir, settings)
    return calendars.calendar_listing(network.dates, network.holidays)


def day_counts_wide(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of days in each month, with one column per day type."""
    return calendars.day_counts_wide(Network(spark, input_dir, settings).calendar)


def day_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of days per month and day type, used as the weights in all day-weighted means."""
    return Network(spark, input_dir, settings).day_counts
