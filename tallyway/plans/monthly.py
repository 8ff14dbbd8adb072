"""Queries that clean, correct, compare and aggregate the published monthly values per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.functions.dates import QuarterScheme
from tallyway.network import Network
from tallyway.operators import comparison, indices, repairs, trends
from tallyway.settings import DEFAULT_SETTINGS, Settings


def monthly_values(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one published average daily traffic value per site, month and day type."""
    return Network(spark, input_dir, settings).monthly_values


def monthly_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly values with a single workday series spanning the change in day-type definitions."""
    return Network(spark, input_dir, settings).monthly_counts


def shift_site_months(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Shift mislabelled monthly values to their correct months."""
    network = Network(spark, input_dir, settings)
    return repairs.shift_site_months(
        network.monthly_values, network.input("site_shifts")
    )


def compare_previous_year(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each site's monthly traffic with the same month of the previous year."""
    return comparison.compare_previous_year(
        Network(spark, input_dir, settings).monthly_counts
    )


def compare_base_year(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each site's monthly traffic with the same month of the base year."""
    counts = Network(spark, input_dir, settings).monthly_counts
    return comparison.compare_base_year(counts, settings.base_year)


def monthly_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the previous-year and base-year comparisons, with split-off counters merged into their original site."""
    return Network(spark, input_dir, settings).comparison


def seasonal_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ratio of each month's traffic to the site's average for that year."""
    network = Network(spark, input_dir, settings)
    return indices.seasonal_index(network.monthly_counts, network.day_counts)


def quarterly_level(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quarters: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compute average daily traffic per site and quarter, as unweighted and day-weighted means."""
    network = Network(spark, input_dir, settings)
    return trends.quarterly_level(network.monthly_counts, network.day_counts, quarters)


def annual_level(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average daily traffic per site and year, as unweighted and day-weighted means."""
    network = Network(spark, input_dir, settings)
    return trends.annual_level(network.monthly_counts, network.day_counts)


def quarterly_comparison(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quarters: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compare each site's quarterly traffic with the same months of the previous year."""
    network = Network(spark, input_dir, settings)
    return trends.quarterly_comparison(network.comparison, network.day_counts, quarters)


def annual_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each site's annual traffic with the same months of the previous year and of the base year."""
    network = Network(spark, input_dir, settings)
    return trends.annual_comparison(network.comparison, network.day_counts)
