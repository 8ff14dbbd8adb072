"""Traffic levels and growth by month, quarter, year and season.

No metric requires a complete period: missing months are ignored. Columns ending in `_se` hold
one standard error and those ending in `_2se` hold two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.dates import QuarterScheme
from tallyway.functions.stats import standard_error, weighted_mean
from tallyway.operators.calendars import attach_base_weights, attach_day_weights
from tallyway.operators.comparison import PREV_YEAR, base_year_of_row

# April and September belong to both seasons.
SUMMER_MONTHS = (4, 5, 6, 7, 8, 9)
WINTER_MONTHS = (1, 2, 3, 4, 9, 10, 11, 12)

MONTHLY_TREND_KEY = ("basis", "year", "month", "day_type")
ANNUAL_TREND_KEY = ("basis", "year", "day_type")


def monthly_change() -> list[Column]:
    """Return aggregate expressions for the mean percent change and twice its standard error."""
    return [
        (100 * F.avg("change")).alias("change_pct"),
        (200 * standard_error("change")).alias("change_2se_pct"),
    ]


def annual_change() -> list[Column]:
    """Return aggregate expressions for the mean percent change and its standard error."""
    return [
        (100 * F.avg("change")).alias("change_pct"),
        (100 * standard_error("change")).alias("change_se_pct"),
    ]


def monthly_trend(comparison: DataFrame) -> DataFrame:
    """Compute network-wide growth per month, weighting sites equally regardless of volume."""
    return comparison.groupBy(*MONTHLY_TREND_KEY).agg(*monthly_change())


def annual_trend(comparison: DataFrame) -> DataFrame:
    """Compute network-wide growth per year, weighting site-months equally."""
    return comparison.groupBy(*ANNUAL_TREND_KEY).agg(*annual_change())


def season_trend(comparison: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute `annual_trend` using only the given months of each year."""
    return annual_trend(comparison.filter(F.col("month").isin(*months)))


def quarterly_level(
    counts: DataFrame,
    day_counts: DataFrame,
    quarter_scheme: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compute average daily traffic per site and quarter, as unweighted and day-weighted means."""
    return (
        attach_day_weights(counts, day_counts)
        .groupBy("year", quarter_scheme.column(), "site_id", "day_type")
        .agg(
            F.avg("adt").alias("adt_mean"),
            (2 * standard_error("adt")).alias("adt_2se"),
            weighted_mean("adt", "n_days").alias("adt_weighted"),
        )
    )


def annual_level(counts: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Compute average daily traffic per site and year, as unweighted and day-weighted means."""
    return (
        attach_day_weights(counts, day_counts)
        .groupBy("year", "day_type", "site_id")
        .agg(
            F.avg("adt").alias("adt_mean"),
            standard_error("adt").alias("adt_se"),
            weighted_mean("adt", "n_days").alias("adt_weighted"),
        )
    )


def quarterly_comparison(
    comparison: DataFrame,
    day_counts: DataFrame,
    quarter_scheme: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compare each site's quarterly traffic with the same months of the previous year."""
    return _compare_quarters(
        comparison, day_counts, quarter_scheme, ["site_id", "day_type"]
    )


def quarterly_trend(
    comparison: DataFrame,
    day_counts: DataFrame,
    quarter_scheme: QuarterScheme = QuarterScheme.UNEVEN,
) -> DataFrame:
    """Compute `quarterly_comparison` for the whole network by pooling all site-months."""
    return _compare_quarters(comparison, day_counts, quarter_scheme, ["day_type"])


def annual_comparison(comparison: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Compare each site's annual traffic with its baseline, using only months present in both years."""
    return (
        _with_both_weights(comparison, day_counts)
        .groupBy("basis", "year", "site_id", "day_type")
        .agg(
            F.avg("adt").alias("adt_mean"),
            standard_error("adt").alias("adt_se"),
            F.avg("base_adt").alias("base_mean"),
            weighted_mean("adt", "n_days").alias("adt_weighted"),
            weighted_mean("base_adt", "base_n_days").alias("base_weighted"),
        )
    )


def _with_both_weights(comparison: DataFrame, day_counts: DataFrame) -> DataFrame:
    weighted = attach_day_weights(comparison, day_counts).withColumn(
        "base_year", base_year_of_row()
    )
    return attach_base_weights(weighted, day_counts)


def _compare_quarters(
    comparison: DataFrame,
    day_counts: DataFrame,
    quarter_scheme: QuarterScheme,
    group_cols: Sequence[str],
) -> DataFrame:
    return (
        _with_both_weights(comparison.filter(F.col("basis") == PREV_YEAR), day_counts)
        .withColumn("ratio", F.try_divide("adt", "base_adt"))
        .groupBy("basis", "year", quarter_scheme.column(), *group_cols)
        .agg(
            F.avg("adt").alias("adt_mean"),
            F.avg("base_adt").alias("base_mean"),
            F.avg("ratio").alias("ratio_mean"),
            (2 * standard_error("ratio")).alias("ratio_2se"),
            weighted_mean("adt", "n_days").alias("adt_weighted"),
            weighted_mean("base_adt", "base_n_days").alias("base_weighted"),
        )
    )
