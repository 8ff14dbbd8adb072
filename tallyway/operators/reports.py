"""Control reports and the wide daily table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.dates import month_label, year_and_month
from tallyway.functions.day_types import MON_FRI, WORKDAY, day_type_order
from tallyway.functions.stats import relative_change, rounded_quotient
from tallyway.operators.calendars import attach_day_types
from tallyway.operators.cleaning import MONTHLY_KEY
from tallyway.operators.comparison import compare_base_year
from tallyway.sources.schemas import COUNT_COLUMNS, WEATHER_COLUMNS

# Default periods for the control reports.
GROWTH_SINCE = 2002
SNAPSHOT_YEAR = 2012
SNAPSHOT_MONTH = 10


def monthly_adt(
    daily: DataFrame, calendar: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute average daily traffic per monthly key, returning `n_days, sum_total, adt` and any `extra_aggs`."""
    return (
        attach_day_types(daily, calendar)
        .groupBy("site_id", *year_and_month(), "day_type")
        .agg(
            F.count("*").alias("n_days"), F.sum("total").alias("sum_total"), *extra_aggs
        )
        .withColumn("adt", rounded_quotient(F.col("sum_total"), F.col("n_days")))
    )


def filter_reconcilable(
    counts: DataFrame, daily: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Filter monthly counts to the months and day types with daily data, since only those can be reconciled."""
    daily_periods = attach_day_types(daily, calendar).select(
        *year_and_month(), "day_type"
    )
    return counts.join(
        F.broadcast(daily_periods.distinct()),
        ["year", "month", "day_type"],
        "left_semi",
    )


def reconcile_monthly(
    daily: DataFrame, calendar: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compare each published monthly value with the one recomputed from the daily counts."""
    return (
        monthly_adt(daily, calendar)
        .withColumnRenamed("adt", "computed_adt")
        .join(counts, list(MONTHLY_KEY))
        .select(
            "site_id",
            month_label().alias("year_month"),
            "day_type",
            "computed_adt",
            "adt",
            F.expr("computed_adt - adt AS diff"),
        )
        .orderBy("site_id", "year_month")
    )


def site_growth(
    counts: DataFrame, base_year: int, day_type: str = WORKDAY
) -> DataFrame:
    """Compare each site's months after `base_year` with the same month of that year, without merging split sites."""
    series = counts.filter(
        (F.col("day_type") == day_type) & (F.col("year") >= base_year)
    )
    return (
        compare_base_year(series, base_year)
        .filter(F.col("year") > base_year)
        .selectExpr(
            "site_id",
            "make_date(year, month, 1) AS date",
            "adt",
            f"make_date({base_year}, month, 1) AS base_date",
            "base_adt",
            "change * 100 AS growth_pct",
        )
        .orderBy("site_id", "date")
    )


def month_snapshot(
    comparison: DataFrame,
    sites: DataFrame,
    year: int,
    month: int,
    day_type: str = MON_FRI,
) -> DataFrame:
    """Return one month's comparison rows for the registered sites, with their display names."""
    snapshot_filter = (
        (F.col("year") == year)
        & (F.col("month") == month)
        & (F.col("day_type") == day_type)
    )
    return (
        comparison.filter(snapshot_filter)
        .join(sites, "site_id")
        .select("name", *comparison.columns)
    )


def mean_site_growth(comparison: DataFrame, period: Sequence[str]) -> DataFrame:
    """Return `n_sites` and mean site growth in percent per period, both month-weighted and day-weighted."""
    return comparison.groupBy("basis", *period, "day_type").agg(
        F.count("*").alias("n_sites"),
        F.avg(100 * relative_change("adt_mean", "base_mean")).alias("rel_month"),
        F.avg(100 * relative_change("adt_weighted", "base_weighted")).alias("rel_day"),
    )


def quarterly_growth(quarterly_comparison: DataFrame) -> DataFrame:
    """Return growth per quarter, weighting sites equally regardless of how many months they have."""
    return _growth_report(quarterly_comparison, ["year", "quarter"])


def annual_growth(annual_comparison: DataFrame) -> DataFrame:
    """Return growth per year, weighting sites equally. Also valid for partial years."""
    return _growth_report(annual_comparison, ["year"])


def daily_wide(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich daily counts with their day type and the network-wide weather.

    Dates without weather are dropped for every site, unless `how` is 'left'. Weather is joined to the
    calendar first, so the calendar bounds the size of the broadcast.
    """
    return attach_day_types(daily, calendar.join(weather, "date", how)).select(
        *year_and_month(),
        F.dayofmonth("date").alias("day"),
        "site_id",
        *COUNT_COLUMNS,
        "day_type",
        "weekday",
        "date",
        *WEATHER_COLUMNS,
    )


def _growth_report(comparison: DataFrame, period: Sequence[str]) -> DataFrame:
    return (
        mean_site_growth(comparison, period)
        .drop("n_sites")
        .orderBy("basis", *period, day_type_order())
    )
