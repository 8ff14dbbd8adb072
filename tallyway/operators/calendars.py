"""Holidays, the day-type calendar, and the day counts used to weight monthly values.

A calendar covers any subset of the years 1 to 9999, so it has fewer than four million dates. Its size and that of
its derived tables are independent of the number of sites, so the `attach_*` functions can safely broadcast them.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.dates import easter_sunday, try_make_date, year_and_month
from tallyway.functions.day_types import (
    CALENDAR_TYPES,
    MON_FRI,
    SAT,
    SUN_HOLIDAY,
    WORKDAY,
)


def distinct_years(df: DataFrame, bridge: int = 0) -> list[int]:
    """Return the sorted distinct years of the `date` column, filling gaps of at most `bridge` years."""
    years = sorted(df.agg(F.collect_set(F.year("date"))).first()[0])
    gaps = (range(prev_year + 1, next_year) for prev_year, next_year in pairwise(years))
    return sorted(years + [year for gap in gaps if len(gap) <= bridge for year in gap])


def holiday_table(rules: DataFrame, years: Iterable[int]) -> DataFrame:
    """Apply each holiday rule to each year: `year, rule_order, date, name`.

    A rule is either an offset from Easter Sunday or a fixed month and day. A fixed date that does
    not exist in a year, such as 29 February, produces no row for that year.
    """
    movable_date = F.date_add(easter_sunday(), "easter_offset")
    date = F.when(F.col("easter_offset").isNotNull(), movable_date).otherwise(
        try_make_date()
    )
    return (
        rules.select("*", _explode_years(years))
        .select("year", "rule_order", date.alias("date"), "name")
        .filter("date IS NOT NULL")
    )


def date_spine(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Generate `date, weekday` (Monday is 0) for every date in `years`, which need not be consecutive."""
    day_offsets = "explode(sequence(0, dayofyear(make_date(year, 12, 31)) - 1)) AS days"
    return (
        spark.range(1, numPartitions=1)
        .select(_explode_years(years))
        .selectExpr("year", day_offsets)
        .selectExpr(
            "date_add(make_date(year, 1, 1), days) AS date", "weekday(date) AS weekday"
        )
    )


def classify_weekdays(dates: DataFrame) -> DataFrame:
    """Add `day_type` based on the weekday alone, ignoring holidays."""
    day_type_expr = f"CASE weekday WHEN 6 THEN '{SUN_HOLIDAY}' WHEN 5 THEN '{SAT}' ELSE '{MON_FRI}' END"
    return dates.withColumn("day_type", F.expr(day_type_expr))


def apply_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Classify every holiday as `sun_holiday`, even on a Saturday: `date, weekday, day_type`."""
    holiday_dates = holidays.selectExpr(
        "date", f"'{SUN_HOLIDAY}' AS holiday_type"
    ).distinct()
    return days.join(holiday_dates, "date", "left").selectExpr(
        "date", "weekday", "coalesce(holiday_type, day_type) AS day_type"
    )


def calendar_listing(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add holiday names: `date, holiday, weekday`. If rules share a date, use the highest `rule_order`."""
    holiday_names = holidays.groupBy("date").agg(
        F.max_by("name", "rule_order").alias("holiday")
    )
    return dates.join(holiday_names, "date", "left").select(
        "date", "holiday", "weekday"
    )


def day_counts_wide(calendar: DataFrame) -> DataFrame:
    """Count days per month, with one column per day type plus `total_days`."""
    return calendar.groupBy(*year_and_month()).agg(
        *(
            F.expr(f"count_if(day_type = '{day_type}') AS {day_type}")
            for day_type in CALENDAR_TYPES
        ),
        F.expr("count(*) AS total_days"),
    )


def day_counts(calendar: DataFrame) -> DataFrame:
    """Each month's number of days by type, workdays included: `year, month, day_type, n_days`."""
    day_types_expr = (
        f"if(day_type = '{SUN_HOLIDAY}', array(day_type), array(day_type, '{WORKDAY}'))"
    )
    return (
        calendar.select(
            *year_and_month(), F.expr(f"explode({day_types_expr}) AS day_type")
        )
        .groupBy("year", "month", "day_type")
        .agg(F.expr("count(*) AS n_days"))
    )


def attach_day_types(
    daily: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `weekday` and `day_type` by date. An inner join leaves out dates beyond the calendar."""
    return daily.join(F.broadcast(calendar), "date", how)


def attach_day_weights(
    monthly: DataFrame, weights: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `n_days`, the number of calendar days (not measured days) for the row's month and day type."""
    return monthly.join(F.broadcast(weights), ["year", "month", "day_type"], how)


def attach_base_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `base_n_days`, the number of calendar days for the row's month and day type in its `base_year`."""
    base_weights = weights.withColumnsRenamed(
        {"year": "base_year", "n_days": "base_n_days"}
    )
    return df.join(F.broadcast(base_weights), ["base_year", "month", "day_type"])


def _explode_years(years: Iterable[int]) -> Column:
    years = sorted(set(years))
    if years and not datetime.MINYEAR <= years[0] <= years[-1] <= datetime.MAXYEAR:
        raise ValueError(
            f"a calendar covers years from 1 to 9999, not {years[0]} to {years[-1]}"
        )
    return F.explode(
        F.expr(f"array({', '.join(map(str, years))})").cast("array<int>")
    ).alias("year")
