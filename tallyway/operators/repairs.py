"""Corrections that make the monthly series comparable over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month, split_epoch_month
from tallyway.functions.day_types import DAY_TYPES, MON_FRI, SAT, WORKDAY
from tallyway.functions.stats import rounded_quotient
from tallyway.operators.calendars import attach_day_weights
from tallyway.operators.cleaning import (
    MONTHLY_COLUMNS,
    MONTHLY_KEY,
    clean_months_by_site,
)
from tallyway.operators.placement import by_site
from tallyway.operators.versions import keep_latest


def harmonise_day_types(values: DataFrame, legacy_until: int) -> DataFrame:
    """Relabel `mon_fri` as `workday` and drop `sat` up to `legacy_until`, when the weekday value included Saturdays."""
    is_legacy = f"year <= {legacy_until}"
    return values.filter(f"NOT ({is_legacy} AND day_type = '{SAT}')").withColumn(
        "day_type",
        F.expr(f"if({is_legacy} AND day_type = '{MON_FRI}', '{WORKDAY}', day_type)"),
    )


def derive_workdays(
    values: DataFrame, day_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `workday` row, the day-weighted mean of `mon_fri` and `sat`, to each site-month that has either.

    Each site-month is pivoted into one row and then unpivoted, so the input is scanned only once.
    """
    workday_filter = f"FILTER (WHERE day_type IN ('{MON_FRI}', '{SAT}'))"
    workday_adt = rounded_quotient(
        F.expr(f"sum(adt * n_days) {workday_filter}"),
        F.expr(f"sum(n_days) {workday_filter}"),
    )
    pivot_exprs = {
        day_type: F.expr(f"max(adt) FILTER (WHERE day_type = '{day_type}')")
        for day_type in DAY_TYPES
    }
    pivot_exprs[WORKDAY] = F.coalesce(pivot_exprs[WORKDAY], workday_adt)
    stack_args = ", ".join(f"'{day_type}', {day_type}" for day_type in DAY_TYPES)
    key = [*by, "year", "month", "site_id"]
    return (
        attach_day_weights(values, day_counts, "left")
        .groupBy(*key)
        .agg(*(value.alias(day_type) for day_type, value in pivot_exprs.items()))
        .selectExpr(*key, f"stack({len(DAY_TYPES)}, {stack_args}) AS (day_type, adt)")
        .filter("adt IS NOT NULL")
    )


def monthly_counts(
    values: DataFrame,
    day_counts: DataFrame,
    legacy_until: int,
    by: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Build one continuous workday series per site across the change in day type definitions.

    The result is partitioned by site, so downstream per-site aggregations, windows and comparisons
    need no further shuffle. `n_tasks` sets the number of partitions.
    """
    harmonised = harmonise_day_types(values, legacy_until)
    return derive_workdays(
        clean_months_by_site(harmonised, n_tasks, by), day_counts, by
    )


def shift_site_months(
    values: DataFrame, shifts: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Move values listed under the wrong month to the correct one, and flag key collisions.

    If several rules match a value, the one with the latest `from_year` applies; ties go to the greatest shift.
    """
    rules = shifts.groupBy(
        F.col("site_id").alias("rule_site"), "from_year", "to_year"
    ).agg(F.max("months").alias("months"))
    join_condition = F.expr(
        "site_id = rule_site AND year >= from_year AND (to_year IS NULL OR year <= to_year)"
    )
    with_rules = by_site(values, n_tasks).join(rules, join_condition, "left")
    shift = F.coalesce("months", F.lit(0))
    corrected_month = split_epoch_month(epoch_month() + shift)
    return (
        keep_latest(with_rules, MONTHLY_KEY, order=("from_year", "months"))
        .select(
            "site_id",
            "day_type",
            F.col("year").alias("listed_year"),
            F.col("month").alias("listed_month"),
            shift.alias("shift_months"),
            *(value.alias(name) for name, value in corrected_month.items()),
            "adt",
        )
        .withColumn("collides", F.count("*").over(Window.partitionBy(*MONTHLY_KEY)) > 1)
    )


def displaced_values(values: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the `shift_site_months` rows that `apply_shifts` drops because they collide with a value listed later."""
    next_adt = F.lead("adt").over(
        Window.partitionBy(*MONTHLY_KEY).orderBy("listed_year", "listed_month")
    )
    shifted = shift_site_months(values, shifts).withColumn(
        "is_displaced", next_adt.isNotNull()
    )
    return shifted.filter("is_displaced").drop("is_displaced", "collides")


def apply_shifts(
    values: DataFrame, shifts: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Return the values under their corrected months, keeping the one with the latest listed month on a collision."""
    shifted = shift_site_months(values, shifts, n_tasks)
    return keep_latest(
        shifted, MONTHLY_KEY, order=("listed_year", "listed_month")
    ).select(*MONTHLY_COLUMNS)
