"""Decompose the year-over-year change in the network's measured traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month
from tallyway.functions.day_types import SUN_HOLIDAY, WORKDAY
from tallyway.operators.calendars import attach_day_weights
from tallyway.operators.cleaning import MONTHLY_KEY
from tallyway.operators.comparison import PREV_YEAR

# Each expression is null for rows it does not apply to, so those rows do not affect its sum.
_VOLUME_COMPONENTS = {
    "base_volume": "old_adt * old_n_days",
    "growth": "(merged - old_adt) * n_days",
    "split_off": "if(old_adt IS NULL, NULL, (adt - merged) * n_days)",
    "calendar_effect": "old_adt * (n_days - old_n_days)",
    "opened": "if(is_new, adt * n_days, NULL)",
    "closed": "if(has_closed, -old_adt * old_n_days, NULL)",
    "gaps": """CASE WHEN old_adt IS NULL AND NOT is_new THEN adt * n_days
                    WHEN adt IS NULL AND NOT has_closed THEN -old_adt * old_n_days END""",
    "volume": "adt * n_days",
}


def explain_volume_change(
    counts: DataFrame, comparison: DataFrame, day_counts: DataFrame
) -> DataFrame:
    """Decompose each month's change from the previous year's `base_volume` to `volume` into six components.

    The components sum exactly to the change. Sites with data in both months contribute real `growth`, traffic
    `split_off` to new counters, and the `calendar_effect` of different numbers of workdays and Sundays.
    The remaining sites contribute to `opened`, `closed` or `gaps`.
    """
    site_window = Window.partitionBy("site_id")
    period = epoch_month()
    join_keys = list(MONTHLY_KEY)
    weighted = attach_day_weights(
        counts.filter(F.col("day_type").isin(WORKDAY, SUN_HOLIDAY)), day_counts
    )
    current = weighted.select(
        *join_keys,
        "adt",
        "n_days",
        (F.min(period).over(site_window) > period - 12).alias("is_new"),
    )
    previous = (
        weighted.select(
            *join_keys,
            "adt",
            "n_days",
            (F.max(period).over(site_window) < period + 12).alias("has_closed"),
        )
        .withColumnsRenamed({"adt": "old_adt", "n_days": "old_n_days"})
        .withColumn("year", F.col("year") + 1)
    )
    merged = comparison.filter(F.col("basis") == PREV_YEAR).select(
        *join_keys, F.col("adt").alias("merged")
    )
    return (
        current.join(merged, join_keys, "left")
        .join(previous, join_keys, "full")
        .groupBy("year", "month")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _VOLUME_COMPONENTS.items()
            )
        )
        .dropna(subset=["base_volume", "volume"])
        .fillna(0)
    )
