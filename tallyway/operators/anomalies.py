"""Time series anomaly detection: month shifts, level breaks and daily outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month
from tallyway.functions.day_types import WORKDAY
from tallyway.operators.calendars import attach_day_types
from tallyway.operators.comparison import compare_previous_year
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.operators.reports import monthly_adt

ABNORMAL_SCORE = 6.0

# Treat scores within this tolerance as tied, so results do not depend on floating-point summation order.
_TIE_TOLERANCE = 1e-9


def detect_shifted_series(
    daily: DataFrame,
    published: DataFrame,
    calendar: DataFrame,
    last_legacy_year: int,
    max_shift: int = 6,
    min_pairs: int = 9,
) -> DataFrame:
    """Find the month shift that best aligns published values with daily counts, per site and published year.

    The error of a shift is the mean absolute log ratio between the published values and the measured
    means that many months later. Years using the legacy day-type definition are not comparable and are excluded.
    """
    means = F.map_from_entries(
        F.collect_list(F.struct(epoch_month(), F.expr("sum_total / n_days")))
    )
    measured = (
        monthly_adt(daily.filter("total > 0"), calendar)
        .groupBy("site_id", "day_type")
        .agg(means.alias("means"))
    )
    # Each series' means are in one map (at most one entry per month), so shifts can be exploded after the join.
    errors = (
        published.filter(f"year > {last_legacy_year} AND adt > 0")
        .join(measured, ["site_id", "day_type"])
        .selectExpr("*", f"explode(sequence({-max_shift}, {max_shift})) AS shift")
        .withColumn(
            "counted", F.try_element_at("means", epoch_month() + F.col("shift"))
        )
        .groupBy("site_id", "year", "shift")
        .agg(
            F.count("counted").alias("n_pairs"),
            F.expr("avg(abs(ln(adt / counted))) AS error"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
    key = ["site_id", "year"]
    unshifted_error = F.expr("max(if(shift = 0, error, NULL))").over(
        Window.partitionBy(*key)
    )
    return _best_row_per_key(
        errors.withColumn("unshifted_error", unshifted_error),
        key,
        -F.col("error"),
        [F.abs("shift"), F.col("shift")],
    ).selectExpr(
        *key, "shift AS best_shift", "n_pairs", "error AS best_error", "unshifted_error"
    )


def detect_level_breaks(
    counts: DataFrame, splits: DataFrame, min_months: int = 10
) -> DataFrame:
    """Find each site's 12-month window with the largest year-over-year change in workday traffic.

    `factor` is the window's geometric mean ratio. `declared` indicates whether a known split explains the change.
    """
    forward_window = (
        Window.partitionBy("site_id").orderBy(epoch_month()).rangeBetween(0, 11)
    )
    window_scores = (
        compare_previous_year(counts.filter(F.col("day_type") == WORKDAY))
        .filter("adt > 0 AND base_adt > 0")
        .select(
            "site_id",
            "year",
            "month",
            F.count("*").over(forward_window).alias("n_months"),
            F.expr("avg(ln(adt / base_adt))").over(forward_window).alias("score"),
        )
        .filter(F.col("n_months") >= min_months)
    )
    declared_splits = splits.selectExpr(
        "site_id", "split_year AS year", "true AS declared"
    ).distinct()
    return (
        _best_row_per_key(
            window_scores, ["site_id"], F.abs("score"), [F.col("year"), F.col("month")]
        )
        .join(declared_splits, ["site_id", "year"], "left")
        .selectExpr(
            "site_id",
            "year",
            "month",
            "n_months",
            "exp(score) AS factor",
            "declared IS NOT NULL AS declared",
        )
    )


def flag_abnormal_days(
    daily: DataFrame,
    calendar: DataFrame,
    min_days: int = 5,
    threshold: float = ABNORMAL_SCORE,
) -> DataFrame:
    """Return days more than `threshold` median absolute deviations from their peer group's median."""
    return (
        score_against_peer_days(attach_day_types(daily, calendar), min_days)
        .filter(F.abs("score") > threshold)
        .select("site_id", "date", "day_type", "total", "median_total", "mad", "score")
    )


def score_against_peer_days(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Add the peer group's `median_total` and median absolute deviation `mad`, and the day's `score` in MADs.

    Peer days share a site, month and `day_type`, so a group has at most 31 rows. The score is null if
    `day_type` is null, the group has fewer than `min_days` days, or `mad` is 0.
    """
    window = Window.partitionBy("site_id", "month_start", "day_type")
    return (
        daily.withColumn("month_start", F.trunc("date", "month"))
        .withColumns(
            {
                "n_days": F.count("day_type").over(window),
                "median_total": F.median("total").over(window),
            }
        )
        .withColumn("mad", F.expr("median(abs(total - median_total))").over(window))
        .withColumn(
            "score",
            F.expr(
                f"if(n_days >= {min_days}, try_divide(total - median_total, mad), NULL)"
            ),
        )
        .drop("month_start", "n_days")
    )


def _best_row_per_key(
    df: DataFrame, key: Sequence[str], score: Column, tiebreakers: Sequence[Column]
) -> DataFrame:
    """Return the row with the highest `score` per key, ordering ties by `tiebreakers`."""
    gap_to_max = F.max(score).over(Window.partitionBy(*key)) - score
    tied = df.withColumn("shortfall", gap_to_max).filter(
        F.col("shortfall") <= _TIE_TOLERANCE
    )
    return top_k_per_group(tied, 1, key, tiebreakers).select(*df.columns)
