"""Exact top-k, ranks and quantiles for groups that are too large for a single task.

A group such as "all sites in April 2012" grows with the network. Spark's `rank` sorts a group in one
task and its `median` collects a group into one buffer, so neither is used on such groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.session import checkpoint


def top_k_per_group(
    df: DataFrame, k: int, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `k` rows of each group, numbered by `rank`.

    Spark applies this top-k limit both before and after the shuffle, so each map task writes at most
    `k` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def range_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition `df` by `order` into roughly equal partitions and add the partition ID as `slice`.

    The boundaries are sampled, so checkpoint the result before using it more than once.
    """
    return df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())


def rank_descending(
    df: DataFrame, key: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Add `rank` (1 plus the number of rows in the group with a greater `value_col`) and `group_size`.

    Rows are ranked within range partitions, which `row_id` keeps balanced even if a whole group ties. One
    summary row per group and partition then provides the offset to the global rank. The summaries are
    broadcast, so `key` must have bounded cardinality.
    """
    window = Window.partitionBy(*key, "slice").orderBy(F.desc(value_col))
    ranked = checkpoint(
        range_partition(df, *key, F.desc(value_col), row_id).withColumn(
            "place", F.rank().over(window)
        )
    )

    # Ties can span partitions. Such a tie always starts at the maximum or minimum value of an earlier partition.
    group_window = Window.partitionBy(*key)
    bounds_expr = "stack(2, true, top, 1, false, bottom, bottom_place) AS (is_top, end_value, end_place)"
    summaries = (
        ranked.groupBy(*key, "slice")
        .agg(
            F.count("*").alias("size"),
            F.max(value_col).alias("top"),
            F.min(value_col).alias("bottom"),
            F.max("place").alias("bottom_place"),
        )
        .withColumn(
            "ahead", F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
        )
        .withColumn("group_size", F.sum("size").over(group_window))
        .selectExpr("*", bounds_expr)
        .withColumn(
            "top_rank",
            F.expr("min(ahead + end_place)").over(
                Window.partitionBy(*key, "end_value")
            ),
        )
        .filter("is_top")
    )
    return ranked.join(F.broadcast(summaries), [*key, "slice"]).selectExpr(
        *df.columns, "if(place = 1, top_rank, ahead + place) AS rank", "group_size"
    )


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute each group's row count `n` and the exact `median` of a non-null `value_col` in two passes.

    The first pass bounds each group's median using a quantile sketch with a guaranteed rank error. The
    second counts the rows below the lower bound and sorts only the distinct values within the bounds, about
    6 in every `accuracy` rows. The bounds are broadcast, so `key` must have bounded cardinality.
    """
    lower_median = "min(candidate) FILTER (WHERE reached >= (n + 1) div 2)"
    upper_median = "min(candidate) FILTER (WHERE reached > n div 2)"
    candidates = _quantile_candidates(df, key, value_col, 0.5, accuracy)
    return candidates.groupBy(*key, "n").agg(
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median")
    )


def exact_percentile(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percent: int,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each group's exact nearest-rank `percentile` of `value_col`, for a `percent` from 1 to 99.

    Uses the same algorithm and has the same requirements as `exact_median`.
    """
    percentile = F.expr(
        f"min(candidate) FILTER (WHERE 100 * reached >= {percent:d} * n) AS percentile"
    )
    return (
        _quantile_candidates(df, key, value_col, percent / 100, accuracy)
        .groupBy(*key)
        .agg(percentile)
    )


def _quantile_candidates(
    df: DataFrame, key: Sequence[str], value_col: str, quantile: float, accuracy: int
) -> DataFrame:
    """Return each `candidate` value near a quantile, with its cumulative row count `reached` and group size `n`."""
    margin = 2 / accuracy
    bounds = df.groupBy(*key).agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            value_col, [quantile - margin, quantile + margin], accuracy
        ).alias("bracket"),
    )
    value_counts = (
        df.join(F.broadcast(bounds), list(key))
        .filter(f"{value_col} <= bracket[1]")
        .groupBy(
            *key,
            "n",
            F.expr(f"if({value_col} >= bracket[0], {value_col}, NULL) AS candidate"),
        )
        .count()
    )
    window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("candidate"))
    return value_counts.withColumn("reached", F.sum("count").over(window))
