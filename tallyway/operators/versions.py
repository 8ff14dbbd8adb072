"""Deduplicate versioned records and detect changes between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.placement import SkewStats
from tallyway.session import broadcast_if_small

# Ids reflect ingestion order rather than recency, so they are only used as a tiebreaker.
VERSION_ORDER = ("fetched_at", "record_id")
# When estimating broadcast size, an array of this many periods counts as one additional row.
PERIODS_PER_ROW = 32


def version_order(records: DataFrame) -> tuple[str, ...]:
    """Return the columns that order record versions.

    In an archive, ties are resolved in favor of records parsed from pages, then of the later response.
    """
    return (
        ("fetched_at", "response_id", "record_id")
        if "response_id" in records.columns
        else VERSION_ORDER
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that ranks highest by `order` (by default, the latest version).

    Spark applies this top-1 filter both before and after the shuffle. Each input task emits one row
    per key, so frequently refetched sites and large numbers of duplicates do not cause skew.
    """
    latest_first = Window.partitionBy(*key).orderBy(
        *(F.desc(column) for column in order or version_order(df))
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate_skewed_sites(
    df: DataFrame, skew_stats: SkewStats, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Apply `keep_latest` to skewed sites only, so that each site's rows fit in a single task."""
    return skew_stats.apart(
        df,
        lambda regular_df: regular_df,
        lambda skewed_df: keep_latest(skewed_df, key, order),
    )


def changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning one row per key in either of them, with the change type in `action`.

    `action` is 'inserted', 'deleted', 'updated' (any of `value_cols` differs) or 'unchanged'. Each row
    holds all columns of `after`, plus each of `value_cols` from `before` as `old_NAME`.
    """
    old = before.selectExpr(
        *key, *(f"{name} AS old_{name}" for name in value_cols), "true AS _before"
    )
    new = after.withColumn("_after", F.lit(True))
    unchanged_sql = (
        " AND ".join(f"{name} <=> old_{name}" for name in value_cols) or "true"
    )
    action_sql = f"""
        CASE WHEN _before IS NULL THEN 'inserted'
             WHEN _after IS NULL THEN 'deleted'
             WHEN {unchanged_sql} THEN 'unchanged'
             ELSE 'updated' END"""
    return (
        old.join(new, list(key), "full")
        .withColumn("action", F.expr(action_sql))
        .drop("_before", "_after")
    )


def drop_unchanged_periods(
    before: DataFrame, after: DataFrame, period_sql: str
) -> tuple[DataFrame, DataFrame]:
    """Drop the site-periods that are identical in both snapshots, so that `changes` need not join them.

    `period_sql` is a SQL expression for the period. Neither snapshot may contain duplicate rows, because
    the 64-bit hashes of identical rows cancel out under XOR.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*after.columns, *map(F.isnull, after.columns))
    changed_periods = (
        before.unionByName(after)
        .groupBy(F.col("site_id").alias("_site"), F.expr(period_sql).alias("period"))
        .agg((F.bit_xor(row_hash) != 0).alias("differs"))
        .filter("differs")
        .groupBy("_site")
        .agg(F.collect_list("period").alias("_periods"))
    )
    changed_periods = broadcast_if_small(
        changed_periods, weight=1 + F.size("_periods") / PERIODS_PER_ROW
    )
    is_changed = F.expr(f"site_id = _site AND array_contains(_periods, {period_sql})")
    return before.join(changed_periods, is_changed, "left_semi"), after.join(
        changed_periods, is_changed, "left_semi"
    )


def mark_unchanged(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Mark every row as 'unchanged'. Equivalent to calling `changes` on a table and itself, without the join."""
    return df.selectExpr(
        "*", *(f"{name} AS old_{name}" for name in value_cols), "'unchanged' AS action"
    )


def checksum(*tables: DataFrame) -> int:
    """Compute a checksum over all rows of the tables, independent of row order and partitioning."""
    hashes = (
        df.selectExpr("cast(xxhash64(to_json(struct(*))) AS decimal(20, 0)) AS hash")
        for df in tables
    )
    return int(reduce(DataFrame.union, hashes).agg(F.sum("hash")).first()[0] or 0)
