"""Skew-resistant joins and window operations that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyway.llm.columns import unique_column_name
from tallyway.operators.order_statistics import range_partition
from tallyway.session import broadcast_if_small, checkpoint

MAX_BROADCAST_ROWS = 1_000_000
# A key with more rows than this is a hot key, and its rows are spread across multiple tasks.
FLOOD_ROWS = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint one iteration step, coalescing to at most one file per cluster core."""
    return checkpoint(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per `key`, salting the join key with a hash of `spread_by`.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key needs just one copy.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def adaptive_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    weight: Column | None = None,
) -> DataFrame:
    """Left-join like `salted_left_join`, but use a broadcast join if the materialised `lookup_df` is small.

    Pass `weight` to count a lookup row, such as one holding an array, as several rows in the size check.
    """
    lookup_df = checkpoint(lookup_df)
    size = (
        lookup_df.count()
        if weight is None
        else lookup_df.agg(F.sum(weight)).first()[0] or 0
    )
    if size <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_left_join(df, lookup_df, key, spread_by)


def has_hot_keys(df: DataFrame, key: Column) -> bool:
    """Return whether any value of `key` occurs in more than `FLOOD_ROWS` rows."""
    return _find_hot_keys(df, key).count() > 0


def with_hot_key_row_numbers(df: DataFrame, name: str, key: Column) -> DataFrame:
    """Add column `name` with a 0-based row number within each hot `key`, and null for all other rows.

    Identical rows always hash alike, so this number serves as a salt to hash along with the key. Spark's hashes
    skip nulls, so the hashes of all other rows are unchanged. Each hot key is numbered across many tasks.
    """
    if not has_hot_keys(df, key):
        return df.withColumn(name, F.lit(None).cast("long"))
    hot_key_col = unique_column_name(df, "flood")
    row_id_col = unique_column_name(df, "ticket")
    flagged = df.join(
        broadcast_if_small(_find_hot_keys(df, key).toDF(hot_key_col)),
        F.xxhash64(key) == F.col(hot_key_col),
        "left",
    )
    # Checkpoint so that the row ids stay stable across task retries.
    flagged = checkpoint(
        flagged.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    hot_rows = with_running_total(
        flagged.filter(F.isnotnull(hot_key_col)),
        name,
        F.lit(1),
        hot_key_col,
        F.col(row_id_col),
    )
    other_rows = flagged.filter(F.isnull(hot_key_col)).withColumn(
        name, F.lit(None).cast("long")
    )
    return other_rows.unionByName(hot_rows).drop(hot_key_col, row_id_col)


def with_running_total(
    df: DataFrame, name: str, weight: Column, group: str, row_key: Column
) -> DataFrame:
    """Add column `name` with the total `weight` of the preceding rows in the same non-null `group`.

    Rows are ordered by the hash of `row_key`, so a group can be split into even buckets without sampling.
    Each bucket is summed independently, then offset by the total of the preceding buckets. The bucket
    count does not affect the result. Equal keys share a bucket; see `with_hot_key_row_numbers`.
    """
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "ahead")
    key_hash = F.xxhash64(row_key)
    df = df.withColumn(
        bucket_col, F.shiftright(key_hash, 64 - get_shuffle_partitions(df).bit_length())
    )
    buckets = df.groupBy(group, bucket_col).agg(F.sum(weight).alias(offset_col))
    buckets = buckets.withColumn(
        offset_col,
        _before(F.col(offset_col), Window.partitionBy(group).orderBy(bucket_col)),
    )
    return (
        df.withColumn(
            name,
            _before(
                weight, Window.partitionBy(group, bucket_col).orderBy(key_hash, row_key)
            ),
        )
        .join(buckets, [group, bucket_col])
        .withColumn(name, F.col(name) + F.col(offset_col))
        .drop(bucket_col, offset_col)
    )


def with_row_numbers(df: DataFrame, name: str, order: Column) -> DataFrame:
    """Add column `name` with a global 0-based row number by `order`. Only one count per shuffle partition is collected."""
    local_row_number = _before(F.lit(1), Window.partitionBy("slice").orderBy(order))
    partitioned = checkpoint(
        range_partition(df, order).withColumn(name, local_row_number)
    )
    sizes = dict(partitioned.groupBy("slice").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    offsets = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[F.col("slice")]
    return partitioned.withColumn(name, F.col(name) + offsets).drop("slice")


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return one row per `key`, as the columns `document` (the key) and `row` (a struct of all input columns).

    Spark applies the limit both before and after the shuffle, so a hot key shuffles only one row per task.
    Ties between differing rows are broken by the hash of their non-text columns cast to a string.
    """
    keyed = documents.select(key.alias("document"), F.struct("*").alias("row"))
    window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return (
        keyed.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def _find_hot_keys(df: DataFrame, key: Column) -> DataFrame:
    return (
        df.groupBy(F.xxhash64(key).alias("hash"))
        .count()
        .filter(F.col("count") > FLOOD_ROWS)
        .select("hash")
    )


def _before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
