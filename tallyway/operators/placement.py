"""Partition data by site into tasks of bounded size, with skew handling.

Rows co-located by site compress well and need no further shuffle for per-site windows, aggregations
or joins. The number of tasks is derived from the row count rather than the session's shuffle settings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
# A site with more rows than this is skewed: its raw rows must be spread across multiple tasks.
MAX_SITE_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewStats:
    """A DataFrame's required `n_tasks`, hashed IDs of skewed sites (`crowded`) and `largest_group` row count."""

    n_tasks: int
    crowded: list[int]
    largest_group: int

    def apart(
        self, rows: DataFrame, transform_regular: Transform, transform_skewed: Transform
    ) -> DataFrame:
        """Apply separate transforms to regular and skewed sites and union the results."""
        if not self.crowded:
            return transform_regular(rows)
        is_skewed = F.xxhash64("site_id").isin(self.crowded)
        return transform_regular(rows.filter(~is_skewed)).unionByName(
            transform_skewed(rows.filter(is_skewed))
        )


def estimate_num_tasks(spark: SparkSession, n_rows: int, min_task_rows: int = 0) -> int:
    """Return a task count that uses every core and limits each task to roughly `ROWS_PER_TASK` rows.

    Parallelism is reduced if tasks would otherwise average fewer than `min_task_rows` rows.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, 2)
    if min_task_rows:
        parallelism = min(parallelism, n_rows // min_task_rows)
    return max(math.ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


def collect_skew_stats(
    rows: DataFrame, group_cols: Sequence[str] = (), min_task_rows: int = 0
) -> SkewStats:
    """Count `rows` by site and by `group_cols` in one pass. `min_task_rows` is passed to `estimate_num_tasks`."""
    stack_expr = f"stack(2, true, xxhash64(site_id), false, xxhash64({', '.join(group_cols) or 0})) AS (is_site, id)"
    grouped = (
        rows.groupBy("site_id", *group_cols)
        .count()
        .selectExpr(stack_expr, "count")
        .groupBy("is_site", "id")
    )
    n_rows, skewed_ids, largest_group = (
        grouped.agg(F.sum("count").alias("size"))
        .selectExpr(
            "sum(size) FILTER (WHERE is_site)",
            f"collect_list(id) FILTER (WHERE is_site AND size > {MAX_SITE_ROWS})",
            "max(size) FILTER (WHERE NOT is_site)",
        )
        .first()
    )
    return SkewStats(
        estimate_num_tasks(rows.sparkSession, n_rows or 0, min_task_rows),
        skewed_ids,
        largest_group or 0,
    )


def by_site(
    rows: DataFrame, n_tasks: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition `rows` by site and the `by` columns. Without `n_tasks`, Spark chooses the partition count."""
    return (
        rows.repartition(n_tasks, "site_id", *by)
        if n_tasks
        else rows.repartition("site_id", *by)
    )


def shuffle_packed(
    rows: DataFrame, low_bits: Mapping[str, int], shuffle: Transform
) -> DataFrame:
    """Apply `shuffle` with the `low_bits` of the given integer columns packed into one 64-bit word, then unpack.

    In a compressed shuffle, each position where a row differs from the previous one costs several bytes. After
    packing, similar rows differ in only one position. High bits and nulls stay in their columns, so packing is
    lossless. Columns of other types are unchanged. `shuffle` must not depend on the packed columns.
    """
    if sum(low_bits.values()) > 64 or not all(
        0 < bits < 32 for bits in low_bits.values()
    ):
        raise ValueError(
            f"a word takes 1 to 31 bits of a column and 64 in all, not {dict(low_bits)}"
        )
    word = "0L"
    offset = 0
    high_bits = {}
    unpacked = {}
    for name, dtype in rows.dtypes:
        if name in low_bits and dtype in ("int", "bigint"):
            bits = low_bits[name]
            mask = f"{2**bits - 1}L"
            word += f" | shiftleft(coalesce({name}, 0) & {mask}, {offset})"
            high_bits[name] = F.shiftright(name, bits)
            unpacked[name] = F.expr(
                f"shiftleft({name}, {bits}) | {dtype}(shiftright(_low_bits, {offset}) & {mask})"
            )
            offset += bits
    return (
        shuffle(rows.withColumns({**high_bits, "_low_bits": F.expr(word)}))
        .withColumns(unpacked)
        .drop("_low_bits")
    )


def transform_by_site(
    rows: DataFrame, transform_regular: Transform, transform_skewed: Transform
) -> DataFrame:
    """Apply the first step to rows that are partitioned by site, and the second to those of crowded sites."""
    stats = collect_skew_stats(rows)
    return stats.apart(
        rows, lambda df: transform_regular(by_site(df, stats.n_tasks)), transform_skewed
    )
