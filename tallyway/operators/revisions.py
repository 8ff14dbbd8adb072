"""Revision history of published values: validity intervals (SCD Type 2) and compaction of redundant versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyway.operators.cleaning import DAILY_KEY, type_daily
from tallyway.operators.order_statistics import range_partition
from tallyway.operators.placement import transform_by_site
from tallyway.operators.versions import version_order
from tallyway.session import checkpoint
from tallyway.sources.schemas import COUNT_COLUMNS

_SLICE_KEY = ("key_hash", *DAILY_KEY, "slice")
_HISTORY_COLUMNS = (
    *DAILY_KEY,
    "int(version) AS version",
    *COUNT_COLUMNS,
    "fetched_at AS valid_from",
    "valid_to",
)


def count_revision_history(records: DataFrame) -> DataFrame:
    """Return one row per state of each site-day, with `version`, the counts, `valid_from` and `valid_to`.

    A fetch starts a new state if its counts differ from those of the previous fetch.

    Every fetch is needed and a day can have any number of them, so skewed sites are range-partitioned into slices.
    """
    fetches = type_daily(records).select(
        *DAILY_KEY, *version_order(records), *COUNT_COLUMNS
    )
    return transform_by_site(
        fetches,
        lambda df: _build_state_intervals(df, DAILY_KEY).selectExpr(*_HISTORY_COLUMNS),
        _build_history_in_slices,
    )


def drop_redundant_versions(
    records: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate versions, keeping the first and last per `key` and those in which `value_columns` changed.

    Each site is compacted in a single task, unless it is skewed.
    """

    def compact_unskewed(df: DataFrame) -> DataFrame:
        unflagged = df.withColumns(
            {"slice": F.lit(0), "changed": F.lit(None).cast("boolean")}
        )
        return _compact_versions(unflagged, key, value_columns).select(*records.columns)

    if "site_id" not in key:
        return _compact_versions_in_slices(records, key, value_columns)
    return transform_by_site(
        records,
        compact_unskewed,
        lambda skewed: _compact_versions_in_slices(skewed, key, value_columns),
    )


def _compact_versions_in_slices(
    records: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compact each slice, then recheck only the first and last version per slice of each boundary key."""
    unflagged = _range_partition_versions(records, key).withColumn(
        "changed", F.lit(None).cast("boolean")
    )
    compacted = checkpoint(
        _compact_versions(unflagged, ["key_hash", *key, "slice"], value_columns)
    )
    is_edge = _is_boundary_key(compacted) & F.expr("changed IS NULL OR is_last")
    return (
        compacted.filter(~is_edge)
        .unionByName(_compact_versions(compacted.filter(is_edge), key, value_columns))
        .select(*records.columns)
    )


def _compact_versions(
    versions: DataFrame, group_key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Drop duplicates and unchanged intermediate versions per group. `changed` stays null if no predecessor is known."""
    version_window = Window.partitionBy(*group_key).orderBy(
        *version_order(versions), "slice"
    )
    changed = F.coalesce(
        "changed",
        F.struct(*value_columns)
        != F.lag(F.struct(*value_columns)).over(version_window),
    )
    return (
        versions.withColumn("previous_id", F.lag("record_id").over(version_window))
        .filter("record_id IS DISTINCT FROM previous_id")
        .withColumns(
            {
                "changed": changed,
                "is_last": F.lead("record_id").over(version_window).isNull(),
            }
        )
        .filter("changed IS NOT FALSE OR is_last")
        .drop("previous_id")
    )


def _range_partition_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition versions into equal-sized slices, salting with the input partition id to spread duplicates."""
    salted = versions.withColumns(
        {"key_hash": F.xxhash64(*key), "slice": F.spark_partition_id()}
    )
    return range_partition(salted, "key_hash", *version_order(versions), "slice")


def _is_boundary_key(sliced: DataFrame) -> Column:
    """Return whether a row's key may span several slices. Only the first and last key of each slice can."""
    slice_bounds = (
        sliced.groupBy("slice")
        .agg(F.min("key_hash"), F.max("key_hash"))
        .drop("slice")
        .collect()
    )
    return F.col("key_hash").isin(
        [key_hash for bounds in slice_bounds for key_hash in bounds]
    )


def _differs_from_previous(window: WindowSpec) -> Column:
    counts = F.struct(*COUNT_COLUMNS)
    return ~counts.eqNullSafe(F.lag(counts).over(window))


def _build_state_intervals(fetches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the fetches that start a new state, with `version` and `valid_to` computed within each `key` group."""
    version_window = Window.partitionBy(*key).orderBy(*version_order(fetches))
    return (
        fetches.withColumn("is_new", _differs_from_previous(version_window))
        .filter("is_new")
        .withColumns(
            {
                "version": F.row_number().over(version_window),
                "valid_to": F.lead("fetched_at").over(version_window),
            }
        )
    )


def _build_history_in_slices(fetches: DataFrame) -> DataFrame:
    """Build state intervals within equal-sized slices of fetches, then merge them across slice boundaries.

    Nearly all days fall within one slice and need no merge. For the rest, only the first and last state
    of each slice are shuffled to one task. Interior states are numbered relative to their slice's first state.
    """
    slice_states = checkpoint(
        _build_state_intervals(
            _range_partition_versions(fetches, DAILY_KEY), _SLICE_KEY
        )
    )
    is_boundary = _is_boundary_key(slice_states)
    boundary_states = slice_states.filter(is_boundary).withColumnRenamed(
        "version", "place"
    )
    is_edge = F.expr("place = 1 OR valid_to IS NULL")
    edge_states = checkpoint(_merge_boundary_states(boundary_states.filter(is_edge)))
    interior_states = (
        boundary_states.filter(~is_edge)
        .join(
            F.broadcast(edge_states.filter("place = 1").select(*_SLICE_KEY, "version")),
            list(_SLICE_KEY),
        )
        .withColumn("version", F.expr("version + place - 1"))
    )
    parts = (
        slice_states.filter(~is_boundary),
        edge_states.filter("n_started > 0"),
        interior_states,
    )
    return reduce(
        DataFrame.union, (part.selectExpr(*_HISTORY_COLUMNS) for part in parts)
    )


def _merge_boundary_states(edge_states: DataFrame) -> DataFrame:
    """Recompute `version` and `valid_to` across the whole site-day for the first and last state of each slice.

    `n_started` counts the states started since the previous edge state. It is 0 for a slice's first state
    if that only continues the last state of the previous slice.
    """
    asc_window = Window.partitionBy(*DAILY_KEY).orderBy("slice", "place")
    desc_window = Window.partitionBy(*DAILY_KEY).orderBy(
        F.desc("slice"), F.desc("place")
    )
    n_started = F.when(F.col("place") > 1, F.col("place") - 1).otherwise(
        _differs_from_previous(asc_window).cast("int")
    )
    next_start = F.lead(F.expr("if(n_started > 0, fetched_at, NULL)")).over(asc_window)
    return (
        edge_states.withColumn("n_started", n_started)
        .withColumns(
            {
                "version": F.sum("n_started").over(asc_window),
                "valid_to": F.coalesce("valid_to", next_start),
            }
        )
        .withColumn("valid_to", F.last("valid_to", ignorenulls=True).over(desc_window))
    )
