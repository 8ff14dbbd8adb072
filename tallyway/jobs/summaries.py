"""Materialize derived tables for downstream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.network import Network
from tallyway.operators import revisions, series
from tallyway.session import new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.tables import read_input, table_path, write_table


def count_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the revision history of each daily count, with the validity interval of every published value."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    history = revisions.count_revision_history(
        read_input(spark, input_dir, "daily_records")
    )
    return write_table(history, table_path(output_dir, "count_revision_history"))


def traffic_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write traffic counts aggregated by site or network, by month, year or all time, and by day type."""
    output_dir = output_dir or new_scratch_path(spark, "rollup")
    network = Network(spark, input_dir, settings)
    rollup = series.traffic_rollup(network.daily_counts, network.calendar)
    return write_table(rollup, table_path(output_dir, "traffic_rollup"))
