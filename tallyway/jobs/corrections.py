"""Shift misdated monthly series to the correct months in an existing database."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.database import TrafficDatabase, write_database_tables
from tallyway.network import Network
from tallyway.operators import cleaning, comparison, repairs
from tallyway.operators.indices import seasonal_index
from tallyway.operators.quality import require_unique_key
from tallyway.operators.versions import changes
from tallyway.session import checkpoint, run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.database import complete_table_swap, replacing_tables
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import DATABASE_TABLES
from tallyway.sources.tables import COMPRESSION, read_input, table_path, write_table


def correct_stored_database(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the database without shift corrections, then apply `correct_database` to it."""
    uncorrected_network = Network(
        spark, input_dir, replace(settings, correct_shifts=False)
    )
    database = write_database_tables(
        uncorrected_network, output_dir or new_scratch_path(spark, "database")
    )
    return correct_database(spark, database.path, input_dir, input_dir, settings)


def correct_database(
    spark: SparkSession,
    database_dir: str,
    records_dir: str,
    rules_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Apply the `site_shifts` rules in `rules_dir` to a database and return the changed monthly counts.

    The monthly counts and comparison are recomputed from `records_dir`, fully staged and validated, and
    only then swapped in, so every client sees the correction. If no count changes, neither table is
    rewritten. Rules always refer to the originally reported months: they replace any earlier correction,
    and an empty rule set restores the original data. Values displaced from their month by another value
    are written to `displaced_values`. Rerun the job after an interruption. `settings` and `splits_dir`
    must match those used for the build.

    Each change is marked 'inserted', 'deleted' or 'updated' and includes the month's new `prev_year_change`.
    """
    database_root = HadoopDirectory(spark, database_dir)
    key_cols = list(cleaning.MONTHLY_KEY)
    complete_table_swap(database_root)
    old_counts = TrafficDatabase(spark, database_dir).table("monthly_counts")
    splits = read_input(spark, splits_dir or records_dir, "site_splits")
    database_network = Network(spark, database_dir, settings, site_splits=splits)
    shifts = read_input(spark, rules_dir, "site_shifts")
    source_network = Network(spark, records_dir, settings).by_site()
    values = checkpoint(source_network.monthly_values)
    n_tasks = source_network.tasks("monthly_records")
    values_to_shift = values.join(shifts, "site_id", "left_semi")
    corrected = values.join(shifts, "site_id", "left_anti").unionByName(
        repairs.apply_shifts(values_to_shift, shifts)
    )
    new_counts = checkpoint(database_network.counts_from(corrected, n_tasks))
    changed = checkpoint(
        changes(old_counts, new_counts, key_cols, ["adt"]).filter(
            "action != 'unchanged'"
        )
    )

    tables = {"displaced_values": repairs.displaced_values(values_to_shift, shifts)}
    if not changed.isEmpty():
        new_counts = cleaning.clean_months_by_site_packed(new_counts, n_tasks)
        tables["monthly_counts"] = seasonal_index(
            new_counts, database_network.day_counts
        )
        tables["monthly_comparison"] = database_network.comparison_from(
            new_counts, n_tasks
        )
    with replacing_tables(database_root) as draft_dir:
        run_actions_concurrently(
            spark,
            *(
                partial(_write_staging_table, rows, draft_dir, name)
                for name, rows in tables.items()
            ),
        )

    database = TrafficDatabase(spark, database_dir)
    database.publish()
    yoy_growth = database.table("monthly_comparison").filter(
        F.col("basis") == comparison.PREV_YEAR
    )
    return changed.join(
        yoy_growth.selectExpr(*key_cols, "change AS prev_year_change"), key_cols, "left"
    ).select(*key_cols, "action", "old_adt", "adt", "prev_year_change")


def _write_staging_table(rows: DataFrame, draft_dir: str, name: str) -> None:
    path = table_path(draft_dir, name)
    if spec := DATABASE_TABLES.get(name):
        require_unique_key(
            write_table(
                rows, path, spec.partition_by, clustered=True, compression=COMPRESSION
            ),
            spec.key,
            name,
        )
    else:
        write_table(rows, path)
