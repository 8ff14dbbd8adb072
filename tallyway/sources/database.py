"""The database directory: plain Parquet tables and a state file that records whether they are complete."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyway.sources.folders import STATE_COMPLETE, HadoopDirectory, escape_glob
from tallyway.sources.schemas import DATABASE_TABLES
from tallyway.sources.tables import read_table, table_path

_SWAP_STATE_PREFIX = "switching to "


@contextmanager
def building(folder: HadoopDirectory) -> Iterator[None]:
    """Mark the database as incomplete until the block exits successfully."""
    folder.set_state("building")
    yield
    folder.set_state(STATE_COMPLETE)


def database_exists(folder: HadoopDirectory) -> bool:
    """Return whether `folder` holds a database. Raise if it is incomplete, as it may mix old and new tables."""
    state = folder.state()
    if state not in (None, STATE_COMPLETE):
        raise ValueError(f"the database at {folder.uri} has not finished {state}")
    return state is not None


@contextmanager
def replacing_tables(folder: HadoopDirectory) -> Iterator[str]:
    """Yield a staging directory whose tables replace those of the same name if the block exits successfully.

    Until then the database is untouched. The swap renames directories and keeps the old ones under `_replaced`.
    """
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    yield f"{folder.uri}/{staging_dir}"
    folder.set_state(_SWAP_STATE_PREFIX + staging_dir)
    complete_table_swap(folder)


def complete_table_swap(folder: HadoopDirectory) -> None:
    """Complete the table swap started by `replacing_tables`, if one is pending."""
    state = folder.state() or ""
    if not state.startswith(_SWAP_STATE_PREFIX):
        return
    for staged_path in folder.glob(
        f"{state.removeprefix(_SWAP_STATE_PREFIX)}/*.parquet"
    ):
        _, staging_id, table = staged_path.split("/")
        if folder.exists(table):
            folder.rename(table, f"_replaced/{staging_id}/{table}")
        folder.rename(staged_path, table)
    folder.set_state(STATE_COMPLETE)


def read_database_table(
    spark: SparkSession, database_dir: str, name: str, year: int | None = None
) -> DataFrame:
    """Read one of the `DATABASE_TABLES`, or a single `year` partition of a table partitioned by year."""
    path = table_path(database_dir, name)
    schema = StructType.fromDDL(DATABASE_TABLES[name].schema)
    if year is None:
        return read_table(spark, path, schema)
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(path))
        .filter(f"year = {year:d}")
        .select(*schema.names)
    )
