"""Parquet table I/O. An input directory stores each table as `NAME.parquet`, either a file or a directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyway.operators.versions import checksum
from tallyway.session import run_actions_concurrently
from tallyway.sources.folders import HadoopDirectory, escape_glob
from tallyway.sources.schemas import SCHEMAS

# Compression codec for tables that grow with the number of records.
COMPRESSION = "zstd"

_ARCHIVE_MARKER_FILE = "_ARCHIVE"
_REFERENCE_TABLES = ("sites", "site_splits", "site_shifts", "holiday_rules")


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table `name` under `base_dir`."""
    return f"{base_dir}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If a record table is missing, fall back to the records ingested from pages, if present.
    Archived records have an extra `response_id` column, which is set for those that came from pages.
    """
    ingested_name = name.replace("_records", "_page_records")
    directory = HadoopDirectory(spark, input_dir)
    if is_archived(directory, name):
        return read_table(spark, table_path(input_dir, name), _archive_schema(name))
    if not directory.exists(f"{name}.parquet") and directory.exists(
        f"{ingested_name}.parquet"
    ):
        schema = StructType.fromDDL(SCHEMAS[name].replace("record_id", "response_id"))
        return read_table(
            spark, table_path(input_dir, ingested_name), schema
        ).withColumnRenamed("response_id", "record_id")
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(input_dir, name))
    )


def is_archived(directory: HadoopDirectory, name: str) -> bool:
    """Return whether the record table `name` in `directory` is an archive that pages can be appended to."""
    return directory.exists(f"{name}.parquet/{_ARCHIVE_MARKER_FILE}")


def stream_input(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream.

    Record tables include `response_id`, which is set for archived records from pages and null for all others.
    """
    schema = _archive_schema(name) if name.endswith("_records") else SCHEMAS[name]
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default of seven days would skip a late-arriving file that kept its old modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a plain path to a single file, but a glob can match a file or a directory.
    return reader.parquet(table_path(escape_glob(input_dir), f"{{{name}}}"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than the cluster has cores.

    The shuffle pays off before parsing, which costs far more than reading. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the declared columns of a stored table, in schema order, regardless of its partitioning."""
    return spark.read.schema(schema).parquet(escape_glob(path)).select(*schema.names)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    clustered: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back. Set `clustered` to skip the shuffle."""
    # Rebalancing stops every task from writing a small file to every partition, and splits large partitions.
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and not clustered else df
    )
    output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return read_table(df.sparkSession, path, df.schema)


def write_records(records: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a record table. If it has a `response_id` column, mark it as an archive once fully written."""
    written_df = write_table(
        records, table_path(output_dir, name), compression=COMPRESSION
    )
    if "response_id" in records.columns:
        HadoopDirectory(records.sparkSession, output_dir).write_text(
            f"{name}.parquet/{_ARCHIVE_MARKER_FILE}", ""
        )
    return written_df


def copy_reference_tables(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Copy the manually maintained reference tables in `input_dir`, so `output_dir` can serve as a job input.

    A table that already exists with the same rows is not rewritten, because a stream may be reading its files.
    """
    source = HadoopDirectory(spark, input_dir)
    target = HadoopDirectory(spark, output_dir)
    if source.uri == target.uri:
        raise ValueError(
            "the records need a folder of their own; they would overwrite the input"
        )

    def copy_if_changed(name: str) -> None:
        if source.exists(f"{name}.parquet"):
            df = read_input(spark, input_dir, name)
            if not target.exists(f"{name}.parquet") or checksum(df) != checksum(
                read_input(spark, output_dir, name)
            ):
                write_table(df, table_path(output_dir, name))

    run_actions_concurrently(
        spark, *(partial(copy_if_changed, name) for name in _REFERENCE_TABLES)
    )


def _archive_schema(name: str) -> StructType:
    return StructType.fromDDL(f"{SCHEMAS[name]}, response_id bigint")
