"""Jobs that append parsed pages to the record archive and compact it.

The archive also holds the manually maintained reference tables, so it can be used as the input directory
for the database build and the exports.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.database import write_database_tables
from tallyway.jobs.exports import export_daily_csv, export_monthly_csv, export_wide_csv
from tallyway.jobs.ingest import parse_distinct_pages, rejects_path
from tallyway.network import Network
from tallyway.operators.pages import PAGE_KINDS, PageKind, rejected_pages
from tallyway.operators.revisions import drop_redundant_versions
from tallyway.operators.versions import version_order
from tallyway.session import (
    cached,
    checkpoint,
    run_actions_concurrently,
    new_scratch_path,
)
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import NATURAL_KEYS
from tallyway.sources.tables import (
    COMPRESSION,
    copy_reference_tables,
    is_archived,
    read_input,
    read_table,
    table_path,
    write_records,
)

_REPORT_KEY = ["kind", "site_id", "year"]
_LAST_ID_FILE = "_LAST_ID"


def add_pages_to_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append records from new responses to the archive and quarantine invalid responses.

    The first run seeds the archive from the record tables; later runs need only responses. Only missing
    records are written, so the job is idempotent, even after an interruption. Do not run it concurrently.

    Returns the number of seed rows (`n_old`) and of all rows appended so far (`n_added`) per kind, site and year.
    """
    output_dir = output_dir or new_scratch_path(spark, "archive")
    copy_reference_tables(spark, input_dir, output_dir)
    append_actions = (
        partial(_append_pages, spark, kind, input_dir, output_dir)
        for kind in PAGE_KINDS
    )
    return DataFrame.union(*run_actions_concurrently(spark, *append_actions))


def archive_ingested_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    compression: str = "gzip",
) -> DataFrame:
    """Add new responses to the archive, then rebuild the database and the CSV exports from it.

    Returns the counts from `add_pages_to_archive` plus `n_clean`, the row count of the rebuilt daily or
    monthly counts, and `control_sum`, their total traffic.

    Plain-text exports would be many times larger than the archive, so they are compressed unless
    `compression` is 'none'.
    """
    output_dir = output_dir or new_scratch_path(spark, "archive")
    archive_dir = f"{output_dir}/archive"
    exports_dir = f"{output_dir}/exports"
    archive_counts = add_pages_to_archive(spark, input_dir, archive_dir)
    database = write_database_tables(
        Network(spark, archive_dir, settings), f"{output_dir}/database"
    )
    run_actions_concurrently(
        spark,
        lambda: export_daily_csv(spark, archive_dir, exports_dir, compression),
        lambda: export_monthly_csv(spark, archive_dir, exports_dir, compression),
        lambda: export_wide_csv(
            spark, database.path, exports_dir, settings, compression
        ),
        database.publish,
    )
    daily = database.table("daily_counts").selectExpr(
        "'daily' AS kind", "site_id", "year(date) AS year", "total"
    )
    monthly = database.table("monthly_counts").selectExpr(
        "'monthly'", "site_id", "year", "adt"
    )
    aggs = F.count("*").alias("n_clean"), F.sum("total").alias("control_sum")
    return archive_counts.join(
        daily.union(monthly).groupBy(*_REPORT_KEY).agg(*aggs), _REPORT_KEY, "left"
    ).fillna(0)


def compact_record_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite both record tables without duplicate deliveries or unchanged refetches.

    The first and last fetch of each value are always kept, so all current and historical results remain
    reproducible. The input is not modified; rerun the job after an interruption.

    Returns the input `n_rows` per kind, site and year, broken down into `n_repeated`, `n_redundant` and `n_kept`.
    """
    output_dir = output_dir or new_scratch_path(spark, "compacted")
    copy_reference_tables(spark, input_dir, output_dir)
    compact_actions = (
        partial(_compact_records, spark, kind, input_dir, output_dir)
        for kind in PAGE_KINDS
    )
    return DataFrame.union(*run_actions_concurrently(spark, *compact_actions))


def _append_pages(
    spark: SparkSession, kind: PageKind, input_dir: str, archive_dir: str
) -> DataFrame:
    if not is_archived(HadoopDirectory(spark, archive_dir), kind.records):
        seed_records = read_input(spark, input_dir, kind.records)
        if "response_id" not in seed_records.columns:
            seed_records = seed_records.withColumn(
                "response_id", F.lit(None).cast("bigint")
            )
        write_records(seed_records, archive_dir, kind.records)

    archived = read_input(spark, archive_dir, kind.records)
    responses = read_input(spark, input_dir, kind.responses)
    # Ids increase in arrival order, so this range filter lets the scan skip files from most earlier runs.
    in_range = F.col("response_id").between(
        *responses.agg(F.min("response_id"), F.max("response_id")).first()
    )
    with cached(parse_distinct_pages(responses, kind)) as parsed_pages:
        _append_rejects(rejected_pages(parsed_pages), rejects_path(archive_dir, kind))
        new_records, existing_records = kind.extract(parsed_pages), archived.filter(
            in_range
        )
        if not existing_records.isEmpty():
            new_records = new_records.join(
                existing_records,
                ["response_id", *NATURAL_KEYS[kind.records]],
                "left_anti",
            )
        _append_with_new_ids(
            new_records, archived, table_path(archive_dir, kind.records)
        )
    return (
        read_input(spark, archive_dir, kind.records)
        .groupBy(F.lit(kind.name).alias("kind"), "site_id", "year")
        .agg(
            F.expr("count_if(response_id IS NULL) AS n_old"),
            F.expr("count(response_id) AS n_added"),
        )
    )


def _append_rejects(rejected: DataFrame, path: str) -> None:
    spark = rejected.sparkSession
    if HadoopDirectory(spark, path).exists("."):
        rejected = rejected.join(
            read_table(spark, path, rejected.schema), "response_id", "left_anti"
        )
    rejected.write.mode("append").parquet(path)


def _append_with_new_ids(records: DataFrame, archived: DataFrame, path: str) -> None:
    # The low 33 bits are the row offset within a partition. Checkpointing keeps offsets stable across task retries.
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id() % 2**33,
    }
    indexed = checkpoint(records.withColumns(index_cols))
    n_partitions, max_partition_rows = indexed.selectExpr(
        *(f"max({name}) + 1" for name in index_cols)
    ).first()
    if n_partitions:
        first_id = _reserve_ids(
            n_partitions * max_partition_rows,
            archived,
            HadoopDirectory(records.sparkSession, path),
        )
        with_ids = indexed.withColumn(
            "record_id", F.col("place") * n_partitions + F.col("part") + first_id
        )
        with_ids.select(*archived.columns).write.mode("append").parquet(
            path, compression=COMPRESSION
        )


def _reserve_ids(count: int, archived: DataFrame, table_dir: HadoopDirectory) -> int:
    """Reserve `count` consecutive unused ids and return the first.

    Ids continue from the high-water mark unless they would overflow. The mark is computed once and then
    persisted in a sidecar file. It is advanced before any rows are written, so an interruption only
    leaves a gap in the ids.
    """
    last_id_text = table_dir.read_text(_LAST_ID_FILE, default="")
    last_id = (
        int(last_id_text)
        if last_id_text.endswith("\n")
        else archived.agg(F.max("record_id")).first()[0] or 0
    )
    table_dir.write_text(_LAST_ID_FILE, f"{last_id + count}\n")
    return (
        last_id + 1
        if last_id + count < 2**63
        else _find_unused_id_block(archived, count.bit_length())
    )


def _find_unused_id_block(archived: DataFrame, bits: int) -> int:
    """Return the first id of an aligned block of `2 ** bits` unused ids."""
    used_blocks = archived.select(
        F.shiftright("record_id", bits).alias("block")
    ).distinct()
    adjacent_blocks = used_blocks.selectExpr(
        "explode(array(block - 1, block + 1)) AS block"
    )
    free_blocks = adjacent_blocks.filter(
        F.col("block").between(-(2**63) >> bits, (2**63 - 1) >> bits)
    ).subtract(used_blocks)
    return (free_blocks.agg(F.max("block")).first()[0] or 0) << bits


def _compact_records(
    spark: SparkSession, kind: PageKind, input_dir: str, output_dir: str
) -> DataFrame:
    records = read_input(spark, input_dir, kind.records)
    key_cols = NATURAL_KEYS[kind.records]
    value_cols = records.drop(*key_cols, *version_order(records)).columns
    compacted = write_records(
        drop_redundant_versions(records, key_cols, value_cols), output_dir, kind.records
    )
    # Count distinct ids with bitmaps, so up to 64 adjacent ids share one shuffle row.
    id_blocks = records.groupBy("site_id", "year", F.shiftright("record_id", 6)).agg(
        F.count("*").alias("n_rows"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(record_id & 63)))) AS n_ids"),
    )
    return (
        id_blocks.groupBy("site_id", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.zeroifnull(F.sum("n_ids")).alias("n_versions"),
        )
        .join(
            compacted.groupBy("site_id", "year").agg(F.count("*").alias("n_kept")),
            ["site_id", "year"],
        )
        .selectExpr(
            f"'{kind.name}' AS kind",
            "site_id",
            "year",
            "n_rows",
            "n_rows - n_versions AS n_repeated",
            "n_versions - n_kept AS n_redundant",
            "n_kept",
        )
    )
