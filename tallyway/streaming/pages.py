"""Streaming jobs that process incoming responses.

Each task first deduplicates its own input files, so a heavily duplicated response is parsed and shuffled
only once per task. Duplicates can also arrive arbitrarily far apart, so these streams keep every response id
in Spark's state store. This costs a few bytes per response, distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.ingest import (
    parse_pages,
    records_path,
    rejects_path,
    write_parsed_pages,
)
from tallyway.operators.pages import (
    DAILY_PAGES,
    MONTHLY_PAGES,
    PAGE_KINDS,
    REJECT_REASONS,
    PageKind,
)
from tallyway.session import new_scratch_path
from tallyway.sources.folders import escape_glob
from tallyway.sources.live_tables import PartitionLayout, IncrementalTable
from tallyway.sources.schemas import TableSpec
from tallyway.sources.tables import stream_input
from tallyway.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_FETCH_HEALTH_SPEC = TableSpec(
    "kind string, window_start timestamp_ntz, n_responses bigint, n_accepted bigint, "
    + ", ".join(f"n_{reason} bigint" for reason in REJECT_REASONS),
    key=("kind", "window_start"),
)


def stream_ingest_daily_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append records parsed from incoming daily responses to a table, and quarantine invalid responses."""
    return _ingest(
        spark,
        DAILY_PAGES,
        input_dir,
        output_dir or new_scratch_path(spark, "stream"),
        pace,
    )


def stream_ingest_monthly_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append records parsed from incoming monthly responses to a table, and quarantine invalid responses."""
    return _ingest(
        spark,
        MONTHLY_PAGES,
        input_dir,
        output_dir or new_scratch_path(spark, "stream"),
        pace,
    )


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of accepted and rejected responses to monitor crawl health."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    validated_streams = (
        kind.screen(_read_response_stream(spark, kind, input_dir, pace)).select(
            F.lit(kind.name).alias("kind"), "response_id", "fetched_at", "reason"
        )
        for kind in PAGE_KINDS
    )
    hourly_counts = (
        reduce(DataFrame.union, validated_streams)
        .dropDuplicates(["kind", "response_id"])
        .groupBy(
            "kind", F.window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.expr("count_if(reason IS NULL) AS n_accepted"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in REJECT_REASONS
            ),
        )
    )
    # At two rows per hour, the table is small enough to diff in full after every micro-batch.
    table = IncrementalTable(
        spark,
        output_dir,
        "fetch_health",
        _FETCH_HEALTH_SPEC,
        PartitionLayout("year(window_start)"),
    )
    run_stream(
        hourly_counts,
        lambda batch_df, _: table.refresh(lambda _: batch_df),
        f"{output_dir}/progress",
        pace,
        "complete",
    )
    return table.read()


def deduplicate_within_partitions(responses: DataFrame) -> DataFrame:
    """Keep the first row per `response_id` in each partition. A task holds only its own partition's ids in memory.

    In a streaming query, Spark's `dropDuplicates` does no map-side deduplication before its shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_ids = pa.array([], pa.int64())
        for batch in batches:
            batch_ids = batch["response_id"].unique()
            new_ids = batch_ids.filter(pc.invert(pc.is_in(batch_ids, seen_ids)))
            seen_ids = pa.concat_arrays([seen_ids, new_ids])
            yield batch.take(pc.index_in(new_ids, batch["response_id"]))

    return responses.mapInArrow(deduplicate_batches, responses.schema)


def _read_response_stream(
    spark: SparkSession, kind: PageKind, input_dir: str, pace: TriggerConfig
) -> DataFrame:
    return deduplicate_within_partitions(
        stream_input(spark, input_dir, kind.responses, pace.files_per_batch)
    )


def _ingest(
    spark: SparkSession,
    kind: PageKind,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig,
) -> DataFrame:
    records_dir = records_path(output_dir, kind)
    rejects_dir = rejects_path(output_dir, kind)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each micro-batch overwrites its own partition, so replaying it is idempotent.
        write_parsed_pages(
            batch_df,
            kind,
            f"{records_dir}/batch={batch_id}",
            f"{rejects_dir}/batch={batch_id}",
        )

    responses = _read_response_stream(spark, kind, input_dir, pace)
    run_stream(
        parse_pages(responses, kind).dropDuplicates(["response_id"]),
        write_batch,
        f"{output_dir}/progress",
        pace,
    )
    return spark.read.parquet(escape_glob(records_dir)).drop("batch")
