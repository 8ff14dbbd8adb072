"""Parse stored responses into record tables and quarantine invalid responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.pages import (
    DAILY_PAGES,
    MONTHLY_PAGES,
    PageKind,
    distinct_responses,
    rejected_pages,
)
from tallyway.session import broadcast_if_small, cached, new_scratch_path
from tallyway.sources.tables import (
    read_input,
    ensure_min_partitions,
    table_path,
    write_table,
)


def ingest_daily_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily counts and weather from all valid daily responses, and quarantine the rest."""
    return ingest_pages(
        spark, DAILY_PAGES, input_dir, output_dir or new_scratch_path(spark, "ingest")
    )


def ingest_monthly_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly values from all valid monthly responses, and quarantine the rest."""
    return ingest_pages(
        spark, MONTHLY_PAGES, input_dir, output_dir or new_scratch_path(spark, "ingest")
    )


def reject_daily_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the daily responses that must be refetched, with the rejection reason."""
    return _quarantine_rejected_pages(
        spark, DAILY_PAGES, input_dir, output_dir or new_scratch_path(spark, "rejects")
    )


def reject_monthly_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the monthly responses that must be refetched, with the rejection reason."""
    return _quarantine_rejected_pages(
        spark,
        MONTHLY_PAGES,
        input_dir,
        output_dir or new_scratch_path(spark, "rejects"),
    )


def records_path(output_dir: str, kind: PageKind) -> str:
    """Return the path of the table of records extracted from pages."""
    return table_path(output_dir, f"{kind.name}_page_records")


def rejects_path(output_dir: str, kind: PageKind) -> str:
    """Return the path of the table of rejected responses, which includes their body and rejection reason."""
    return table_path(output_dir, f"{kind.name}_rejects")


def ingest_pages(
    spark: SparkSession, kind: PageKind, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the records and rejects tables for one page kind, and return the written records."""
    parsed_df = parse_distinct_pages(read_input(spark, input_dir, kind.responses), kind)
    return write_parsed_pages(
        parsed_df, kind, records_path(output_dir, kind), rejects_path(output_dir, kind)
    )


def parse_pages(responses: DataFrame, kind: PageKind) -> DataFrame:
    """Parse and validate responses. Valid bodies are no longer needed, so null them to avoid shuffling or caching them."""
    return kind.screen(responses).withColumn(
        "body", F.expr("if(reason IS NULL, NULL, body)")
    )


def parse_distinct_pages(responses: DataFrame, kind: PageKind) -> DataFrame:
    """Deduplicate responses and apply `parse_pages`. Only responses with a duplicate ID are shuffled to deduplicate."""
    id_counts = responses.groupBy(F.col("response_id").alias("repeated_id")).count()
    duplicate_ids = broadcast_if_small(id_counts.filter("count > 1").drop("count"))
    join_condition = F.expr("response_id <=> repeated_id")
    unique_df, duplicates_df = (
        responses.join(duplicate_ids, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return parse_pages(
        ensure_min_partitions(unique_df).union(distinct_responses(duplicates_df)), kind
    )


def write_parsed_pages(
    parsed_df: DataFrame,
    kind: PageKind,
    records_table_path: str,
    rejects_table_path: str,
) -> DataFrame:
    """Write the rejects and records from the output of `parse_pages`, and return the written records."""
    with cached(parsed_df) as cached_df:
        write_table(rejected_pages(cached_df), rejects_table_path)
        return write_table(kind.extract(cached_df), records_table_path)


def to_record_schema(page_records: DataFrame) -> DataFrame:
    """Convert page records to the record table schema, using the response ID as the tiebreaker `record_id`."""
    return page_records.withColumnRenamed("response_id", "record_id")


def _quarantine_rejected_pages(
    spark: SparkSession, kind: PageKind, input_dir: str, output_dir: str
) -> DataFrame:
    # Deduplicate after validation so that only the rejected bodies are shuffled.
    rejected_df = rejected_pages(
        kind.screen(ensure_min_partitions(read_input(spark, input_dir, kind.responses)))
    )
    return write_table(
        distinct_responses(rejected_df), rejects_path(output_dir, kind)
    ).drop("body", "fetched_at")
