"""End-to-end pipeline: ingest responses into records, build the database, and write the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.jobs.database import write_database_tables
from tallyway.jobs.exports import write_daily_csv, write_monthly_csv, write_wide_csv
from tallyway.jobs.ingest import (
    to_record_schema,
    ingest_daily_pages,
    ingest_monthly_pages,
)
from tallyway.network import Network
from tallyway.operators.reports import daily_wide
from tallyway.session import run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings


def full_refresh_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the records, database and CSV exports from the raw responses, and return the monthly trend.

    The job is idempotent: each stage reads the previous stage's stored output and overwrites its own,
    so rerunning after a failure neither loses nor duplicates data.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    records_dir = f"{output_dir}/records"
    exports_dir = f"{output_dir}/exports"
    daily_df, monthly_df = run_actions_concurrently(
        spark,
        lambda: ingest_daily_pages(spark, input_dir, records_dir),
        lambda: ingest_monthly_pages(spark, input_dir, records_dir),
    )
    network = Network(
        spark,
        input_dir,
        settings,
        daily_records=to_record_schema(daily_df),
        monthly_records=to_record_schema(monthly_df),
    )
    database = write_database_tables(network, f"{output_dir}/database")
    wide_df = daily_wide(
        *(
            database.table(name)
            for name in ("daily_counts", "weather_table", "calendar_table")
        )
    )
    run_actions_concurrently(
        spark,
        lambda: write_daily_csv(daily_df, exports_dir),
        lambda: write_monthly_csv(monthly_df, exports_dir),
        lambda: write_wide_csv(wide_df, exports_dir),
        database.publish,
    )
    return database.objects["monthly_trend"]
