"""Streaming reconciliation of published monthly values against daily counts as the record archive grows."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.dates import month_label
from tallyway.jobs.archive import add_pages_to_archive
from tallyway.jobs.current import (
    DAILY_COUNTS,
    MONTHLY_VALUES,
    YEAR_MONTH_SQL,
    VersionLog,
)
from tallyway.network import Network
from tallyway.operators.cleaning import MONTHLY_KEY
from tallyway.operators.repairs import harmonise_day_types
from tallyway.operators.reports import monthly_adt
from tallyway.session import run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.live_tables import PartitionLayout, IncrementalTable, UpdateScope
from tallyway.sources.schemas import TableSpec
from tallyway.sources.tables import stream_input
from tallyway.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_RECONCILIATION_SPEC = TableSpec(
    "site_id string, year_month string, day_type string, computed_adt bigint, adt bigint, diff bigint, "
    "n_days bigint, n_added_days bigint, monthly_response_id bigint",
    key=("site_id", "year_month", "day_type"),
)


def reconcile_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    progress_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream both tables of a record archive and compare each published value with the mean of its daily counts.

    The `reconciliation` table always matches the output of `reconcile_monthly` for the files consumed so far,
    regardless of which side arrived first. It adds `n_days` (the number of days averaged), `n_added_days` (how
    many of those came from pages) and `monthly_response_id` (set if the published value came from a page).
    """
    n_buckets = settings.site_buckets
    # Both sides and the result are partitioned by calendar month, so a batch reads only the months it affects.
    daily_log = VersionLog(spark, output_dir, DAILY_COUNTS, n_buckets)
    monthly_log = VersionLog(
        spark, output_dir, replace(MONTHLY_VALUES, period=YEAR_MONTH_SQL), n_buckets
    )
    layout = PartitionLayout("int(replace(year_month, '-'))", n_buckets)
    table = IncrementalTable(
        spark, output_dir, "reconciliation", _RECONCILIATION_SPEC, layout
    )

    def compute_reconciliation(
        calendar: DataFrame, scope: UpdateScope | None
    ) -> DataFrame:
        computed_df = monthly_adt(
            daily_log.current(scope),
            calendar,
            F.count_if("from_page").alias("n_added_days"),
        )
        published_df = harmonise_day_types(
            monthly_log.current(scope), settings.legacy_until
        )
        return (
            computed_df.withColumnRenamed("adt", "computed_adt")
            .join(published_df, list(MONTHLY_KEY))
            .withColumn("year_month", month_label())
            .selectExpr(
                "*",
                "computed_adt - adt AS diff",
                "if(from_page, record_id, NULL) AS monthly_response_id",
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_scope, monthly_scope = run_actions_concurrently(
            spark,
            lambda: daily_log.merge(batch_df.filter("is_daily")),
            lambda: monthly_log.merge(batch_df.filter("NOT is_daily")),
        )
        scope = (
            daily_scope
            and monthly_scope
            and layout.reach_of(daily_scope.sites.union(monthly_scope.sites))
        )
        # Adding pages may overwrite the archive's reference tables, so reload them for each batch.
        network = Network(spark, archive_dir, settings)
        table.refresh(
            partial(compute_reconciliation, network.calendar), scope, network.rules()
        )

    daily_stream, monthly_stream = (
        stream_input(spark, archive_dir, name, pace.files_per_batch).withColumn(
            "is_daily", F.lit(is_daily)
        )
        for name, is_daily in (("daily_records", True), ("monthly_records", False))
    )
    run_stream(
        daily_stream.unionByName(monthly_stream, allowMissingColumns=True),
        process_batch,
        progress_dir,
        pace,
    )
    return table.read()


def stream_archive_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new responses to an archive in the output directory, then run `reconcile_archive` on it."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    add_pages_to_archive(spark, input_dir, f"{output_dir}/archive")
    return reconcile_archive(
        spark,
        f"{output_dir}/archive",
        output_dir,
        f"{output_dir}/progress",
        settings,
        pace,
    )
