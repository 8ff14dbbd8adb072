"""Structured Streaming jobs over incoming records.

Each micro-batch is merged into a log of the latest record versions. The output table is then recomputed for
only the affected sites and months, and only partitions with changed rows are written. The manually maintained
reference tables are reloaded for each batch. The first batch after an edit to them triggers a full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.current import (
    DAILY_COUNTS,
    MONTHLY_VALUES,
    WEATHER_READINGS,
    YEAR_MONTH_SQL,
    VersionLog,
)
from tallyway.jobs.upserts import MonthlyComparisonTable
from tallyway.network import Network
from tallyway.operators.cleaning import (
    DAILY_KEY,
    MONTHLY_KEY,
    type_daily,
    weather_table,
)
from tallyway.operators.reports import daily_wide, monthly_adt
from tallyway.operators.trends import monthly_trend
from tallyway.session import cached, run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.live_tables import PartitionLayout, IncrementalTable, UpdateScope
from tallyway.sources.schemas import DATABASE_TABLES, TableSpec
from tallyway.sources.tables import stream_input
from tallyway.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_WEATHER_SPEC = DATABASE_TABLES["weather_table"]
_MONTHLY_ADT_SPEC = TableSpec(
    "site_id string, year int, month int, day_type string, n_days bigint, sum_total bigint, adt bigint",
    MONTHLY_KEY,
)
_DAILY_WIDE_SPEC = TableSpec(
    "year int, month int, day int, site_id string, dir1 bigint, dir2 bigint, total bigint, "
    f"day_type string, weekday int, {_WEATHER_SPEC.schema}",
    DAILY_KEY,
)
_MONTHLY_TREND_SPEC = TableSpec(
    "basis string, year int, month int, day_type string, change_pct double, change_2se_pct double",
    key=("basis", "year", "month", "day_type"),
)
_SILENT_SITES_SPEC = TableSpec(
    "site_id string, last_date date, network_date date, days_silent int",
    key=("site_id",),
)


def stream_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the cleaned daily counts as inserts, updates and deletes arrive."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    counts_log = VersionLog(spark, output_dir, DAILY_COUNTS, settings.site_buckets)
    records_df = stream_input(spark, input_dir, "daily_records", pace.files_per_batch)
    run_stream(
        records_df,
        lambda batch_df, _: counts_log.publish(batch_df),
        f"{output_dir}/progress",
        pace,
    )
    return counts_log.table().read()


def stream_monthly_adt(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the average daily traffic (ADT) per site, month and day type from daily records."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    counts_log = VersionLog(spark, output_dir, DAILY_COUNTS, settings.site_buckets)
    table = IncrementalTable(
        spark,
        output_dir,
        "monthly_adt",
        _MONTHLY_ADT_SPEC,
        PartitionLayout(YEAR_MONTH_SQL, settings.site_buckets),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        network = Network(spark, input_dir, settings)
        batch_scope = counts_log.merge(batch_df)
        table.refresh(
            lambda scope: monthly_adt(counts_log.current(scope), network.calendar),
            batch_scope,
            network.rules(),
        )

    records_df = stream_input(spark, input_dir, "daily_records", pace.files_per_batch)
    run_stream(records_df, process_batch, f"{output_dir}/progress", pace)
    return table.read()


def stream_daily_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the daily counts joined with calendar and weather, regardless of arrival order."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    counts_log = VersionLog(spark, output_dir, DAILY_COUNTS, settings.site_buckets)
    weather_log = VersionLog(spark, output_dir, WEATHER_READINGS)
    layout = counts_log.layout
    table = IncrementalTable(spark, output_dir, "daily_wide", _DAILY_WIDE_SPEC, layout)
    weather_snapshot = IncrementalTable(
        spark, output_dir, "weather_table", _WEATHER_SPEC, PartitionLayout("year(date)")
    )

    def read_daily_counts(scope: UpdateScope | None) -> DataFrame:
        daily_df = counts_log.current(scope)
        # On the initial load, repartition the rows before the weather join widens them.
        return (
            daily_df
            if table.exists()
            else layout.gathered(daily_df, layout.census(daily_df))
        )

    def expand_scope(changed_weather_df: DataFrame, scope: UpdateScope) -> UpdateScope:
        months = changed_weather_df.agg(
            F.collect_set(layout.partitions["period"])
        ).first()[0]
        affected_sites_df = layout.placed(
            counts_log.current(UpdateScope(months))
        ).select(*scope.sites.columns)
        return (
            layout.reach_of(scope.sites.union(affected_sites_df)) if months else scope
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_scope, _ = run_actions_concurrently(
            spark,
            lambda: counts_log.merge(batch_df),
            lambda: weather_log.merge(
                batch_df.filter(F.col("site_id") == settings.weather_site)
            ),
        )
        weather_df = weather_table(weather_log.current(), settings.weather_site)
        # A count affects only its own site, but a weather change since the last batch affects every site.
        is_incremental = batch_scope and weather_snapshot.exists()
        batch_scope = (
            expand_scope(weather_df.subtract(weather_snapshot.read()), batch_scope)
            if is_incremental
            else None
        )
        network = Network(spark, input_dir, settings)
        calendar = network.calendar
        rules = network.rules()
        table.refresh(
            lambda scope: daily_wide(read_daily_counts(scope), weather_df, calendar),
            batch_scope,
            rules,
            clustered=True,
        )
        weather_snapshot.refresh(lambda _: weather_df)

    records_df = stream_input(spark, input_dir, "daily_records", pace.files_per_batch)
    run_stream(records_df, process_batch, f"{output_dir}/progress", pace)
    return table.read()


def stream_monthly_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the network's monthly growth as monthly records and their revisions arrive.

    The comparison table is also materialized, and recomputed for the sites that a batch affects. A value
    contributes only to its own calendar month, so a batch of April values re-aggregates only April of each year.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    table = IncrementalTable(
        spark,
        output_dir,
        "monthly_trend",
        _MONTHLY_TREND_SPEC,
        PartitionLayout(MONTHLY_VALUES.period),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        comparison = MonthlyComparisonTable(
            Network(spark, input_dir, settings), output_dir
        )
        _, batch_scope = comparison.merge(batch_df)
        month_scope = batch_scope and UpdateScope(batch_scope.periods)
        table.refresh(
            lambda scope: monthly_trend(comparison.table.read(scope)),
            month_scope,
            comparison.rules,
        )

    records_df = stream_input(spark, input_dir, "monthly_records", pace.files_per_batch)
    run_stream(records_df, process_batch, f"{output_dir}/progress", pace)
    return table.read()


def stream_silent_sites(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_days: int = 14,
) -> DataFrame:
    """Maintain a table of the sites whose last positive count lags the network's by `min_days` or more.

    The streaming state is one date per site. The table is fully recomputed on each batch, because a new
    network date changes every row.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    table = IncrementalTable(
        spark,
        output_dir,
        "silent_sites",
        _SILENT_SITES_SPEC,
        PartitionLayout(period="0"),
    )

    def process_batch(last_dates_df: DataFrame, _: int) -> None:
        with cached(last_dates_df):
            silent_sites_df = (
                last_dates_df.withColumn(
                    "network_date", last_dates_df.agg(F.max("last_date")).scalar()
                )
                .withColumn("days_silent", F.datediff("network_date", "last_date"))
                .filter(F.col("days_silent") >= min_days)
            )
            table.refresh(lambda _: silent_sites_df)

    daily_df = type_daily(
        stream_input(spark, input_dir, "daily_records", pace.files_per_batch)
    )
    last_dates_df = (
        daily_df.filter("total > 0")
        .groupBy("site_id")
        .agg(F.max("date").alias("last_date"))
    )
    run_stream(last_dates_df, process_batch, f"{output_dir}/progress", pace, "complete")
    return table.read()
