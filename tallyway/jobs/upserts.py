"""Incrementally upsert newly fetched pages into stored tables.

The first run into an output directory does an initial load from the record tables. Every run then
merges the responses in the input directory and reports the changes. To recover from an interrupted
run, rerun it with the same responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.jobs.current import (
    DAILY_COUNTS,
    MONTHLY_VALUES,
    VersionedTable,
    VersionLog,
)
from tallyway.jobs.ingest import to_record_schema, ingest_pages
from tallyway.network import Network
from tallyway.operators.cleaning import DAILY_KEY, MONTHLY_COLUMNS, MONTHLY_KEY
from tallyway.operators.comparison import COMPARISON_KEY, with_donors, with_recipients
from tallyway.operators.pages import DAILY_PAGES, MONTHLY_PAGES, PageKind
from tallyway.session import run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.live_tables import IncrementalTable, UpdateScope
from tallyway.sources.schemas import COUNT_COLUMNS, DATABASE_TABLES
from tallyway.sources.tables import read_input


def upsert_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert daily pages into the stored daily counts, and return the action taken for each site and date."""
    report = _upsert_pages(
        spark, DAILY_PAGES, DAILY_COUNTS, input_dir, output_dir, settings
    )
    return report.select(*DAILY_KEY, "action", *COUNT_COLUMNS)


def upsert_monthly_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert monthly pages into the stored monthly values, and return the action taken for each value."""
    report = _upsert_pages(
        spark, MONTHLY_PAGES, MONTHLY_VALUES, input_dir, output_dir, settings
    )
    return report.select(*MONTHLY_KEY, "action", "old_adt", "adt")


def refresh_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the stored comparison from new monthly pages, and return the changed rows.

    Only the sites affected by the pages are recomputed. All sites are recomputed if the splits, the
    holiday rules, the active shifts or the years in the settings have changed since the last run.
    """
    output_dir = output_dir or new_scratch_path(spark, "comparison")
    network = Network(spark, input_dir, settings)
    comparison = MonthlyComparisonTable(network, output_dir)

    def ensure_initial_load() -> None:
        if not comparison.table.exists():
            comparison.merge(network.input("monthly_records"))

    _, page_records = run_actions_concurrently(
        spark,
        ensure_initial_load,
        lambda: ingest_pages(spark, MONTHLY_PAGES, input_dir, output_dir),
    )
    changed_df, _ = comparison.merge(to_record_schema(page_records), from_pages=True)
    return changed_df.select(
        *COMPARISON_KEY,
        "action",
        "old_adt",
        "old_base_adt",
        "adt",
        "base_adt",
        "change",
    )


class MonthlyComparisonTable:
    """Maintains the `monthly_comparison` table in `output_dir` and the monthly values it is derived from.

    `rules` identifies the reference tables and settings that the table also depends on.
    """

    def __init__(self, network: Network, output_dir: str) -> None:
        name = "monthly_comparison"
        settings = network.settings
        self._network = network
        self._values = VersionLog(
            network.spark, output_dir, MONTHLY_VALUES, settings.site_buckets
        )
        self.table = IncrementalTable(
            network.spark, output_dir, name, DATABASE_TABLES[name], self._values.layout
        )
        self.rules = network.rules(
            "site_splits", *(["site_shifts"] if settings.correct_shifts else [])
        )

    def merge(
        self, records: DataFrame, from_pages: bool = False
    ) -> tuple[DataFrame, UpdateScope | None]:
        """Merge monthly records, and return the table's changes and the update scope of the records.

        A value affects the same month in every year, at its own site and at the sites it is a donor to.
        A value from a site with a shifted series can affect any month.
        """
        scope = self._values.merge(records, from_pages)
        if scope:
            affected_sites = with_recipients(
                self._with_shifted_months(scope.sites),
                self._network.input("site_splits"),
            )
            scope = self._values.layout.reach_of(affected_sites)
        # Without bucketing there are only twelve partitions, so every task can write to all of them.
        clustered = self._network.settings.site_buckets == 1
        return self.table.refresh(self._derive, scope, self.rules, clustered), scope

    def _derive(self, scope: UpdateScope | None) -> DataFrame:
        network = self._network
        layout = self._values.layout
        splits = self._network.input("site_splits")
        input_scope = scope and layout.reach_of(
            self._with_shifted_months(with_donors(scope.sites, splits))
        )
        n_tasks = self._values.tasks(input_scope)
        values = network.shifted(
            self._values.current(input_scope, n_tasks).select(*MONTHLY_COLUMNS), n_tasks
        )
        return layout.within(
            network.comparison_from(network.counts_from(values, n_tasks), n_tasks),
            scope,
        )

    def _with_shifted_months(self, sites: DataFrame) -> DataFrame:
        if not self._network.settings.correct_shifts:
            return sites
        shifted_sites = (
            self._network.input("site_shifts")
            .select("site_id")
            .distinct()
            .join(sites, "site_id", "left_semi")
        )
        return sites.unionByName(
            shifted_sites.selectExpr("site_id", "explode(sequence(1, 12)) AS period")
        )


def _upsert_pages(
    spark: SparkSession,
    kind: PageKind,
    series: VersionedTable,
    input_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "upsert")
    version_log = VersionLog(spark, output_dir, series, settings.site_buckets)

    def ensure_initial_load() -> None:
        if not version_log.table().exists():
            version_log.publish(read_input(spark, input_dir, kind.records))

    _, page_records = run_actions_concurrently(
        spark,
        ensure_initial_load,
        lambda: ingest_pages(spark, kind, input_dir, output_dir),
    )
    return version_log.publish(
        to_record_schema(page_records), from_pages=True, with_unchanged=True
    )
