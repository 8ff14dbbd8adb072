"""The five control reports that analysts use to validate a newly built database."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyway.jobs.database import TrafficDatabase, write_database_tables
from tallyway.network import Network
from tallyway.operators import reports
from tallyway.session import run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.tables import COMPRESSION, table_path, write_table


def publish_control_reports(
    spark: SparkSession,
    database_dir: str,
    output_dir: str | None = None,
    growth_since: int = reports.GROWTH_SINCE,
    year: int = reports.SNAPSHOT_YEAR,
    month: int = reports.SNAPSHOT_MONTH,
) -> DataFrame:
    """Write the five control reports for an existing database and return their row counts.

    Sorted reports are range-partitioned, so reading their files in name order preserves the sort order.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")
    tables = TrafficDatabase(spark, database_dir).objects
    daily = tables["daily_counts"]
    calendar = tables["calendar_table"]
    monthly = tables["monthly_counts"]
    report_dfs = {
        "reconcile_monthly": reports.reconcile_monthly(
            daily, calendar, reports.filter_reconcilable(monthly, daily, calendar)
        ),
        # Range-partition by site so that one shuffle serves both the comparison and the report's sort order.
        "site_growth": reports.site_growth(
            monthly.repartitionByRange("site_id"), growth_since
        ),
        "month_snapshot": reports.month_snapshot(
            tables["monthly_comparison"], tables["sites"], year, month
        ),
        "quarterly_growth": reports.quarterly_growth(tables["quarterly_comparison"]),
        "annual_growth": reports.annual_growth(tables["annual_comparison"]),
    }

    def write_report(name: str) -> DataFrame:
        written = write_table(
            report_dfs[name], table_path(output_dir, name), compression=COMPRESSION
        )
        return written.selectExpr(f"'{name}' AS report", "count(*) AS n_rows")

    return reduce(
        DataFrame.union,
        run_actions_concurrently(
            spark, *(partial(write_report, name) for name in report_dfs)
        ),
    )


def build_and_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the database from the records and write its five control reports."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    database = write_database_tables(
        Network(spark, input_dir, settings), f"{output_dir}/database"
    )
    return publish_control_reports(spark, database.path, f"{output_dir}/reports")
