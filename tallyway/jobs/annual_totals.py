"""Publish annual traffic totals per site, adjusted for outages and counter faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.network import Network
from tallyway.operators.calendars import date_spine, distinct_years
from tallyway.operators.screening import annual_totals, screen_days
from tallyway.session import cached, run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.tables import table_path, write_table


def publish_annual_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the daily counts for all years, then write and return the annual totals per site.

    Writes `annual_totals`, `valid_days` and `faulty_days`, which includes the rejection reason.
    """
    output_dir, network = output_dir or new_scratch_path(spark, "totals"), Network(
        spark, input_dir, settings
    )

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, table_path(output_dir, name))

    with cached(screen_days(network.daily_counts, network.calendar)) as screened:
        dates = date_spine(spark, distinct_years(screened))
        totals, _, _ = run_actions_concurrently(
            spark,
            lambda: write_output("annual_totals", annual_totals(screened, dates)),
            lambda: write_output(
                "valid_days", screened.filter("reason IS NULL").drop("reason")
            ),
            lambda: write_output("faulty_days", screened.filter("reason IS NOT NULL")),
        )
    return totals
