"""Report which pages required for a full load are available and which still need to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.day_types import REQUEST_CODES


def daily_page_grid(sites: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """List the daily pages expected in a full load: `site_id, year, month`."""
    return sites.selectExpr(
        "site_id", f"explode(sequence({first_year}, {last_year})) AS year"
    ).selectExpr("*", "explode(sequence(1, 12)) AS month")


def monthly_page_grid(sites: DataFrame) -> DataFrame:
    """List the monthly pages expected in a full load: `site_id, request_code`."""
    return sites.select(
        "site_id", F.explode(F.lit(list(REQUEST_CODES))).alias("request_code")
    )


def page_coverage(
    expected_pages: DataFrame, screened: DataFrame, records: DataFrame
) -> DataFrame:
    """Add `n_responses` and `status` to each expected page.

    The status is the first that applies: 'fetched' (a response was accepted), 'archived' (records exist from an
    earlier crawl), 'rejected' (only invalid responses) or 'missing'. Response bodies are never shuffled.
    """
    key = expected_pages.columns
    response_stats = screened.groupBy(*key).agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.expr("any(reason IS NULL) AS accepted"),
    )
    archived_pages = records.selectExpr(*key, "true AS archived").distinct()
    status = """
        CASE WHEN accepted THEN 'fetched'
             WHEN archived THEN 'archived'
             WHEN n_responses > 0 THEN 'rejected'
             ELSE 'missing' END"""
    return (
        expected_pages.join(response_stats, key, "left")
        .join(archived_pages, key, "left")
        .selectExpr(
            *key, "coalesce(n_responses, 0) AS n_responses", f"{status} AS status"
        )
    )
