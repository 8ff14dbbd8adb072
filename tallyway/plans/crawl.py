"""Queries for inspecting crawled pages and finding missing ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyway.functions.day_types import day_code_to_request_code
from tallyway.operators import coverage, pages
from tallyway.sources.tables import read_input, ensure_min_partitions


def unwrap_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the matrix and snow lookup from each stored response, for debugging unexpected pages."""
    extracted_dfs = (
        pages.unwrap_pages(
            ensure_min_partitions(read_input(spark, input_dir, kind.responses))
        ).selectExpr(
            f"'{kind.name}' AS kind",
            "response_id",
            "status",
            "matrix_json",
            "array_size(matrix) AS n_rows",
            "snow_json",
        )
        for kind in pages.PAGE_KINDS
    )
    return reduce(DataFrame.union, map(pages.distinct_responses, extracted_dfs))


def daily_page_coverage(
    spark: SparkSession, input_dir: str, first_year: int = 2011, last_year: int = 2013
) -> DataFrame:
    """List every daily page in a full load and whether it is available or still needs to be fetched."""
    return coverage.page_coverage(
        coverage.daily_page_grid(
            read_input(spark, input_dir, "sites"), first_year, last_year
        ),
        pages.screen_daily_pages(
            ensure_min_partitions(read_input(spark, input_dir, "raw_daily"))
        ),
        read_input(spark, input_dir, "daily_records"),
    )


def monthly_page_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every monthly page in a full load and whether it is available or still needs to be fetched."""
    return coverage.page_coverage(
        coverage.monthly_page_grid(read_input(spark, input_dir, "sites")),
        pages.screen_monthly_pages(
            ensure_min_partitions(read_input(spark, input_dir, "raw_monthly"))
        ),
        read_input(spark, input_dir, "monthly_records").withColumn(
            "request_code", day_code_to_request_code()
        ),
    )
