"""Relative traffic metrics: seasonal index, chained index and site growth ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.stats import relative_change, rounded_quotient
from tallyway.operators.calendars import attach_day_weights
from tallyway.operators.cleaning import MONTHLY_COLUMNS
from tallyway.operators.comparison import PREV_YEAR
from tallyway.operators.order_statistics import rank_descending
from tallyway.operators.trends import ANNUAL_TREND_KEY
from tallyway.session import checkpoint

_INDEX_DECIMALS = 5
_RANK_DECIMALS = 6


def seasonal_index(counts: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Add `seasonal_index`, the ratio of each value to the day-weighted mean for its site, year and day type."""
    window = Window.partitionBy("site_id", "year", "day_type")
    scale = 10**_INDEX_DECIMALS
    index = (
        rounded_quotient(F.expr(f"adt * year_days * {scale}"), F.col("year_traffic"))
        / scale
    )
    return (
        attach_day_weights(counts, day_counts, "left")
        .withColumns(
            {
                "year_days": F.sum("n_days").over(window),
                "year_traffic": F.expr("sum(adt * n_days)").over(window),
            }
        )
        .select(*MONTHLY_COLUMNS, index.alias("seasonal_index"))
    )


def chained_traffic_index(annual_trend: DataFrame, base_year: int) -> DataFrame:
    """Compound the year-over-year growth factors into a chained index that is 100 in `base_year`.

    Unlike a direct base-year comparison, this includes sites that did not exist in the base year. The
    index extends forward and backward, stopping at the first missing or non-positive growth factor.
    """
    growth_factors = (
        annual_trend.filter(F.col("basis") == PREV_YEAR)
        .selectExpr("day_type", "year", "1 + change_pct / 100 AS link")
        .filter("link > 0")
    )
    # Factors after the base year give the index for their own year; the others give it for the preceding year.
    window = Window.partitionBy("day_type", "forward").orderBy("distance")
    chain_steps = growth_factors.selectExpr(
        "*",
        f"year > {base_year} AS forward",
        "if(forward, year, year - 1) AS reached",
        f"abs(reached - {base_year}) AS distance",
    )
    cum_product = F.product("link").over(window)
    is_contiguous = F.row_number().over(window) == F.col("distance")
    level = F.when(
        is_contiguous,
        F.when(F.col("forward"), 100 * cum_product).otherwise(100 / cum_product),
    )
    stack_expr = (
        f"stack(3, year, link, NULL, reached, NULL, level, {base_year}, NULL, 100D)"
    )
    return (
        chain_steps.withColumn("level", level)
        .selectExpr("day_type", f"{stack_expr} AS (year, link, traffic_index)")
        .groupBy("day_type", "year")
        .agg(F.max("link").alias("link"), F.max("traffic_index").alias("traffic_index"))
        .filter("traffic_index IS NOT NULL")
    )


def growth_ranking(annual_comparison: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank all sites by day-weighted growth within each basis, year and day type; ties share a rank."""
    growth_pct = 100 * relative_change("adt_weighted", "base_weighted")
    growth = annual_comparison.filter("base_weighted > 0").select(
        *ANNUAL_TREND_KEY,
        "site_id",
        growth_pct.alias("growth_pct"),
        F.round(growth_pct, _RANK_DECIMALS).alias("score"),
    )
    # Checkpoint because range partitioning reads its input twice: to sample the boundaries, then to shuffle.
    return (
        rank_descending(checkpoint(growth), ANNUAL_TREND_KEY, "score", row_id="site_id")
        .join(sites, "site_id", "left")
        .selectExpr(
            *ANNUAL_TREND_KEY,
            "site_id",
            "name",
            "growth_pct",
            "rank",
            "group_size AS n_sites",
        )
    )
