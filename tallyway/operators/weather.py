"""Derive network-wide weather from all sites and measure its effect on traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.calendars import attach_day_types
from tallyway.operators.cleaning import weather_readings
from tallyway.session import checkpoint
from tallyway.sources.schemas import WEATHER_COLUMNS


def consensus_weather(latest_records: DataFrame, weather_site: str) -> DataFrame:
    """Compute each date's consensus weather from the latest daily records (`newest_days`) of all sites.

    Each reading is the mode of its non-null values, with ties resolved to the smallest. Sites that report
    the same six values are pre-aggregated, which leaves few rows for the mode calculation.
    """
    reading_counts = checkpoint(
        latest_records.groupBy("date", *WEATHER_COLUMNS)
        .agg(
            F.count("*").alias("sites"),
            F.bool_or(F.col("site_id") == weather_site).alias("official"),
        )
        .select("date", "sites", "official", *weather_readings())
    )
    modes = (
        reading_counts.unpivot(
            ["date", "sites"], list(WEATHER_COLUMNS), "reading", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("date", "reading", "value")
        .agg(F.sum("sites").alias("votes"))
        .groupBy("date")
        .agg(
            *(
                F.expr(
                    f"max_by(value, (votes, -value)) FILTER (WHERE reading = '{name}') AS agreed_{name}"
                )
                for name in WEATHER_COLUMNS
            )
        )
    )
    mismatch_sql = " OR ".join(f"{name} != agreed_{name}" for name in WEATHER_COLUMNS)
    return (
        reading_counts.join(modes, "date", "left")
        .groupBy("date")
        .agg(
            F.sum("sites").alias("n_sites"),
            *(F.expr(f"max(agreed_{name}) AS {name}") for name in WEATHER_COLUMNS),
            F.expr(f"sum(if({mismatch_sql}, sites, 0)) AS n_dissenting"),
            F.bool_or("official").alias("in_weather_table"),
        )
    )


def weather_response(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame, band_width: int = 5
) -> DataFrame:
    """Compute traffic relative to each site's baseline, by day type, temperature band and precipitation."""
    baseline = F.avg("total").over(
        Window.partitionBy("site_id", F.year("date"), "day_type")
    )
    daily_ratios = (
        attach_day_types(daily.filter("total > 0"), calendar)
        .withColumn("ratio", F.col("total") / baseline)
        .groupBy("date", "day_type")
        .agg(F.count("*").alias("sites"), F.sum("ratio").alias("ratio_sum"))
    )
    conditions = weather.dropna(subset=["temp_max", "rain", "snow"]).selectExpr(
        "date",
        f"int(floor(temp_max / {band_width}) * {band_width}) AS temp_band",
        "CASE WHEN snow > 0 THEN 'snow' WHEN rain > 0 THEN 'rain' ELSE 'dry' END AS condition",
    )
    return (
        daily_ratios.join(conditions, "date")
        .groupBy("day_type", "temp_band", "condition")
        .agg(
            F.count("*").alias("n_dates"),
            F.sum("sites").alias("n_site_days"),
            F.expr("sum(ratio_sum) / sum(sites) AS mean_ratio"),
        )
    )
