"""Site traffic profiles, holiday effects and directional splits computed from daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.calendars import attach_day_types

PROFILE_SLOTS = 7 + 12


def site_traffic_profile(
    daily: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each site's mean traffic per weekday and per calendar month, excluding holidays.

    `factor` normalises those means to average 1 within each dimension, so sites of any volume are comparable.
    """
    non_holidays = calendar.join(holidays, "date", "left_anti")
    unpivot_sql = (
        "stack(2, 'weekday', weekday, 'month', month(date)) AS (dimension, slot)"
    )
    dimension_mean = F.avg("mean_total").over(
        Window.partitionBy("site_id", "dimension")
    )
    return (
        attach_day_types(daily.filter("total > 0"), non_holidays)
        .selectExpr("site_id", "total", unpivot_sql)
        .groupBy("site_id", "dimension", "slot")
        .agg(F.count("*").alias("n_days"), F.avg("total").alias("mean_total"))
        .withColumn("factor", F.col("mean_total") / dimension_mean)
    )


def profile_vectors(profile: DataFrame) -> DataFrame:
    """Return `site_id, vector` for each site with a complete profile: month factors, then weekday factors.

    Factors are rounded to remove floating-point noise, so sites with the same pattern get equal vectors.
    """
    return (
        profile.withColumn("factor", F.round("factor", 12))
        .groupBy("site_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dimension, slot, factor))).factor AS vector"
            )
        )
        .filter(F.size("vector") == PROFILE_SLOTS)
    )


def holiday_roles(
    holiday_calendar: DataFrame, baseline_offsets: Sequence[int] = (-14, -7, 7, 14)
) -> DataFrame:
    """Map each holiday to its own date and to its baseline dates, the non-holidays at the given offsets.

    Returns one row per `date` and `holiday_date`, with the latter's `holiday` and `weekday`.
    """
    holidays = holiday_calendar.filter("holiday IS NOT NULL").withColumn(
        "holiday_date", F.col("date")
    )
    baselines = (
        holidays.withColumn("offset", F.explode(F.lit(list(baseline_offsets))))
        .withColumn("date", F.date_add("date", "offset"))
        .join(holidays.select("date"), "date", "left_anti")
    )
    return holidays.unionByName(baselines.drop("offset"))


def holiday_effect(daily: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each holiday's percentage change in traffic against its baseline days, averaged across sites.

    `holiday_roles` is derived from the calendar alone, which avoids a self-join on the counts.
    """
    holiday_key = ["holiday_date", "holiday", "weekday"]
    ratio_sql = "max(total) FILTER (WHERE date = holiday_date) / avg(total) FILTER (WHERE date != holiday_date)"
    return (
        daily.filter("total > 0")
        .join(F.broadcast(roles), "date")
        .groupBy("site_id", *holiday_key)
        .agg(F.expr(f"{ratio_sql} AS ratio"))
        .filter("ratio IS NOT NULL")
        .groupBy(*holiday_key)
        .agg(
            F.count("*").alias("n_sites"), F.expr("100 * avg(ratio - 1) AS effect_pct")
        )
        .withColumnRenamed("holiday_date", "date")
    )


def direction_balance(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the directional split of traffic per site and year, with the label of the busier direction."""
    return (
        daily.filter("dir1 >= 0 AND dir2 >= 0 AND (dir1 > 0 OR dir2 > 0)")
        .groupBy("site_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("dir1").alias("dir1_sum"),
            F.sum("dir2").alias("dir2_sum"),
            F.expr("count_if(dir1 = 0 OR dir2 = 0) AS n_one_sided"),
        )
        .join(sites, "site_id", "left")
        .selectExpr(
            "site_id",
            "year",
            "n_days",
            "dir1_sum",
            "dir2_sum",
            "dir1_sum / (double(dir1_sum) + dir2_sum) AS dir1_share",
            "n_one_sided",
            "if(dir1_sum >= dir2_sum, dir1_label, dir2_label) AS busier_label",
        )
    )
