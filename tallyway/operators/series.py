"""Rolling averages, peak days, rollups and annual estimates from the daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import period_label, year_and_month
from tallyway.operators.calendars import attach_day_types
from tallyway.operators.order_statistics import exact_percentile, top_k_per_group
from tallyway.session import checkpoint

# SQL aggregate that estimates a site-year's average daily traffic. Input rows need their date's `factor`.
ESTIMATED_ADT = (
    "sum(total) FILTER (WHERE factor IS NOT NULL) / sum(factor) AS estimated_adt"
)


def rolling_traffic(daily: DataFrame) -> DataFrame:
    """Compute trailing 7- and 365-day means, the year-to-date total, and the count 52 weeks earlier.

    Windows span calendar days, so gaps leave them with fewer rows. Each is computed as the difference of two
    cumulative aggregates, because Spark would re-aggregate a sliding frame for every row.
    """
    site_window = Window.partitionBy("site_id").orderBy("day_number")
    site_year_window = Window.partitionBy("site_id", F.year("date")).orderBy(
        "day_number"
    )

    def aggregate_trailing(aggregate: Column, days: int) -> Column:
        before_window = aggregate.over(
            site_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return aggregate.over(site_window) - F.zeroifnull(before_window)

    rolling_columns = []
    for days in (7, 365):
        n_days = aggregate_trailing(F.count("*"), days)
        rolling_columns += [
            n_days.alias(f"n_{days}"),
            (aggregate_trailing(F.sum("total"), days) / n_days).alias(f"mean_{days}"),
        ]
    return daily.withColumn("day_number", F.unix_date("date")).select(
        "site_id",
        "date",
        "total",
        *rolling_columns,
        F.sum("total").over(site_year_window).alias("year_to_date"),
        F.max("total")
        .over(site_window.rangeBetween(-364, -364))
        .alias("total_52_weeks_ago"),
    )


def peak_days(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` busiest days per site and year, with their day type and weather where available."""
    days = daily.withColumn("year", F.year("date"))
    peaks = top_k_per_group(
        days, top_k, key=["site_id", "year"], order=[F.desc("total"), "date"]
    )
    return (
        attach_day_types(peaks, calendar, "left")
        .join(weather, "date", "left")
        .select(
            "site_id", "year", "rank", "date", "total", "day_type", "temp_max", "rain"
        )
    )


def traffic_rollup(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up measured traffic by site or network; by month, year or all time; and by day type or all days.

    Days are pre-aggregated to site-months before the grouping sets expand them. Each network row aggregates
    one row per site, which gives the exact number of sites without a distinct count.
    """
    rollup_aggs = [
        F.sum("n_site_days").alias("n_site_days"),
        F.sum("sum_total").alias("sum_total"),
        F.max("max_total").alias("max_total"),
    ]
    periods = (["year", "month"], ["year"], [])
    grouping_sets = [
        ["site_id", *period, *day_type]
        for period in periods
        for day_type in (["day_type"], [])
    ]
    by_site = (
        attach_day_types(daily, calendar)
        .groupBy("site_id", *year_and_month(), "day_type")
        .agg(
            F.count("*").alias("n_site_days"),
            F.sum("total").alias("sum_total"),
            F.max("total").alias("max_total"),
        )
        .groupingSets(grouping_sets, "site_id", "year", "month", "day_type")
        .agg(*rollup_aggs)
        .withColumns(
            {"period": period_label(), "day_type": F.expr("coalesce(day_type, 'all')")}
        )
    )
    by_network = by_site.groupBy("period", "day_type").agg(
        F.count("*").alias("n_sites"), *rollup_aggs
    )
    metrics = [
        "n_site_days",
        "sum_total",
        "max_total",
        "sum_total / n_site_days AS mean_total",
    ]
    return by_site.selectExpr(
        "'site' AS scope", "site_id", "period", "day_type", "1L AS n_sites", *metrics
    ).unionByName(
        by_network.selectExpr(
            "'network' AS scope",
            "'' AS site_id",
            "period",
            "day_type",
            "n_sites",
            *metrics,
        )
    )


def date_factors(daily: DataFrame, continuous_days: int = 270) -> DataFrame:
    """Return `date, factor`: the mean ratio of daily total to annual mean, at sites with at least `continuous_days` that year."""
    return (
        _filter_continuous_site_years(_partition_by_site_year(daily), continuous_days)
        .groupBy("date")
        .agg(F.expr("avg(ratio) AS factor"))
    )


def expand_short_counts(daily: DataFrame, continuous_days: int = 270) -> DataFrame:
    """Estimate each site's annual average daily traffic from its measured days.

    Sites with at least `continuous_days` in a year provide each date's factor relative to the annual mean.
    The factors are safe to broadcast: one row per date is under four million rows even across all valid years.
    """
    return (
        _partition_by_site_year(daily)
        .join(F.broadcast(date_factors(daily, continuous_days)), "date", "left")
        .groupBy("site_id", "year")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("total").alias("observed_mean"),
            F.expr(ESTIMATED_ADT),
        )
    )


def backtest_short_counts(
    daily: DataFrame, lengths: Sequence[int], continuous_days: int = 270
) -> DataFrame:
    """Measure the percentage error of `expand_short_counts` by count length (`n_days`) and `start_month`.

    Every run of consecutive days at a continuous site is a trial. It is expanded with the factors of the
    other continuous sites and compared with the site's actual mean for that year. These leave-one-out factors
    subtract the site's own ratio from one broadcast sum per date, which avoids a pairwise join of sites.
    """
    days = _filter_continuous_site_years(
        _partition_by_site_year(daily), continuous_days
    )
    ratio_sums = days.groupBy("date").agg(
        F.expr("sum(ratio) AS ratios"), F.expr("count(*) - 1 AS n_others")
    )
    site_year_window = Window.partitionBy("site_id", "year").orderBy("date")

    def compute_error_pct(n_days: int) -> Column:
        trial_window = site_year_window.rowsBetween(0, n_days - 1)
        is_consecutive = (
            F.datediff(F.lead("date", n_days - 1).over(site_year_window), "date")
            == n_days - 1
        )
        return F.when(
            is_consecutive,
            100
            * (
                F.sum("ratio").over(trial_window) / F.sum("factor").over(trial_window)
                - 1
            ),
        )

    error_columns = {n_days: f"error_{n_days}" for n_days in lengths}
    errors_by_start = (
        days.join(F.broadcast(ratio_sums.filter("n_others > 0")), "date")
        .withColumn("factor", F.expr("(ratios - ratio) / n_others"))
        .select(
            "site_id",
            F.month("date").alias("start_month"),
            *(compute_error_pct(n).alias(name) for n, name in error_columns.items()),
        )
    )
    stack_args = ", ".join(
        f"{n_days}, {name}" for n_days, name in error_columns.items()
    )
    trials = checkpoint(errors_by_start).selectExpr(
        "*", f"stack({len(error_columns)}, {stack_args}) AS (n_days, error)"
    )
    trials = trials.filter("error IS NOT NULL").withColumn("miss", F.abs("error"))
    key = ["n_days", "start_month"]
    error_stats = trials.groupBy(*key).agg(
        F.count("*").alias("n_trials"),
        F.count_distinct("site_id").alias("n_sites"),
        F.avg("error").alias("bias_pct"),
        F.avg("miss").alias("mean_abs_pct"),
    )
    return error_stats.join(
        exact_percentile(trials, key, "miss", 90), key
    ).withColumnRenamed("percentile", "p90_abs_pct")


def _partition_by_site_year(daily: DataFrame) -> DataFrame:
    days = daily.filter("total > 0").selectExpr(
        "site_id", "year(date) AS year", "date", "total"
    )
    return days.repartition("site_id", "year")


def _filter_continuous_site_years(days: DataFrame, min_days: int) -> DataFrame:
    """Keep site-years with at least `min_days`, adding the `ratio` of each day's total to the site-year mean."""
    site_year_window = Window.partitionBy("site_id", "year")
    metrics = {
        "n_counted": F.count("*").over(site_year_window),
        "ratio": F.col("total") / F.avg("total").over(site_year_window),
    }
    return days.withColumns(metrics).filter(F.col("n_counted") >= min_days)
