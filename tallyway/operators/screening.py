"""Rule-based detection of faulty days, and annual totals that impute faulty and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.anomalies import ABNORMAL_SCORE, score_against_peer_days
from tallyway.operators.calendars import attach_day_types
from tallyway.operators.series import ESTIMATED_ADT, date_factors
from tallyway.session import checkpoint

# Counts below this threshold can repeat, or fall entirely in one direction, by chance.
_MIN_COUNT = 20
_STUCK_DAYS = 4
_SPIKE_FACTOR = 3


def screen_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a `reason` column that flags faulty days and is null for valid ones. The first matching rule applies:

    - 'negative': the total is below 0;
    - 'stuck': one of four or more consecutive dates with the same total, of 20 or more;
    - 'one_sided': one direction is 0 and the other 20 or more. A null direction is not a fault;
    - 'spike': an outlier among its peer days, and over three times their median. Applies only to `calendar` dates.
    """
    same_total_window = Window.partitionBy("site_id", "total").orderBy("date")
    ends_run = (
        F.datediff("date", F.lag("date", _STUCK_DAYS - 1).over(same_total_window))
        == _STUCK_DAYS - 1
    )
    reason_sql = f"""
        CASE WHEN total < 0 THEN 'negative'
             WHEN in_run AND total >= {_MIN_COUNT} THEN 'stuck'
             WHEN dir1 = 0 AND dir2 >= {_MIN_COUNT} OR dir2 = 0 AND dir1 >= {_MIN_COUNT} THEN 'one_sided'
             WHEN abs(score) > {ABNORMAL_SCORE} AND total > {_SPIKE_FACTOR} * median_total THEN 'spike'
        END AS reason"""
    return (
        score_against_peer_days(
            attach_day_types(daily.repartition("site_id"), calendar, "left")
        )
        .withColumn("ends_run", ends_run)
        .withColumn(
            "in_run",
            F.bool_or("ends_run").over(
                same_total_window.rowsBetween(0, _STUCK_DAYS - 1)
            ),
        )
        .selectExpr(*daily.columns, reason_sql)
    )


def annual_totals(screened: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the total measured on valid days per site and year, and an `annual_total` that imputes the rest.

    Each calendar year is clipped to the site's overall first and last date.
    A faulty or missing date is imputed as the site's estimated daily average for that year, times the
    date's factor at the continuous sites, or 1 if none of them has data for that date. The total is
    null if no valid day allows an estimate. `dates` must fully cover every year in `screened`.

    Missing days are never materialised: their weight is the weight of the whole date range, taken from
    cumulative sums, minus that of the valid days.
    """
    weight = F.coalesce("factor", F.lit(1.0))
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(F.year("date")).orderBy("date")
    )
    factors = dates.join(
        date_factors(screened.filter("reason IS NULL")), "date", "left"
    )
    factors = factors.select(
        "date", "factor", weight.alias("weight"), cumulative_weight.alias("through")
    )
    factors = F.broadcast(checkpoint(factors))

    is_valid = F.col("reason").isNull()
    site_window = Window.partitionBy("site_id").orderBy("year")
    is_first_year, is_last_year = (
        offset_fn("year").over(site_window).isNull() for offset_fn in (F.lag, F.lead)
    )
    return (
        screened.join(factors, "date")
        .withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name in ("total", "factor", "weight")
            }
        )
        .groupBy("site_id", F.year("date").alias("year"))
        .agg(
            F.count_if(is_valid).alias("n_valid"),
            F.count("reason").alias("n_faulty"),
            F.zeroifnull(F.sum("total")).alias("measured_total"),
            F.sum("weight").alias("valid_weight"),
            F.expr(ESTIMATED_ADT),
            F.min("date").alias("opens"),
            F.max("date").alias("closes"),
        )
        .withColumn(
            "opens",
            F.when(is_first_year, F.col("opens")).otherwise(
                F.expr("make_date(year, 1, 1)")
            ),
        )
        .withColumn(
            "closes",
            F.when(is_last_year, F.col("closes")).otherwise(
                F.expr("make_date(year, 12, 31)")
            ),
        )
        .join(
            factors.selectExpr("date AS opens", "through - weight AS before"), "opens"
        )
        .join(factors.selectExpr("date AS closes", "through"), "closes")
        .withColumn(
            "n_missing", F.expr("datediff(closes, opens) + 1 - n_valid - n_faulty")
        )
        .selectExpr(
            "site_id",
            "year",
            "n_valid",
            "n_faulty",
            "n_missing",
            "measured_total",
            "measured_total + estimated_adt * if(n_faulty + n_missing = 0, 0, through - before - valid_weight)"
            " AS annual_total",
        )
    )
