"""Long-term trend analysis of monthly series, keyed by site and day type.

A series has at most one row per month, so it fits in a single task regardless of network size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.session import broadcast_if_small, checkpoint

_SERIES_KEY = ["site_id", "day_type"]
_MIN_MONTHS = 24


def decompose_monthly_traffic(
    counts: DataFrame, smoothing: float = 14_400
) -> DataFrame:
    """Add a smooth `trend`, a `seasonal_factor` and the `adjusted_adt` to each positive monthly value.

    Log traffic is modelled as a level plus a month-of-year effect. `smoothing` weights the level's squared
    second differences relative to the squared residuals, like lambda in the Hodrick-Prescott filter.
    Series with fewer than 24 values, or without all twelve calendar months, are dropped.
    """
    window = Window.partitionBy(*_SERIES_KEY)
    is_eligible = (F.count("*").over(window) >= _MIN_MONTHS) & (
        F.size(F.collect_set("month").over(window)) == 12
    )
    values = counts.filter("adt > 0").select(*_SERIES_KEY, "year", "month", "adt")

    def decompose(series: pa.Table) -> pa.Table:
        month = np.asarray(series["month"]) - 1
        adt = np.asarray(series["adt"])
        level, seasonal = _fit_trend_and_seasonality(
            12.0 * np.asarray(series["year"]) + month, month, np.log(adt), smoothing
        )
        components = {
            "trend": np.exp(level),
            "seasonal_factor": np.exp(seasonal),
            "adjusted_adt": adt / np.exp(seasonal),
        }
        return pa.table(dict(zip(series.column_names, series.columns)) | components)

    schema = f"{values.schema.toNullable().toDDL()}, trend double, seasonal_factor double, adjusted_adt double"
    eligible = values.withColumn("enough", is_eligible).filter("enough").drop("enough")
    return eligible.groupBy(*_SERIES_KEY).applyInArrow(decompose, schema)


def site_trend_significance(counts: DataFrame) -> DataFrame:
    """Estimate each series' median annual `growth_pct` over all same-month pairs, and test its significance.

    `score` is the number of increasing pairs minus the number of decreasing pairs, and `p_value` comes from the
    seasonal Mann-Kendall test. `q_value` applies the Benjamini-Hochberg correction across all sites of a day type.
    """
    pairwise_rates = """flatten(transform(years, (late, i) ->
        transform(slice(years, 1, i), early -> ln(late.adt / early.adt) / (late.year - early.year))))"""
    tie_counts = "transform(array_distinct(years.adt), adt -> bigint(size(filter(years.adt, other -> other = adt))))"
    variance = f"aggregate({tie_counts}, n * (n - 1) * (2 * n + 5), (rest, t) -> rest - t * (t - 1) * (2 * t + 5))"
    p_value_udf = F.arrow_udf(_two_sided_p_value, "double")
    trend_stats = checkpoint(
        counts.filter("adt > 0")
        .groupBy(*_SERIES_KEY, "month")
        .agg(
            F.expr("sort_array(collect_list((year, adt))) AS years"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
        .groupBy(*_SERIES_KEY)
        .agg(
            F.expr(f"sort_array(flatten(collect_list({pairwise_rates}))) AS rates"),
            F.expr(f"sum({variance}) / 18 AS variance"),
        )
        .selectExpr(
            *_SERIES_KEY,
            "bigint(size(rates)) AS n_pairs",
            "100 * expm1((rates[(size(rates) - 1) div 2] + rates[size(rates) div 2]) / 2) AS growth_pct",
            "aggregate(rates, 0L, (score, rate) -> score + bigint(sign(rate))) AS score",
            "variance",
        )
        .withColumn(
            "p_value",
            p_value_udf(
                F.expr(
                    "zeroifnull(try_divide(greatest(abs(score) - 1, 0), sqrt(variance)))"
                )
            ),
        )
        .drop("variance")
    )
    # Scores and variances are discrete and bounded by the calendar's length, so there are few distinct p-values.
    window = Window.partitionBy("day_type")
    scaled_p_value = (
        F.col("p_value")
        * F.sum("count").over(window)
        / F.sum("count").over(window.orderBy("p_value"))
    )
    q_value = F.min("scaled").over(window.orderBy(F.desc("p_value"))).alias("q_value")
    q_values = (
        trend_stats.groupBy("day_type", "p_value")
        .count()
        .withColumn("scaled", scaled_p_value)
    )
    q_values = broadcast_if_small(q_values.select("day_type", "p_value", q_value))
    return trend_stats.join(q_values, ["day_type", "p_value"]).select(
        *trend_stats.columns, "q_value"
    )


def _fit_trend_and_seasonality(
    time: np.ndarray, month: np.ndarray, observed: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Return the trend level and seasonal effect for each row.

    The penalty is equivalent to modelling the level as a linear trend plus a second-order random walk.
    Solving with its covariance needs only one unknown per observed month, regardless of gaps in the series.
    """
    time = time - time.min()
    min_time = np.minimum.outer(time, time)
    lag = np.abs(np.subtract.outer(time, time))
    covariance = min_time * (min_time - 1) * (
        (2 * min_time - 1) / 6 + lag / 2
    ) / smoothing + np.eye(len(time))
    design = np.column_stack([np.eye(12)[month], time / time.max()])
    system = np.block([[covariance, design], [design.T, np.zeros((13, 13))]])
    residuals, month_effects, _ = np.split(
        np.linalg.solve(system, np.append(observed, np.zeros(13))), [-13, -1]
    )
    seasonal = (month_effects - month_effects.mean())[month]
    return observed - residuals - seasonal, seasonal


def _two_sided_p_value(z: pa.Array) -> pa.Array:
    """Return the two-sided normal p-value for each `z`, evaluating each distinct value only once."""
    unique_z, inverse_indices = np.unique(z.to_numpy(), return_inverse=True)
    return pa.array(
        np.fromiter(map(math.erfc, unique_z / math.sqrt(2)), float)[inverse_indices]
    )
