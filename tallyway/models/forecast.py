"""Daily and monthly year-ahead traffic forecasts for each site."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.stats import clamp
from tallyway.models.expected import (
    build_date_features,
    fit_each_site,
    traffic_from_log,
)
from tallyway.models.site_fit import SiteFit
from tallyway.session import checkpoint

_SERIES_KEY = ["site_id", "day_type"]

# Exponential decay: the weight of each year relative to the following year.
_DECAY_FACTOR = 0.8
# Shrinkage prior for site seasonality, equivalent to this many extra recent years that match the network.
_SEASON_PRIOR_YEARS = 0.3
# Minimum months for a year to contribute to seasonality, and number of trailing months used for the level.
_FULL_YEAR_MONTHS = 11
_LEVEL_MONTHS = 9
# Larger changes in log traffic are caused by splits and faults rather than by growth or seasonality.
_MAX_GROWTH = 0.25
_MAX_DEVIATION = 1.0


def predict_daily_counts(
    daily: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    year: int,
    min_training_days: int = 180,
) -> DataFrame:
    """Predict each site's measured days in `year` from earlier years' counts, the calendar and the weather."""
    features = build_date_features(weather, calendar).filter(pc.field("has_weather"))
    days = daily.filter(f"total > 0 AND year(date) <= {year}").selectExpr(
        "site_id",
        "date",
        "total AS actual",
        f"if(year(date) < {year}, ln(total), NULL) AS observed",
    )

    def predict(site: pa.Table, fit: SiteFit) -> pa.Table:
        is_training = np.asarray(site["observed"].is_valid())
        predictions = site.select(["site_id", "date", "actual"]).append_column(
            "expected", [fit.expected]
        )
        return predictions.filter(
            ~is_training & (is_training.sum() >= min_training_days)
        )

    fitted = fit_each_site(
        days,
        features,
        predict,
        "site_id string, date date, actual bigint, expected double",
    )
    return fitted.select(
        "site_id", "date", "actual", traffic_from_log("expected").alias("predicted")
    )


def forecast_monthly_adt(
    counts: DataFrame, year: int, min_months: int = 6
) -> DataFrame:
    """Forecast all twelve months of `year` for each series with at least `min_months` in the previous year.

    On the log scale, the forecast is the sum of four components, all estimated from earlier years only:

    - the network seasonality for the day type;
    - the site's deviation from that seasonality, weighted towards recent years;
    - the series level, a median of the trailing months, which tracks a recent shift but is robust to spikes;
    - the network's mean annual growth.
    """
    valid_counts = checkpoint(counts.filter(f"adt > 0 AND year <= {year}"))
    weight_sql = f"pow({_DECAY_FACTOR}, {year - 1} - year) AS weight"
    history = valid_counts.filter(F.col("year") < year).selectExpr(
        "*", "ln(adt) AS value", weight_sql
    )
    seasonality = checkpoint(_network_seasonality(history))
    adjusted = _join_seasonality(history, seasonality).withColumn(
        "value", F.expr("value - season")
    )
    forecast_months = (
        _estimate_levels(
            _with_site_seasonality(adjusted.repartition("site_id")).filter(
                F.col("year") == year - 1
            )
        )
        .filter(F.col("n_months") >= min_months)
        .selectExpr("*", f"{year} AS year", "explode(sequence(1, 12)) AS month")
    )
    actuals = valid_counts.filter(F.col("year") == year).withColumnRenamed(
        "adt", "actual"
    )
    log_forecast = (
        F.expr("level + season + own_season[month - 1]")
        + _mean_annual_growth(adjusted).scalar()
    )
    return (
        _join_seasonality(forecast_months, seasonality).join(
            actuals, [*_SERIES_KEY, "year", "month"], "left"
        )
        # Round so that floating-point summation order does not affect the result.
        .select(
            *_SERIES_KEY,
            "year",
            "month",
            "actual",
            F.exp(F.round(log_forecast, 6)).alias("forecast"),
        )
    )


def _network_seasonality(history: DataFrame) -> DataFrame:
    """Return the mean deviation from each series' annual level, per day type and month (at most 48 rows)."""
    year_window = Window.partitionBy(*_SERIES_KEY, "year")
    return (
        history.withColumns(
            {
                "n_months": F.count("*").over(year_window),
                "level": F.avg("value").over(year_window),
            }
        )
        .filter(F.col("n_months") >= _FULL_YEAR_MONTHS)
        .groupBy("day_type", "month")
        .agg(F.expr("avg(value - level) AS season"))
    )


def _join_seasonality(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    return df.join(F.broadcast(seasonality), ["day_type", "month"], "left").fillna(
        0.0, ["season"]
    )


def _with_site_seasonality(adjusted: DataFrame) -> DataFrame:
    """Add `own_season`, an array of the site's twelve monthly effects net of the network seasonality."""
    level = F.avg("value").over(Window.partitionBy(*_SERIES_KEY, "year"))
    site_window = Window.partitionBy("site_id")

    def month_effect(month: int) -> Column:
        weight = F.when(F.col("month") == month, F.col("weight")).otherwise(0.0)
        return F.sum(weight * F.col("deviation")).over(site_window) / (
            F.sum(weight).over(site_window) + _SEASON_PRIOR_YEARS
        )

    deviations = adjusted.withColumn(
        "deviation", clamp(F.col("value") - level, -_MAX_DEVIATION, _MAX_DEVIATION)
    )
    return deviations.withColumn(
        "own_season", F.array(*map(month_effect, range(1, 13)))
    )


def _estimate_levels(last_year: DataFrame) -> DataFrame:
    """Return each series' `own_season`, `n_months` last year, and `level` net of network and site seasonality."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*_SERIES_KEY).orderBy(F.desc("month"))
    )
    return (
        last_year.withColumn("age", recency_rank)
        .groupBy(*_SERIES_KEY, "own_season")
        .agg(
            F.count("*").alias("n_months"),
            F.expr(
                f"median(value - own_season[month - 1]) FILTER (WHERE age <= {_LEVEL_MONTHS}) AS level"
            ),
        )
    )


def _mean_annual_growth(adjusted: DataFrame) -> DataFrame:
    """Return the weighted mean year-over-year change in series level, as a single-value DataFrame."""
    previous_year_window = (
        Window.partitionBy(*_SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        adjusted.groupBy(*_SERIES_KEY, "year", "weight")
        .agg(F.avg("value").alias("level"))
        .withColumn(
            "growth", F.col("level") - F.max("level").over(previous_year_window)
        )
        .filter(F.abs("growth") <= _MAX_GROWTH)
        .agg(F.expr("zeroifnull(try_divide(sum(weight * growth), sum(weight)))"))
    )
