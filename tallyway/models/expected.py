"""Expected daily traffic per site, the baseline for imputation, prediction and fault diagnosis.

Sites differ too much to share one model: on a warm Sunday, traffic drops on a commuter route and rises
on a leisure route. The data is therefore grouped by site, and a separate model of calendar, seasonal
and weather effects is fitted to each group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyway.functions.day_types import MON_FRI
from tallyway.functions.stats import clamp
from tallyway.models import weather as weather_model
from tallyway.models.site_fit import SiteFit, fit_site

_SEASON_ANGLE_SQL = "2 * pi() * dayofyear(date) / 365.25"
_CALENDAR_FEATURES = {
    **weather_model.DAY_TYPE_FEATURES,
    **{
        f"weekday_{day}": f"double(weekday = {day} AND day_type = '{MON_FRI}')"
        for day in (0, 1, 3, 4)
    },
    "season_cos": f"cos({_SEASON_ANGLE_SQL})",
    "season_sin": f"sin({_SEASON_ANGLE_SQL})",
}
_FEATURES = (*weather_model.WEATHER_FEATURES, *_CALENDAR_FEATURES)

# Cap on the absolute log-traffic residual that a single day can contribute to an average.
MAX_RESIDUAL = 1.0

# Shrinkage prior for the network effect, equivalent to this many extra sites with a zero residual.
_NETWORK_EFFECT_PRIOR_SITES = 5
# Approximately the log of the largest count that the tables can store.
_MAX_LOG_TRAFFIC = 43


def build_date_features(weather: DataFrame, calendar: DataFrame) -> pa.Table:
    """Return the model features and a `has_weather` flag for each calendar date, sorted by date.

    Missing readings are imputed with the mean for that month of the year. The table is only about
    40 KB per calendar year, so it is sent to each task once rather than joined to every count.
    """
    month_window = Window.partitionBy(F.month("date"))
    readings = {
        name: F.expr(sql) for name, sql in weather_model.WEATHER_FEATURES.items()
    }
    features = calendar.join(weather, "date", "left").select(
        "date",
        F.expr(f"({weather_model.HAS_WEATHER}) IS TRUE AS has_weather"),
        *(
            F.coalesce(x, F.avg(x).over(month_window), F.lit(0.0)).alias(name)
            for name, x in readings.items()
        ),
        *(F.expr(f"{sql} AS {name}") for name, sql in _CALENDAR_FEATURES.items()),
    )
    return features.toArrow().sort_by("date")


def fit_each_site(
    days: DataFrame,
    features: pa.Table,
    result_fn: Callable[[pa.Table, SiteFit], pa.Table],
    schema: str,
    with_changes: bool = True,
) -> DataFrame:
    """Fit a model to each site's `observed` log traffic and apply `result_fn` to the site's rows and fit.

    Days without features are dropped. Days where `observed` is null are predicted but excluded from
    training, and a site with only such days produces no rows.
    """
    feature_days = to_epoch_days(features)
    feature_matrix = np.column_stack([features[name] for name in _FEATURES])
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def fit_group(site: pa.Table) -> pa.Table:
        day, site_idx, feature_idx = np.intersect1d(
            to_epoch_days(site), feature_days, assume_unique=True, return_indices=True
        )
        site = site.take(site_idx)
        if site["observed"].null_count == len(site):
            return empty_result
        return result_fn(
            site,
            fit_site(
                day,
                feature_matrix[feature_idx],
                np.asarray(site["observed"]),
                with_changes,
            ),
        )

    return days.groupBy("site_id").applyInArrow(fit_group, schema)


def to_epoch_days(table: pa.Table) -> np.ndarray:
    """Convert the `date` column to days since the Unix epoch."""
    return np.asarray(table["date"].cast(pa.int32()))


def estimate_network_effect(fitted: DataFrame) -> DataFrame:
    """Return `date, swing`: the network-wide mean residual from the `expected` log traffic on each date.

    This captures effects that the features miss, such as a strike or unrecorded weather. It is shrunk
    towards 0 on dates with few observed sites.
    """
    residual = clamp(F.expr("observed - expected"), -MAX_RESIDUAL, MAX_RESIDUAL)
    network_effect = F.zeroifnull(F.sum(residual)) / (
        F.count(residual) + _NETWORK_EFFECT_PRIOR_SITES
    )
    # Round so that floating-point summation order does not affect the result.
    return fitted.groupBy("date").agg(F.round(network_effect, 6).alias("swing"))


def traffic_from_log(log_traffic: str) -> Column:
    """Convert a SQL expression for log traffic to traffic, capped so that outlier readings cannot overflow it."""
    return F.expr(f"exp(least({log_traffic}, {_MAX_LOG_TRAFFIC}))")
