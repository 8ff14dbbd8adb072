"""Impute daily counts that are missing because of counter outages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.models.expected import (
    MAX_RESIDUAL,
    build_date_features,
    to_epoch_days,
    fit_each_site,
    traffic_from_log,
    estimate_network_effect,
)
from tallyway.models.site_fit import SiteFit
from tallyway.session import checkpoint

# Half-width in days, and per-day exponential decay, of the kernel used to estimate the local level.
_NEARBY_DAYS = 10
_NEARBY_DECAY = 0.8
# Shrinkage prior for the local level, equivalent to this many extra days with a zero residual.
_NEARBY_PRIOR_DAYS = 4


def impute_missing_days(
    daily: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    holdout_one_in: int | None = 10,
) -> DataFrame:
    """Impute the days missing in outages ('gap'), and a held-out sample for measuring the error ('holdout').

    Each estimate combines the site's model, its local level on nearby days, and the network effect for
    the date. Held-out counts are excluded from all three. Pass `holdout_one_in=None` to disable the holdout.
    """
    features = build_date_features(weather, calendar)
    holdout_sql = (
        f"(dayofyear(date) + length(site_id)) % {holdout_one_in} = 0"
        if holdout_one_in
        else "false"
    )
    first_date, last_date = (f"DATE '{features['date'][i]}'" for i in (0, -1))
    days = _explode_date_range(
        daily,
        start=f"greatest(gap_start, {first_date})",
        stop=f"least(date, {last_date})",
    )
    return _impute_days(days, features, holdout_sql)


def complete_daily_counts(
    daily: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    max_silent_years: int = 10,
) -> DataFrame:
    """Return the measured days plus an imputed row for each outage day: `site_id, date, total, estimated`.

    Negative totals are treated as missing and imputed too. Gaps spanning more than `max_silent_years` full
    calendar years are not treated as outages. `calendar` must cover all dates in `daily` and in the outages.
    """
    daily = daily.withColumn("total", F.expr("if(total > 0, total, NULL)"))
    is_outage = f"year(date) - year(gap_start - 1) - 1 <= {max_silent_years}"
    days = _explode_date_range(
        daily, start=f"if({is_outage}, gap_start, date)", stop="date"
    )
    estimates = _impute_days(
        days, build_date_features(weather, calendar), hidden="false"
    )
    return (
        daily.filter("total > 0")
        .selectExpr("site_id", "date", "total", "false AS estimated")
        .union(
            estimates.selectExpr("site_id", "date", "bigint(round(estimate))", "true")
        )
    )


def _impute_days(days: DataFrame, features: pa.Table, hidden: str) -> DataFrame:
    """Impute the days with a null total, and the holdout days that match the SQL predicate `hidden`."""
    days = days.filter("total IS NULL OR total > 0").selectExpr(
        "site_id",
        "date",
        f"CASE WHEN total IS NULL THEN 'gap' WHEN {hidden} THEN 'holdout' END AS kind",
        "if(kind = 'holdout', total, NULL) AS actual",
        "if(kind IS NULL, ln(total), NULL) AS observed",
    )
    fitted = checkpoint(
        fit_each_site(
            days, features, _with_expected, f"{days.schema.toDDL()}, expected double"
        )
    )
    return (
        fitted.filter("kind IS NOT NULL")
        .join(F.broadcast(estimate_network_effect(fitted)), "date")
        .select(
            "site_id",
            "date",
            "kind",
            "actual",
            traffic_from_log("expected + swing").alias("estimate"),
        )
    )


def _explode_date_range(daily: DataFrame, start: str, stop: str) -> DataFrame:
    """Explode each row into one row per day from `start` to `stop`, with `total` null except on the original date.

    Both bounds are SQL expressions over the row's `date` and `gap_start`, the day after the site's previous row.
    """
    day_after_previous = F.date_add(
        F.lag("date").over(Window.partitionBy("site_id").orderBy("date")), 1
    )
    return (
        daily.withColumn("gap_start", F.coalesce(day_after_previous, "date"))
        .selectExpr(
            "site_id",
            "total",
            "date AS measured",
            f"{start} AS start",
            f"{stop} AS stop",
        )
        .filter("start <= stop")
        .selectExpr("*", "explode(sequence(start, stop)) AS date")
        .selectExpr("site_id", "date", "if(date = measured, total, NULL) AS total")
    )


def _with_expected(site: pa.Table, fit: SiteFit) -> pa.Table:
    """Add `expected`: the fitted value plus the weighted mean residual of nearby days, excluding the day itself."""
    weights = _NEARBY_DECAY ** np.abs(np.arange(-_NEARBY_DAYS, _NEARBY_DAYS + 1))
    weights[_NEARBY_DAYS] = 0
    epoch_days = to_epoch_days(site)
    day_offsets = epoch_days - epoch_days[0]

    def kernel_sum(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.bincount(day_offsets, values), weights)[
            day_offsets + _NEARBY_DAYS
        ]

    residuals = np.asarray(site["observed"]) - fit.expected
    is_inlier = np.abs(residuals) <= MAX_RESIDUAL
    local_level = kernel_sum(np.where(is_inlier, residuals, 0)) / (
        kernel_sum(is_inlier) + _NEARBY_PRIOR_DAYS
    )
    return site.append_column("expected", [fit.expected + local_level])
