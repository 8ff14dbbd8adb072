"""Split legacy workday values, which cover Monday to Saturday, into Monday-to-Friday and Saturday traffic.

The only unknown for such a month is the ratio between the two. The log ratio is modelled as the sum of

- a network-wide effect for that month, since conditions such as a rainy Saturday affect all sites;
- a site effect, estimated from the months in which both values are known. With few such months, it shrinks
  towards a prior based on the site's Sunday traffic, which distinguishes commuter from leisure routes.

Every step is either a sum or median over one site's months, or a network-wide sum per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.day_types import CALENDAR_TYPES, MON_FRI, SAT, SUN_HOLIDAY
from tallyway.functions.stats import clamp
from tallyway.session import checkpoint

# Shrink the monthly network effect by averaging in this many pseudo-sites with a zero residual.
_PRIOR_SITES = 3
# Weight of the Sunday-based prior, in observed months.
_PRIOR_MONTHS = 0.25
# Log-scale clipping bounds for a site-month's residual and for a site's Sunday ratio.
_MAX_RESIDUAL = 0.7
_MAX_SUNDAY_LOG_RATIO = 3.0


def recover_legacy_day_types(
    monthly_values: DataFrame,
    day_counts: DataFrame,
    legacy_until: int,
    holdout_every: int | None = 4,
) -> DataFrame:
    """Split each positive `workday_adt` up to `legacy_until` into `mon_fri_adt` and `sat_adt`.

    Both are positive, and their day-weighted mean is the workday value. `published_sat` is the Saturday
    value from `monthly_values`, if one exists and implies positive Monday-to-Friday traffic. `kind` is

    - 'published': the published value is used;
    - 'holdout': the published value is held out to measure model error. `holdout_every=None` disables this;
    - 'estimated': there is no usable published value.
    """
    is_holdout = (
        f"pmod(year + length(site_id), {holdout_every}) = 0"
        if holdout_every
        else "false"
    )
    site_months = checkpoint(
        _with_median_log_ratios(
            _build_site_months(monthly_values, day_counts, legacy_until, is_holdout)
        )
    )
    residual = clamp(F.expr("log_ratio - habit"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    # Round so that floating-point summation order does not affect the estimates.
    month_effect = F.round(
        F.zeroifnull(F.sum(residual)) / (F.count(residual) + _PRIOR_SITES), 6
    ).alias("swing")
    intercept, slope = _fit_sunday_regression(site_months)

    prior = f"{intercept}D + {slope}D * sunday"
    site_effect = f"(n_known * zeroifnull(habit) + {_PRIOR_MONTHS}D * ({prior})) / (n_known + {_PRIOR_MONTHS}D)"
    return (
        site_months.filter(F.col("year") <= legacy_until)
        .join(
            F.broadcast(site_months.groupBy("year", "month").agg(month_effect)),
            ["year", "month"],
        )
        .withColumn("ratio", F.expr(f"exp(coalesce(log_ratio, {site_effect} + swing))"))
        .selectExpr(
            "site_id",
            "year",
            "month",
            "kind",
            "weekday_adt AS workday_adt",
            "published_sat",
            "weekday_adt * (n_mon_fri + n_sat) / (n_mon_fri + n_sat * ratio) AS mon_fri_adt",
            "if(kind = 'published', published_sat, ratio * mon_fri_adt) AS sat_adt",
        )
    )


def _build_site_months(
    monthly_values: DataFrame, day_counts: DataFrame, legacy_until: int, is_holdout: str
) -> DataFrame:
    """Return one row per site and month across all years, with `log_ratio` set where known and not held out."""
    month_days = (
        day_counts.groupBy("year", "month")
        .pivot("day_type", [MON_FRI, SAT])
        .max("n_days")
    )
    month_days = month_days.withColumnsRenamed(
        {MON_FRI: "n_mon_fri", SAT: "n_sat"}
    ).dropna()
    is_legacy = f"year <= {legacy_until}"
    return (
        monthly_values.filter("adt > 0")
        .repartition("site_id")
        .groupBy("site_id", "year", "month")
        .agg(
            *(
                F.expr(f"max(adt) FILTER (WHERE day_type = '{name}') AS {name}")
                for name in CALENDAR_TYPES
            )
        )
        .withColumnRenamed(MON_FRI, "weekday_adt")
        .filter("weekday_adt IS NOT NULL")
        .join(F.broadcast(month_days), ["year", "month"])
        .selectExpr(
            "*",
            f"if({is_legacy}, (weekday_adt * (n_mon_fri + n_sat) - {SAT} * n_sat) / n_mon_fri, weekday_adt) AS rest",
            f"if(rest > 0, {SAT}, NULL) AS published_sat",
            f"CASE WHEN published_sat IS NULL THEN 'estimated' WHEN {is_legacy} AND {is_holdout} THEN 'holdout' "
            "ELSE 'published' END AS kind",
            "if(kind = 'published', ln(published_sat / rest), NULL) AS log_ratio",
        )
    )


def _with_median_log_ratios(site_months: DataFrame) -> DataFrame:
    """Add each site's median Saturday log ratio (`habit`, over `n_known` months) and Sunday log ratio (`sunday`)."""
    site_window = Window.partitionBy("site_id")
    sunday_log_ratio = F.zeroifnull(
        F.median(F.expr(f"ln({SUN_HOLIDAY} / weekday_adt)")).over(site_window)
    )
    return site_months.select(
        "*",
        F.median("log_ratio").over(site_window).alias("habit"),
        F.count("log_ratio").over(site_window).alias("n_known"),
        clamp(sunday_log_ratio, -_MAX_SUNDAY_LOG_RATIO, _MAX_SUNDAY_LOG_RATIO).alias(
            "sunday"
        ),
    ).drop("rest", SAT, SUN_HOLIDAY)


def _fit_sunday_regression(site_months: DataFrame) -> tuple[float, float]:
    """Regress the sites' Saturday log ratios on their Sunday log ratios and return the intercept and slope.

    The slope is clamped to [0, 1] because Saturday traffic lies between weekday and Sunday traffic.
    """
    slope = clamp(F.zeroifnull(F.regr_slope("habit", "sunday")), 0, 1)
    intercept = F.zeroifnull(F.avg("habit") - slope * F.avg("sunday"))
    return (
        site_months.filter("log_ratio IS NOT NULL")
        .agg(F.round(intercept, 6), F.round(slope, 6))
        .first()
    )
