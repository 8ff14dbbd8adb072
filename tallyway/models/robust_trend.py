"""Monthly growth estimates that are robust to a few faulty or relocated counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.order_statistics import exact_median
from tallyway.operators.trends import MONTHLY_TREND_KEY
from tallyway.session import checkpoint

# Number of bins that the clipping threshold is divided into.
_BINS_PER_CLIP = 256


def robust_monthly_trend(comparison: DataFrame) -> DataFrame:
    """Return the median and Huber location of the sites' growth ratios per basis, month and day type."""
    ratios = comparison.filter("adt > 0 AND base_adt > 0").selectExpr(
        *MONTHLY_TREND_KEY, "adt / base_adt AS ratio"
    )
    return huber_location(checkpoint(ratios), MONTHLY_TREND_KEY, "ratio").selectExpr(
        *MONTHLY_TREND_KEY,
        "n AS n_sites",
        "median AS median_ratio",
        "location AS robust_ratio",
    )


def huber_location(
    df: DataFrame, key: Sequence[str], value_col: str, clip_mads: float = 2.0
) -> DataFrame:
    """Return each group's count `n`, `median` and Huber `location`, at which the clipped residuals sum to 0.

    Residuals are clipped to `clip_mads` median absolute deviations. Every pass is a partial aggregation
    against one broadcast row per group, so `df` is never shuffled. This requires `key` to have bounded
    cardinality, as calendar periods do.
    """
    key = list(key)
    medians = checkpoint(exact_median(df, key, value_col))
    abs_deviations = df.join(F.broadcast(medians), key).selectExpr(
        *key, f"abs({value_col} - median) AS distance"
    )
    thresholds = exact_median(abs_deviations, key, "distance").selectExpr(
        *key, f"{clip_mads} * median AS k"
    )
    group_stats = checkpoint(medians.join(thresholds, key))
    # The location is within k of the median, so values more than 2k from the median are always clipped.
    scaled = df.join(F.broadcast(group_stats.filter("k > 0")), key).selectExpr(
        *key,
        "n",
        f"{_BINS_PER_CLIP} * greatest(-3, least(3, ({value_col} - median) / k)) AS x",
    )
    location_sql = f"median + k * zeroifnull(root) / {_BINS_PER_CLIP} AS location"
    return group_stats.join(_solve_huber_roots(scaled, key), key, "left").selectExpr(
        *key, "n", "median", location_sql
    )


def _solve_huber_roots(scaled: DataFrame, key: list[str]) -> DataFrame:
    """Find the exact `root` at which each group's `n` residuals of `x`, clipped to `_BINS_PER_CLIP`, sum to 0.

    The sum is piecewise linear and non-increasing, with a knot wherever a value stops or starts being clipped.
    The first pass finds the bin containing the zero crossing. The second sorts only the knots in that bin.
    """
    knots = scaled.selectExpr(
        *key,
        "n",
        f"stack(2, x - {_BINS_PER_CLIP}, 1, x + {_BINS_PER_CLIP}, -1) AS (place, turn)",
    )
    bin_ends = _linear_segments(
        knots,
        key,
        f"greatest(-{_BINS_PER_CLIP}, least({_BINS_PER_CLIP + 1}, floor(place) + 1))",
    )
    crossings = (
        bin_ends.filter("height <= slope * at")
        .groupBy(*key)
        .agg(F.min("at").alias("cell_end"))
    )
    preceding_knots = knots.join(F.broadcast(crossings), key).filter("place < cell_end")
    positive_segments = _linear_segments(
        preceding_knots, key, "if(place >= cell_end - 1, place, NULL)"
    ).filter("at IS NULL OR height > slope * at")
    return positive_segments.groupBy(*key).agg(
        F.expr("max(struct(at, try_divide(height, slope) AS root)).root AS root")
    )


def _linear_segments(knots: DataFrame, key: list[str], position_sql: str) -> DataFrame:
    """Accumulate the knots up to each value of `position_sql` (nulls first) into a linear segment.

    On each segment, the sum of clipped residuals at location m is `height - slope * m`.
    """
    cumulative_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("at"))
    sums = knots.groupBy(*key, "n", F.expr(position_sql).alias("at")).agg(
        F.expr("sum(turn) AS turn"), F.expr("sum(turn * place) AS lift")
    )
    intercept = F.col("n") * _BINS_PER_CLIP + F.sum("lift").over(cumulative_window)
    return sums.select(
        *key,
        "at",
        F.sum("turn").over(cumulative_window).alias("slope"),
        intercept.alias("height"),
    )
