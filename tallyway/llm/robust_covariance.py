"""Minimum covariance determinant (MCD) estimation for many groups at once, using built-in Spark functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest
covariance determinant. It is found with concentration steps (Rousseeuw and Van Driessen, 1999): keep
the points closest to the current estimate, re-estimate, and repeat while the determinant decreases.

No task processes a whole group. Each step aggregates moments into narrow distance bins (rings), then sums
each group's few thousand bins in order of increasing distance, with a fractional weight for the last one.

A point is a row with a non-null `group` and a `vector`. A model is a row with `group`, `centre`,
`precision` (the inverse of the covariance) and `log_det`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.llm.skew import checkpoint_step, salted_left_join

# Number of distance bins per unit of ln(squared distance).
_N_RINGS = 64
# Sums of products of multiples of 1 / _GRID_RESOLUTION are exact, so they do not depend on summation order.
_GRID_RESOLUTION = 1024
_MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class CovarianceModels:
    """One model for each of `n_groups` groups, in `n_axes` dimensions."""

    rows: DataFrame
    n_groups: int
    n_axes: int

    def measure(self, points: DataFrame) -> DataFrame:
        """Left-join each point to its group's model and add `distance2`, the squared Mahalanobis distance.

        If there are too many models to broadcast, the join is salted because group sizes may be heavily skewed.
        """
        terms = [
            f"{1 if i == j else 2} * precision[{i}][{j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(self.n_axes), 2)
        ]
        if self.n_groups <= _MAX_BROADCAST_GROUPS:
            joined = points.join(F.broadcast(self.rows), "group", "left")
        else:
            joined = salted_left_join(points, self.rows, "group", spread_by="*")
        return joined.withColumn("distance2", F.abs(F.expr(" + ".join(terms))))


def round_to_grid(value: Column) -> Column:
    """Round a coordinate so that the estimates do not depend on row order."""
    return F.rint(value * _GRID_RESOLUTION) / _GRID_RESOLUTION


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> CovarianceModels:
    """Fit a reweighted MCD estimate for each group, using the fraction `support` of its points.

    `floors` are per-axis standard deviations whose squares are added to the covariance diagonal. They keep it
    invertible when most points are identical, as in a single-point group. One run is initialised from the mean
    and one from the median; each stops once the log determinant decreases by less than `tolerance`.
    """
    axes = range(len(floors))
    axis_pairs = list(combinations_with_replacement(axes, 2))
    terms = {"n": "1D", **{f"s{i}": f"vector[{i}]" for i in axes}}
    terms |= {f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in axis_pairs}
    moments = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    mean = F.expr(f"array({', '.join(f's{i} / n' for i in axes)})")

    def covariance_sql(i: int, j: int) -> str:
        return f"(s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"

    def estimate_models(
        moment_sums: DataFrame, centre: Column = mean, factor: float | str = 1
    ) -> DataFrame:
        inverse = _invert_matrix(
            lambda i, j: f"{factor} * {covariance_sql(i, j)} + {floors[i] ** 2 * (i == j)}D",
            len(floors),
        )
        return moment_sums.select(
            "*", centre.alias("centre"), F.inline(F.array(inverse))
        )

    # Values are rounded to the grid, so an exact median stores one counter per distinct value, not per point.
    medians = F.array(*(F.expr(f"median(vector[{i}])") for i in axes)).alias("medians")
    initial_stats = (
        points.groupBy("group")
        .agg(medians, *moments)
        .withColumn("start", F.explode(F.lit([0, 1])))
    )
    active_models = estimate_models(
        initial_stats,
        F.when(F.col("start") == 0, F.col("medians")).otherwise(mean),
        factor="start",
    )
    active_models = checkpoint_step(
        active_models.withColumn("log_det", F.lit(math.inf))
    )
    n_groups = active_models.count() // 2

    def compute_distances(models: DataFrame) -> DataFrame:
        models = CovarianceModels(
            models.select("group", "start", "centre", "precision", "log_det"),
            n_groups,
            len(floors),
        )
        return models.measure(points).filter("start IS NOT NULL")

    run_window = Window.partitionBy("group", "start")
    remaining_support = (
        F.ceil(F.sum("n").over(run_window) * support)
        - F.sum("n").over(run_window.orderBy("ring"))
        + F.col("n")
    )
    distance_bin = F.floor(F.log(F.col("distance2") + 1e-6) * _N_RINGS).alias("ring")
    iterations = []
    while not iterations or not active_models.isEmpty():
        bins = (
            compute_distances(active_models)
            .groupBy("group", "start", F.col("log_det").alias("before"), distance_bin)
            .agg(*moments)
        )
        support_bins = bins.withColumn(
            "share", F.least(remaining_support / F.col("n"), F.lit(1))
        ).filter("share > 0")
        moment_sums = support_bins.groupBy("group", "start", "before").agg(
            *(F.expr(f"sum(share * {name}) AS {name}") for name in terms)
        )
        iterations.append(checkpoint_step(estimate_models(moment_sums)))
        active_models = iterations[-1].filter(
            F.col("log_det") < F.col("before") - tolerance
        )

    best_fits = (
        reduce(DataFrame.union, iterations)
        .groupBy("group")
        .agg(F.min(F.struct("log_det", "start", *terms)).alias("b"))
    )
    raw_models = estimate_models(
        best_fits.select("group", "b.*").drop("log_det"),
        factor=_consistency_factor(support, len(floors)),
    )
    inliers = compute_distances(raw_models).filter(
        F.col("distance2") <= chi2_quantile(0.975, len(floors))
    )
    reweighted_models = estimate_models(
        inliers.groupBy("group").agg(*moments),
        factor=_consistency_factor(0.975, len(floors)),
    )
    return CovarianceModels(
        checkpoint_step(
            reweighted_models.select("group", "centre", "precision", "log_det")
        ),
        n_groups,
        len(floors),
    )


def chi2_quantile(probability: float, dof: int) -> float:
    """Return a chi-squared quantile for `dof` degrees of freedom, using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(fraction: float, n_dims: int) -> float:
    """Return the factor that corrects a covariance estimated from the central `fraction` of a normal distribution."""
    if fraction >= 1:
        return 1.0
    return fraction / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (chi2_quantile(fraction, n_dims) / (n_dims + 2)) ** (1 / 3)
    )


def _invert_matrix(entry_sql: Callable[[int, int], str], size: int) -> Column:
    """Compute the inverse (`precision`) and `log_det` of a positive definite matrix using the sweep operator."""
    matrix_sql = ", ".join(
        f"array({', '.join(entry_sql(i, j) for j in range(size))})" for i in range(size)
    )
    return F.expr(
        f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('m', array({matrix_sql}), 'log_det', 0D),
            (a, k) -> named_struct(
                'm', transform(a.m, (line, i) -> transform(line, (x, j) -> CASE
                    WHEN i = k AND j = k THEN -1 / x
                    WHEN i = k OR j = k THEN x / a.m[k][k]
                    ELSE x - line[k] * a.m[k][j] / a.m[k][k] END)),
                'log_det', a.log_det + ln(a.m[k][k])),
            a -> named_struct('precision', transform(a.m, line -> transform(line, x -> -x)), 'log_det', a.log_det))"""
    )
