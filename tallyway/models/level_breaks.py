"""Detect level breaks (change points) in each site's monthly series and rescale its history to the current level.

Each series is normalised by the network index, so changes shared by all sites are not detected as breaks.
The remainder is modelled as a level per segment, a month-of-year effect and a linear trend, so a site's own
seasonality and growth are not detected either. Each break adds a fixed penalty to the squared log error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.day_types import WORKDAY

BREAK_PENALTY = 0.4
RIDGE_PENALTY = 0.001
MIN_SEGMENT_LENGTH = 6
MIN_MONTHS = 24

# Convergence tolerance: the search stops when no step reduces the cost by at least this much.
_MIN_GAIN = 1e-7
_SEGMENTED_SCHEMA = (
    "site_id string, year int, month int, adt bigint, segment int, scale double"
)


def segment_series(counts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the workday values with a 1-based `segment` and the `scale` factor to the last segment's level.

    `index` is the output of `fit_network_index`. Only positive values in months with an index are used, and
    only for sites with at least `MIN_MONTHS` such values. Each task holds one site in memory at a time.
    """
    is_workday = F.col("day_type") == WORKDAY
    return (
        counts.filter(is_workday & (F.col("adt") > 0))
        .join(F.broadcast(index.filter(is_workday)), ["year", "month"])
        # Round so that floating-point summation order in the index cannot move a break.
        .selectExpr(
            "site_id",
            "year",
            "month",
            "adt",
            "ln(adt) - round(ln(traffic_index), 11) AS relative",
        )
        .withColumn("n_months", F.count("*").over(Window.partitionBy("site_id")))
        .filter(F.col("n_months") >= MIN_MONTHS)
        .groupBy("site_id")
        .applyInArrow(_segment_site, _SEGMENTED_SCHEMA)
    )


def adjusted_series(segmented: DataFrame) -> DataFrame:
    """Add `adjusted_adt`, each value rescaled to the level of the site's current counter."""
    return segmented.withColumn("adjusted_adt", F.expr("adt * scale")).drop("scale")


def level_breaks(segmented: DataFrame) -> DataFrame:
    """Return the starting `year` and `month` of each segment after the first, and the level change as a `factor`."""
    segment_window = Window.partitionBy("site_id").orderBy("segment")
    return (
        segmented.groupBy("site_id", "segment", "scale")
        .agg(F.min(F.struct("year", "month")).alias("first"))
        .select(
            "site_id",
            "first.*",
            "segment",
            (F.lag("scale").over(segment_window) / F.col("scale")).alias("factor"),
        )
        .filter("segment > 1")
    )


class SeriesModel:
    """Segmented regression of one site's time-ordered `values`. A break is the index of a segment's first row."""

    def __init__(self, year: np.ndarray, month: np.ndarray, values: np.ndarray) -> None:
        time = year + month / 12
        self._shared = np.column_stack([np.eye(12)[month - 1], time - time.mean()])
        self._values = values - values.mean()
        self._rows = np.arange(len(values))

    def best_breaks(self) -> list[int]:
        """Find breaks by local search, until adding, removing, moving or re-segmenting no longer lowers the cost."""
        cost, breaks = self.cost([]), []
        while True:
            removals = [breaks[:i] + breaks[i + 1 :] for i in range(len(breaks))]
            candidates = [
                self._cut_anew(breaks),
                *removals,
                *map(self._with_best_addition, [breaks, *removals]),
            ]
            best = min((self.cost(candidate), candidate) for candidate in candidates)
            if best[0] > cost - _MIN_GAIN:
                return breaks
            cost, breaks = best

    def segments(self, breaks: list[int]) -> np.ndarray:
        """Return the 0-based segment index of each row."""
        return np.searchsorted(breaks, self._rows, side="right")

    def levels(self, breaks: list[int]) -> np.ndarray:
        """Return the level of each segment, up to an additive constant."""
        return self._fit(breaks)[2][self._shared.shape[1] :]

    def cost(self, breaks: list[int]) -> float:
        """Return the residual sum of squares plus the ridge penalty on seasonality and trend and the break penalty."""
        design, _, coefficients = self._fit(breaks)
        return self._values @ (
            self._values - design @ coefficients
        ) + BREAK_PENALTY * len(breaks)

    def _fit(self, breaks: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix, its ridge-penalised Gram matrix, and the fitted coefficients."""
        design = np.column_stack(
            [self._shared, np.eye(len(breaks) + 1)[self.segments(breaks)]]
        )
        gram = design.T @ design + np.diag(
            RIDGE_PENALTY * (np.arange(design.shape[1]) < self._shared.shape[1])
        )
        return design, gram, np.linalg.solve(gram, design.T @ self._values)

    def _with_best_addition(self, breaks: list[int]) -> list[int]:
        """Add the break that lowers the cost most after refitting. Suffix sums score all candidates at once."""
        boundaries = np.array([0, *breaks, len(self._rows)])
        candidates = self._rows[
            np.abs(self._rows[:, None] - boundaries).min(axis=1) >= MIN_SEGMENT_LENGTH
        ]
        if not len(candidates):
            return breaks
        design, gram, coefficients = self._fit(breaks)
        design_sums, value_sums = (
            arr[::-1].cumsum(axis=0)[::-1][candidates] for arr in (design, self._values)
        )
        schur_complement = (
            len(self._rows)
            - candidates
            - (design_sums * np.linalg.solve(gram, design_sums.T).T).sum(axis=1)
        )
        gains = (value_sums - design_sums @ coefficients) ** 2 / schur_complement.clip(
            min=1e-12
        )
        return sorted([*breaks, int(candidates[gains.argmax()])])

    def _cut_anew(self, breaks: list[int]) -> list[int]:
        """Find the optimal segmentation by dynamic programming, holding seasonality and trend fixed.

        This catches changes where no single break outweighs its penalty, such as a temporary level shift.
        """
        season_and_trend = self._shared @ self._fit(breaks)[2][: self._shared.shape[1]]
        prefix_sums = np.append(0, (self._values - season_and_trend).cumsum())
        min_cost = np.append(0, np.full(len(self._rows), np.inf))
        last_break = np.zeros(len(prefix_sums), int)
        for end in range(MIN_SEGMENT_LENGTH, len(prefix_sums)):
            starts = slice(end - MIN_SEGMENT_LENGTH + 1)
            costs = min_cost[starts] - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (
                end - self._rows[starts]
            )
            last_break[end] = costs.argmin()
            min_cost[end] = costs[last_break[end]] + BREAK_PENALTY
        boundaries = [len(self._rows)]
        while last_break[boundaries[0]]:
            boundaries.insert(0, int(last_break[boundaries[0]]))
        return boundaries[:-1]


def _segment_site(site: pa.Table) -> pa.Table:
    site = site.sort_by([("year", "ascending"), ("month", "ascending")])
    model = SeriesModel(
        *(np.asarray(site[name]) for name in ("year", "month", "relative"))
    )
    breaks = model.best_breaks()
    segments = model.segments(breaks)
    levels = model.levels(breaks)
    new_columns = {
        "segment": segments.astype(np.int32) + 1,
        "scale": np.exp(levels[-1] - levels[segments]),
    }
    return pa.table(
        {name: site[name] for name in ("site_id", "year", "month", "adt")} | new_columns
    )
