"""Robust regression with change point detection, fitted to one site's daily traffic within a single task.

A site has at most one row per calendar day, so these arrays stay small regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Minimum duration, magnitude (in log traffic) and significance of a sustained level change.
MIN_CHANGE_DAYS = 28
MIN_STEP = 0.25
MIN_RAMP = 0.4
MIN_CHANGE_SIGMAS = 8.0

# Segmentation runs on the medians of blocks of this many rows, which are robust to spikes.
_BLOCK_ROWS = 7
_SEGMENT_SIGMAS = 3.5
_RIDGE_PENALTY = 0.1
_CLIP_SIGMAS = 2.5
_MIN_NOISE = 0.01
# The search repeatedly evaluates the same change points, so its fits are cached.
_FIT_CACHE_SIZE = 64


class ChangePoint(NamedTuple):
    """A sustained level change starting at day number `day`: a ramp if `gradual`, otherwise a step."""

    day: int
    gradual: bool


class SiteFit(NamedTuple):
    """Per-row `expected` log traffic and the `level` offset due to `changes`, plus the residual scale `noise`."""

    expected: np.ndarray
    level: np.ndarray
    changes: list[ChangePoint]
    noise: float


def fit_site(
    day: np.ndarray,
    features: np.ndarray,
    observed: np.ndarray,
    with_changes: bool = True,
) -> SiteFit:
    """Fit `observed` log traffic over ascending `day` numbers. NaN days are predicted but not used for fitting.

    A site may have any number of change points, but each incurs a penalty. Every iteration adds either the steps
    found by segmenting the residuals or the best single step or ramp, until the penalised cost stops improving.
    """
    is_observed = ~np.isnan(observed)
    observed_days = day[is_observed]
    base_design = np.column_stack(
        [np.ones(len(day)), features - features[is_observed].mean(axis=0)]
    )

    def build_design(changes: Sequence[ChangePoint]) -> np.ndarray:
        # Ramps are not extrapolated beyond the last observed day.
        change_columns = (
            (
                np.interp(day, [start, observed_days[-1]], [0, 1])
                if gradual
                else day >= start
            )
            for start, gradual in changes
        )
        return np.column_stack([base_design, *change_columns])

    @lru_cache(_FIT_CACHE_SIZE)
    def solve(
        *changes: ChangePoint,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        design = build_design(changes)[is_observed]
        coefs, clipped_residuals, noise = _huber_ridge(design, observed[is_observed])
        return coefs, observed[is_observed] - design @ coefs, clipped_residuals, noise

    @lru_cache(_FIT_CACHE_SIZE)
    def find_next_change(*changes: ChangePoint) -> ChangePoint:
        return _best_next_change(
            observed_days, build_design(changes)[is_observed], solve(*changes)[2]
        )

    def prune_small_changes(changes: list[ChangePoint]) -> list[ChangePoint]:
        while changes:
            sizes = abs(solve(*changes)[0][-len(changes) :]) / [
                MIN_RAMP if c.gradual else MIN_STEP for c in changes
            ]
            if sizes.min() >= 1:
                break
            changes = changes[: sizes.argmin()] + changes[sizes.argmin() + 1 :]
        return changes

    def refine(changes: list[ChangePoint]) -> tuple[float, list[ChangePoint]]:
        """Prune small changes and re-estimate each one given the others. Return the penalised cost and the changes."""
        changes = prune_small_changes(changes)
        for _ in range(2 * len(changes)):
            changes = [*changes[1:], find_next_change(*changes[1:])]
        changes = prune_small_changes(changes)
        mean_abs_error = np.abs(solve(*changes)[1]).clip(max=1).mean() + _MIN_NOISE
        return (
            2 * len(observed_days) * np.log(mean_abs_error)
            + MIN_CHANGE_SIGMAS**2 * len(changes),
            changes,
        )

    cost, changes = refine([])
    while with_changes and len(observed_days) > 2 * MIN_CHANGE_DAYS:
        steps = [
            ChangePoint(observed_days[row], gradual=False)
            for row in _find_change_points(solve(*changes)[1])
        ]
        new_cost, new_changes = min(
            refine(changes + added)
            for added in (steps, [find_next_change(*changes)])
            if added
        )
        if new_cost > cost - 1:
            break
        cost, changes = new_cost, new_changes
    coefs, _, _, noise = solve(*changes)
    effects = build_design(changes) * coefs
    return SiteFit(
        effects.sum(axis=1),
        effects[:, base_design.shape[1] :].sum(axis=1),
        sorted(changes),
        noise,
    )


def _inverse_normal_matrix(design: np.ndarray) -> np.ndarray:
    penalties = np.r_[0, np.full(design.shape[1] - 1, _RIDGE_PENALTY)]
    return np.linalg.inv(design.T @ design + np.diag(penalties))


def _huber_ridge(
    design: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return coefficients, clipped residuals and noise. Each iteration winsorises outliers around the previous fit."""
    ridge_operator = _inverse_normal_matrix(design) @ design.T
    winsorised = observed
    for _ in range(4):
        fitted = design @ (ridge_operator @ winsorised)
        noise = max(1.4826 * np.median(np.abs(observed - fitted)), _MIN_NOISE)
        winsorised = observed.clip(
            fitted - _CLIP_SIGMAS * noise, fitted + _CLIP_SIGMAS * noise
        )
    coefs = ridge_operator @ winsorised
    return coefs, winsorised - design @ coefs, noise


def _find_change_points(residuals: np.ndarray) -> list[int]:
    """Return the row indices of level changes, using optimal partitioning to minimise the penalised cost."""
    medians = np.median(
        residuals[: len(residuals) // _BLOCK_ROWS * _BLOCK_ROWS].reshape(
            -1, _BLOCK_ROWS
        ),
        axis=1,
    )
    min_blocks = MIN_CHANGE_DAYS // _BLOCK_ROWS
    noise = 1.4826 * np.median(np.abs(np.diff(medians))) / np.sqrt(2)
    penalty = max((_SEGMENT_SIGMAS * noise) ** 2, MIN_STEP**2 * min_blocks / 2)
    cumsums = np.append(0, medians.cumsum())
    lengths = np.arange(len(medians) + 1.0)
    best_cost = np.append(0, np.full(len(medians), np.inf))
    last_start = np.zeros(len(cumsums), int)
    for end in range(min_blocks, len(cumsums)):
        starts = slice(end - min_blocks + 1)
        costs = (
            best_cost[starts]
            + penalty
            - (cumsums[end] - cumsums[starts]) ** 2 / lengths[end : min_blocks - 1 : -1]
        )
        last_start[end] = costs.argmin()
        best_cost[end] = costs[last_start[end]]
    boundaries = [last_start[-1]]
    while boundaries[-1]:
        boundaries.append(last_start[boundaries[-1]])
    return [boundary * _BLOCK_ROWS for boundary in boundaries[:-1]]


def _best_next_change(
    day: np.ndarray, design: np.ndarray, residuals: np.ndarray
) -> ChangePoint:
    """Return the step or ramp that reduces the squared error the most.

    Suffix sums score all candidate start days at once, in linear time.
    """

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum(axis=0)[::-1]

    def pick_best(
        products: np.ndarray, norms: np.ndarray, gradual: bool
    ) -> tuple[float, ChangePoint]:
        design_products = products[:, 1:-1]
        orthogonal_norms = norms - np.einsum(
            "ij,ij->i", design_products @ inverse, design_products
        )
        gains = (products[:, 0] ** 2 / orthogonal_norms.clip(min=1e-6))[
            MIN_CHANGE_DAYS:-MIN_CHANGE_DAYS
        ]
        return gains.max(), ChangePoint(day[gains.argmax() + MIN_CHANGE_DAYS], gradual)

    inverse = _inverse_normal_matrix(design)
    time = (day - day[-1])[:, None] / 365
    columns = np.column_stack([residuals, design, time])
    step_sums = suffix_sums(columns)
    ramp_sums = suffix_sums(time * columns) - time * step_sums
    ramp_norms = ramp_sums[:, -1] - time[:, 0] * ramp_sums[:, 1]
    return max(
        pick_best(step_sums, step_sums[:, 1], gradual=False),
        pick_best(ramp_sums, ramp_norms, gradual=True),
    )[1]
