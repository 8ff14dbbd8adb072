"""Detect counter faults and distinguish them from real changes in traffic."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.models.expected import (
    build_date_features,
    to_epoch_days,
    fit_each_site,
    estimate_network_effect,
)
from tallyway.models.site_fit import MIN_STEP, SiteFit
from tallyway.operators.calendars import attach_day_types
from tallyway.operators.placement import by_site
from tallyway.session import checkpoint, run_actions_concurrently

STUCK = "stuck"
HALF_DEAD = "half_dead"
SPIKE = "spike"
DROPOUT = "dropout"
DRIFT = "drift"
LEVEL_SHIFT = "level_shift"

# A run of repeated counts, or of zeros in one direction, is a fault if its p-value is below this threshold.
_OUTLIER_P_VALUE = 1e-6
# A single day is a fault if it deviates from the expected value by both this many sigmas and this factor.
_OUTLIER_SIGMAS = 6.0
_OUTLIER_FACTOR = 2.5
# A direction with less than this share of the traffic can report zero without being faulty.
_MIN_SHARE = 0.1

_INITIAL_FIT_SCHEMA = "date date, observed double, expected double"
_EPISODE_DAYS_SCHEMA = "site_id string, date date, total bigint, diagnosis string, first_date date, expected double"


class _Episode(NamedTuple):
    """An anomaly's diagnosis and row indices, with the counterfactual log traffic for all of the site's rows."""

    diagnosis: str
    rows: np.ndarray
    expected: np.ndarray


def diagnose_counter_faults(
    daily: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per episode in which a counter deviated from its baseline.

    The baseline is the site's own calendar, season and weather model plus the network effect for
    each date, so deviations shared by all sites are not flagged. `diagnosis` is one of:

    - 'stuck': the same count repeats on consecutive days;
    - 'half_dead': one direction reports zero, or drops while the other is stable;
    - 'spike', 'dropout': days far above or below the expected value;
    - 'drift': the level gradually diverges from that of the network;
    - 'level_shift': a persistent step, e.g. after a split or a new route. Only this has `is_fault` false.

    `ratio` is observed traffic divided by expected traffic from `first_date` to `last_date`.
    `calendar` must cover all dates in `daily`. `n_tasks` sets the number of tasks the sites are distributed across.
    """
    measured = attach_day_types(by_site(daily.filter("total > 0"), n_tasks), calendar)
    # Train each site on its healthy days, falling back to all days if it has none.
    is_healthy = F.col("symptom").isNull()
    is_training = is_healthy | ~F.bool_or(is_healthy).over(
        Window.partitionBy("site_id")
    )
    flagged = _flag_symptoms(measured).withColumn(
        "observed", F.when(is_training, F.ln("total"))
    )
    days, features = run_actions_concurrently(
        daily.sparkSession,
        lambda: checkpoint(flagged),
        lambda: build_date_features(weather, calendar),
    )
    observed = by_site(days.select("site_id", "date", "observed"), n_tasks)
    network_effect = estimate_network_effect(
        fit_each_site(
            observed,
            features,
            _initial_fit_table,
            _INITIAL_FIT_SCHEMA,
            with_changes=False,
        )
    )
    adjusted = by_site(days, n_tasks).join(F.broadcast(network_effect), "date")
    adjusted = adjusted.withColumn("observed", F.expr("observed - swing"))
    return (
        fit_each_site(adjusted, features, _find_episode_days, _EPISODE_DAYS_SCHEMA)
        .groupBy("site_id", "diagnosis", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.avg("total").alias("mean_total"),
            F.avg("expected").alias("mean_expected"),
        )
        .withColumns(
            {
                "ratio": F.expr("mean_total / mean_expected"),
                "is_fault": F.col("diagnosis") != LEVEL_SHIFT,
            }
        )
    )


def _flag_symptoms(measured: DataFrame) -> DataFrame:
    """Add each day's rule-based `symptom`, which needs no fitted model, and its start date as `since`."""
    date_window = Window.partitionBy("site_id").orderBy("date")
    site_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def run_start_date(name: str) -> Column:
        return F.max(
            F.when(~F.col(name).eqNullSafe(F.col(f"last_{name}")), F.col("date"))
        ).over(date_window)

    runs = (
        measured.selectExpr(
            "site_id",
            "date",
            "total",
            "if(dir1 >= 0 AND dir2 >= 0, try_divide(dir1, double(dir1) + dir2), NULL) AS share",
            "if(share IN (0, 1), share, -1) AS side",
        )
        .withColumns(
            {
                f"last_{name}": F.lag(name).over(date_window)
                for name in ("total", "side")
            }
        )
        .withColumns(
            {
                "total_since": run_start_date("total"),
                "side_since": run_start_date("side"),
                "usual_share": F.avg("share").over(site_window),
            }
        )
    )
    # Null hypothesis: even steady traffic has Poisson noise, and each passage's direction is a Bernoulli trial.
    n_repeats = F.count("*").over(Window.partitionBy("site_id", "total_since")) - 1
    is_stuck = F.pow(F.expr("1 / sqrt(2 * pi() * total)"), n_repeats) < _OUTLIER_P_VALUE
    run_total = F.sum(F.col("total").cast("double")).over(
        Window.partitionBy("site_id", "side_since")
    )
    is_one_sided = (F.col("side") >= 0) & (
        F.pow(F.expr("1 - abs(side - usual_share)"), run_total) < _OUTLIER_P_VALUE
    )
    is_two_way = F.expr(f"abs(side - usual_share) >= {_MIN_SHARE}")
    return runs.withColumns(
        {"stuck": is_stuck, "one_sided": is_one_sided & is_two_way}
    ).selectExpr(
        "site_id",
        "date",
        "total",
        "share",
        f"CASE WHEN stuck THEN '{STUCK}' WHEN one_sided THEN '{HALF_DEAD}' END AS symptom",
        "if(stuck, total_since, side_since) AS since",
    )


def _initial_fit_table(site: pa.Table, fit: SiteFit) -> pa.Table:
    return site.select(["date", "observed"]).append_column("expected", [fit.expected])


def _find_episode_days(site: pa.Table, fit: SiteFit) -> pa.Table:
    """Return the days of one site that belong to an episode. A day can belong to several episodes."""
    days = site.select(["site_id", "date", "total"])
    network_effect = np.asarray(site["swing"])

    def label_rows(
        rows: np.ndarray,
        diagnosis: pa.Array,
        first_date: pa.Array,
        expected: np.ndarray,
    ) -> pa.Table:
        columns = [
            *days.take(rows).columns,
            diagnosis,
            first_date,
            np.exp((expected + network_effect)[rows]),
        ]
        return pa.table(
            columns, [*days.column_names, "diagnosis", "first_date", "expected"]
        )

    flagged = np.flatnonzero(site["symptom"].is_valid())
    tables = [
        label_rows(
            flagged,
            site["symptom"].take(flagged),
            site["since"].take(flagged),
            fit.expected,
        )
    ]
    for episode in (
        *_find_outlier_episodes(site, fit),
        *_find_change_episodes(site, fit),
    ):
        rows = np.setdiff1d(episode.rows, flagged)
        labels = (
            pa.repeat(label, len(rows))
            for label in (episode.diagnosis, site["date"][episode.rows[0]])
        )
        tables.append(label_rows(rows, *labels, episode.expected))
    return pa.concat_tables(tables)


def _find_outlier_episodes(site: pa.Table, fit: SiteFit) -> Iterator[_Episode]:
    """Yield runs of consecutive outlier days, using a wider threshold where expected counts are small."""
    sigma = np.sqrt(fit.noise**2 + np.exp(-fit.expected.clip(min=0)))
    threshold = np.maximum(_OUTLIER_SIGMAS * sigma, np.log(_OUTLIER_FACTOR))
    for diagnosis, sign in ((SPIKE, 1), (DROPOUT, -1)):
        rows = np.flatnonzero(
            sign * (np.asarray(site["observed"]) - fit.expected) > threshold
        )
        for run in filter(len, np.split(rows, np.flatnonzero(np.diff(rows) > 1) + 1)):
            yield _Episode(diagnosis, run, fit.expected)


def _find_change_episodes(site: pa.Table, fit: SiteFit) -> Iterator[_Episode]:
    """Yield the segment after each change point, unless it returns to the baseline level, e.g. after a repair."""
    share = np.asarray(site["share"])
    starts = np.searchsorted(
        to_epoch_days(site), [change.day for change in fit.changes]
    )
    # The mask selects the rows used to estimate the site's baseline directional split.
    baseline = 0.0
    baseline_mask = np.asarray(site["symptom"].is_null()).copy()
    for change, start, end in zip(fit.changes, starts, [*starts[1:], len(site)]):
        shift = fit.level[end - 1] - baseline
        if start == end or abs(shift) < MIN_STEP:
            continue
        is_one_sided = _is_one_direction_drop(
            shift, share[:start][baseline_mask[:start]], share[start:end]
        )
        diagnosis = (
            DRIFT if change.gradual else HALF_DEAD if is_one_sided else LEVEL_SHIFT
        )
        yield _Episode(
            diagnosis, np.arange(start, end), fit.expected - fit.level + baseline
        )
        if diagnosis == LEVEL_SHIFT:
            baseline += shift
            baseline_mask[:start] = False
        else:
            baseline_mask[start:end] = False


def _is_one_direction_drop(
    shift: float, shares_before: np.ndarray, shares_after: np.ndarray
) -> bool:
    """Return whether one direction accounts for nearly all of a drop in log traffic, given the `dir1` shares."""
    if shift > 0 or np.isnan(shares_before).all() or np.isnan(shares_after).all():
        return False
    baseline_share = np.nanmedian(shares_before)
    remaining_fraction = np.exp(shift)
    dir1_drop_share = (
        baseline_share - remaining_fraction * np.nanmedian(shares_after)
    ) / (1 - remaining_fraction)
    return (
        _MIN_SHARE < baseline_share < 1 - _MIN_SHARE
        and not _MIN_SHARE < dir1_drop_share < 1 - _MIN_SHARE
    )
