"""Propose site split rules that are missing from the manually maintained list.

When a site is split, its traffic drops permanently and a new counter opens with roughly the lost
volume. Timing and volume are the only evidence in the tables, so each proposal includes its
probability relative to the other matching counters. Proposals should be verified manually on a map.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month, split_epoch_month, year_and_month
from tallyway.functions.day_types import WORKDAY
from tallyway.operators.comparison import PREV_YEAR
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.session import checkpoint

# Each month's counters are sorted within volume bins about 1% wide.
_BINS_PER_LOG_UNIT = 100
# Match tolerance between a counter and a loss in standard deviations, and the mean fit score within it.
_MAX_SIGMAS = 3
_MEAN_FIT_SCORE = 0.42
# Prior odds of a two-donor split relative to a single-donor split.
_PAIR_PRIOR_ODDS = 0.5
# Typical deviation of a site's annual growth from the network's, which adds uncertainty to its estimated loss.
_GROWTH_SIGMA = 0.06
# Counters that opened within this many months of a drop are used to estimate the rate of chance matches.
_CHANCE_MONTHS = 6
# Probability that a drop is dated to the exact month of its split; otherwise it is off by one month.
_SAME_MONTH_PROBABILITY = 0.7
# Larger changes in log traffic are excluded from the network's baseline growth.
_MAX_BASELINE_GROWTH = 0.3
# A drop is sustained if traffic is low in at least this fraction of the following months.
_LOW_SHARE = 0.8
# Salt each month's drops to spread the pair search over up to this many tasks.
_N_SALTS = 16

_DROP_KEY = ["site_id", "began"]
_TIMING_SCORE_SQL = f"if(opened = began, {_SAME_MONTH_PROBABILITY}D, (1 - {_SAME_MONTH_PROBABILITY}D) / 2)"


def propose_site_splits(
    comparison: DataFrame,
    counts: DataFrame,
    daily: DataFrame,
    splits: DataFrame,
    top_k: int = 3,
    min_drop: float = 0.2,
    min_months: int = 6,
) -> DataFrame:
    """Return the `top_k` new counters that best account for each unexplained sustained drop.

    `site_id, donor_id, split_year` is the proposed rule; a drop with no matching counter gets one row
    with a null donor. `drop_factor` is the fraction of workday traffic that the old site retained,
    `lost_adt` the volume it lost, and `donor_adt` the new counter's volume. `n_candidates` is the number
    of counters within tolerance of the loss. `probability` weighs the proposal against the other candidates
    and against a chance match, assuming that half of all drops are splits.

    Pairs of counters that opened in the same month are ranked alongside single counters; a pair's two rows share
    a `rank`. Chance matches are likelier in months with more counters, so pairs are down-weighted accordingly.

    Each loss is ranked by volume among the counters opened around the same time and joined to its nearest
    neighbours, which are the best single donors. The pair search runs only where a perfect pair could reach
    the top `top_k`, and each task emits only its best pairs. IDs are used only to break exact ties.
    """
    counters = checkpoint(_find_new_counters(counts, daily, splits, min_months))
    loss_sigma = F.expr(f"{_GROWTH_SIGMA} / (1 - drop_factor)")
    drops = checkpoint(
        _find_sustained_drops(comparison, min_drop, min_months).withColumn(
            "blur", loss_sigma
        )
    )
    months = drops.selectExpr(
        "*",
        f"explode(sequence(began - {_CHANCE_MONTHS}, began + {_CHANCE_MONTHS})) AS opened",
    )
    bounds = f"(-1, exp(-{_MAX_SIGMAS} * blur)), (1, exp({_MAX_SIGMAS} * blur))"
    probes = months.selectExpr(
        "*", f"inline(array({bounds}, (0, 1D))) AS (edge, share)"
    )
    ranked = _rank_by_volume(
        probes.withColumn("adt", F.expr("share * lost_adt")), counters
    )

    key = _DROP_KEY
    in_range = "abs(opened - began) <= 1"
    candidate_stats = (
        ranked.filter("donor IS NULL")
        .groupBy(*key, "drop_factor", "lost_adt")
        .agg(
            F.expr(f"sum(if({in_range}, edge * place, 0)) AS n_candidates"),
            F.expr(
                f"{_MEAN_FIT_SCORE} * sum(if({in_range}, edge * place * {_TIMING_SCORE_SQL}, 0)) AS rivals"
            ),
            F.expr(
                f"({_MEAN_FIT_SCORE} * sum(if({in_range}, 0, edge * place)) + 1) / {2 * _CHANCE_MONTHS - 2} AS by_chance"
            ),
        )
    )
    losses = ranked.filter(f"edge = 0 AND {in_range}").select(
        *key, "lost_adt", "blur", "opened", "place"
    )
    nearest = _join_counters_in_range(
        losses, ranked, f"place - {top_k - 1}", f"place + {top_k}"
    )
    singles = _with_fit_score(
        nearest.selectExpr("*", "array(donor) AS donors", "1D AS weight")
    )
    pairs = _best_pairs(
        _filter_pair_candidates(losses, singles, counters, top_k), counters, top_k
    )
    drop_window = Window.partitionBy(*key)
    proposals = (
        singles.union(_with_fit_score(pairs))
        .withColumn("all_fits", F.sum("fit").over(drop_window))
        .withColumn(
            "rank", F.row_number().over(drop_window.orderBy(F.desc("fit"), "donors"))
        )
        .filter(F.col("rank") <= top_k)
        .selectExpr(*key, "opened", "fit", "all_fits", "rank", "inline(donors)")
    )
    split_date_parts = split_epoch_month(F.coalesce("opened", "began"))
    return candidate_stats.join(proposals, key, "left").select(
        "site_id",
        "donor_id",
        *(part.alias(f"split_{name}") for name, part in split_date_parts.items()),
        F.expr("coalesce(rank, 1) AS rank"),
        "drop_factor",
        "lost_adt",
        "donor_adt",
        "n_candidates",
        F.expr("fit / (greatest(rivals, all_fits) + by_chance) AS probability"),
    )


def _with_fit_score(proposals: DataFrame) -> DataFrame:
    """Keep proposals whose `donors` have a combined volume within tolerance of the loss, and add a `fit` score."""
    z_score = (
        "ln(aggregate(donors.donor_adt, 0D, (sum, adt) -> sum + adt) / lost_adt) / blur"
    )
    return (
        proposals.withColumn("sigmas", F.expr(z_score))
        .filter(f"abs(sigmas) <= {_MAX_SIGMAS}")
        .selectExpr(
            *_DROP_KEY,
            "opened",
            "donors",
            f"weight * exp(-sigmas * sigmas / 2) * {_TIMING_SCORE_SQL} AS fit",
        )
    )


def _filter_pair_candidates(
    losses: DataFrame, singles: DataFrame, counters: DataFrame, top_k: int
) -> DataFrame:
    """Keep the losses and months for which a perfect pair, given its `weight`, would reach the top `top_k`."""
    # A month with n counters has (n - 1) / 2 pairs per counter.
    weights = counters.groupBy("opened").agg(
        F.expr(f"try_divide(2 * {_PAIR_PRIOR_ODDS}D, count(*) - 1) AS weight")
    )
    kth_best = top_k_per_group(singles, top_k, _DROP_KEY, [F.desc("fit")]).filter(
        F.col("rank") == top_k
    )
    return (
        losses.join(F.broadcast(weights), "opened")
        .join(kth_best.select(*_DROP_KEY, "fit"), _DROP_KEY, "left")
        .filter(f"weight * {_TIMING_SCORE_SQL} >= zeroifnull(fit)")
        .drop("fit", "place")
    )


def _best_pairs(losses: DataFrame, counters: DataFrame, top_k: int) -> DataFrame:
    """Return each loss with the `top_k` counter pairs of its month, as `donors`, whose volumes sum closest to it.

    Only `top_k + 1` counters are kept per distinct volume, since any others would just tie with them.
    The counters per task are therefore bounded by the range of count values, not by the number of sites.
    """

    def find_pairs(loss_table: pa.Table, donor_table: pa.Table) -> pa.Table:
        donor_table = donor_table.select(["donor_id", "donor_adt"])
        donor_table = donor_table.sort_by(
            [("donor_adt", "ascending"), ("donor_id", "ascending")]
        )
        volumes = np.asarray(donor_table["donor_adt"])
        donors = donor_table.to_struct_array()
        targets = zip(loss_table["lost_adt"].to_numpy(), loss_table["blur"].to_numpy())
        matches = [
            _nearest_pair_sums(volumes, loss, np.exp(_MAX_SIGMAS * sigma), top_k)
            for loss, sigma in targets
        ]
        rows = loss_table.take(
            np.repeat(np.arange(len(matches)), [len(pairs) for pairs in matches])
        )
        smaller, larger = np.concatenate(matches).T
        return rows.append_column("smaller", donors.take(smaller)).append_column(
            "larger", donors.take(larger)
        )

    group_key = ["opened", "lane"]
    donor_type = "struct<donor_id string, donor_adt double>"
    losses = checkpoint(
        losses.withColumn("lane", F.expr(f"pmod(xxhash64(site_id), {_N_SALTS})"))
    )
    salts = losses.groupBy("opened").agg(F.collect_set("lane").alias("lanes"))
    candidates = top_k_per_group(
        counters, top_k + 1, ["opened", "donor_adt"], ["donor_id"]
    )
    candidates = candidates.join(F.broadcast(salts), "opened").withColumn(
        "lane", F.explode("lanes")
    )
    return (
        losses.groupBy(*group_key)
        .cogroup(
            checkpoint(candidates.select(*group_key, "donor_id", "donor_adt")).groupBy(
                *group_key
            )
        )
        .applyInArrow(
            find_pairs,
            f"{losses.schema.toNullable().toDDL()}, smaller {donor_type}, larger {donor_type}",
        )
        .withColumn("donors", F.expr("sort_array(array(smaller, larger))"))
    )


def _nearest_pair_sums(
    volumes: np.ndarray, loss: float, tolerance: float, top_k: int
) -> np.ndarray:
    """Return the indices of the `top_k` pairs in the ascending `volumes` whose sums are closest to `loss`.

    Each volume that could be the larger term of a sum within a factor of `tolerance` of the loss is paired
    with the smaller volumes closest to the remainder.
    """
    larger = np.arange(
        *np.searchsorted(volumes, [loss / tolerance / 2, loss * tolerance])
    )
    nearest = np.minimum(np.searchsorted(volumes, loss - volumes[larger]), larger)
    pairs = np.column_stack(
        [
            (nearest[:, None] + np.arange(-top_k, top_k)).ravel(),
            larger.repeat(2 * top_k),
        ]
    )
    pairs = pairs[(pairs[:, 0] >= 0) & (pairs[:, 0] < pairs[:, 1])]
    return pairs[
        np.argsort(np.abs(np.log(volumes[pairs].sum(axis=1) / loss)), kind="stable")[
            :top_k
        ]
    ]


def _rank_by_volume(probes: DataFrame, counters: DataFrame) -> DataFrame:
    """Union the probes with the counters (as `donor`) and add `place`, the month's running counter count by `adt`."""
    donors = counters.selectExpr(
        "opened", "donor_adt AS adt", "struct(donor_id, donor_adt) AS donor"
    )
    df = probes.unionByName(donors, allowMissingColumns=True)
    df = df.withColumn("step", F.floor(_BINS_PER_LOG_UNIT * F.ln("adt")))
    # The number of bins is bounded by the calendar and the range of count values, so they are safe to broadcast.
    bins = df.groupBy("opened", "step").agg(F.count("donor").alias("ahead"))
    bins = bins.withColumn(
        "ahead", F.expr("sum(ahead) OVER (PARTITION BY opened ORDER BY step) - ahead")
    )
    rank_in_bin = F.count("donor").over(
        Window.partitionBy("opened", "step").orderBy("adt", "donor")
    )
    return checkpoint(
        df.join(F.broadcast(bins), ["opened", "step"]).withColumn(
            "place", F.col("ahead") + rank_in_bin
        )
    )


def _join_counters_in_range(
    probes: DataFrame, ranked: DataFrame, low: str, high: str
) -> DataFrame:
    """Join each probe to its month's counters (as `donor`) ranked from `low` to `high`, both SQL expressions."""
    probes = probes.withColumn("place", F.explode(F.expr(f"sequence({low}, {high})")))
    return probes.join(
        ranked.filter("donor IS NOT NULL").select("opened", "place", "donor"),
        ["opened", "place"],
    )


def _find_sustained_drops(
    comparison: DataFrame, min_drop: float, min_months: int
) -> DataFrame:
    """Find year-over-year drops that are explained by neither network-wide growth nor a known split.

    A step down lowers the next twelve comparisons, so `began` is the month where their sum is lowest.
    """
    yoy = comparison.filter(
        f"basis = '{PREV_YEAR}' AND day_type = '{WORKDAY}' AND adt > 0 AND base_adt > 0"
    )
    growth = F.log1p("change").alias("growth")
    months = checkpoint(
        yoy.select("site_id", epoch_month().alias("began"), "adt", growth)
    )
    baseline = F.expr(
        f"zeroifnull(avg(growth) FILTER (WHERE abs(growth) < {_MAX_BASELINE_GROWTH})) AS usual"
    )
    site_window = Window.partitionBy("site_id").orderBy("began")
    next_12_months = site_window.rangeBetween(0, 11)
    return (
        months.join(F.broadcast(months.groupBy("began").agg(baseline)), "began")
        .selectExpr(
            "*", "growth - usual AS own", f"own < ln(1 - {min_drop} / 2) AS depressed"
        )
        .withColumns(
            {
                "n_months": F.count("*").over(next_12_months),
                "n_depressed": F.count_if("depressed").over(next_12_months),
                "fall": F.when(F.col("depressed"), F.sum("own").over(next_12_months)),
                "kept_adt": F.avg("adt").over(next_12_months),
            }
        )
        .withColumn(
            "steepest",
            F.min_by("began", "fall").over(site_window.rangeBetween(-11, 11)),
        )
        .filter(
            f"began = steepest AND n_months >= {min_months} AND n_depressed >= {_LOW_SHARE} * n_months"
        )
        .selectExpr(
            "site_id",
            "began",
            "exp(fall / n_months) AS drop_factor",
            "kept_adt / drop_factor - kept_adt AS lost_adt",
        )
        .filter(F.col("drop_factor") <= 1 - min_drop)
    )


def _find_new_counters(
    counts: DataFrame, daily: DataFrame, splits: DataFrame, min_months: int
) -> DataFrame:
    """Return the month `opened` and first-year workday traffic of each counter that is not already a donor."""
    workdays = counts.filter(f"day_type = '{WORKDAY}' AND adt > 0").withColumn(
        "period", epoch_month()
    )
    first_year_stats = (
        workdays.withColumn(
            "listed", F.min("period").over(Window.partitionBy("site_id"))
        )
        .filter("period < listed + 12")
        .groupBy("site_id", "listed")
        .agg(F.avg("adt").alias("donor_adt"), F.count("*").alias("n_months"))
        .filter(F.col("n_months") >= min_months)
    )
    first_daily_month = (
        daily.groupBy("site_id")
        .agg(F.min("date").alias("date"))
        .select("site_id", *year_and_month())
        .select("site_id", epoch_month().alias("counted"))
    )
    # The publisher backdates some series to January; the daily counts show their actual start month.
    opened = (
        "if(listed % 12 = 0 AND counted - listed BETWEEN 2 AND 11, counted, listed)"
    )
    return (
        first_year_stats.join(first_daily_month, "site_id", "left")
        .selectExpr("site_id AS donor_id", f"{opened} AS opened", "donor_adt")
        .join(splits, "donor_id", "left_anti")
    )
