"""Bootstrap confidence intervals for annual growth, resampling whole sites rather than individual months.

Uses the Poisson bootstrap (Chamandy et al., 2012): each site gets a Poisson(1) weight in each
resample. Unlike sampling exactly n sites, this needs no coordination between tasks. The weights
are seeded by site id, so the result is unaffected by partitioning or task retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.models.arrays import uniform_draws
from tallyway.operators.trends import ANNUAL_TREND_KEY
from tallyway.session import checkpoint

_RESAMPLE_SUMS_SCHEMA = "basis string, year int, day_type string, resample bigint, change_sum double, n_pairs double"
_ROWS_PER_CHUNK = 2048
# CDF of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 20)]))


def bootstrap_annual_trend(
    comparison: DataFrame,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return `n_sites`, `change_pct` and its confidence interval (`low_pct`, `high_pct`) per basis, year and day type."""
    group_cols = list(ANNUAL_TREND_KEY)
    site_sums = checkpoint(
        comparison.where("change IS NOT NULL")
        .groupBy("site_id", *group_cols)
        .agg(F.sum("change").alias("change_sum"), F.count("*").alias("n_pairs"))
        .select(
            *group_cols,
            "change_sum",
            "n_pairs",
            F.xxhash64("site_id", F.lit(seed)).alias("site_seed"),
        )
        .sortWithinPartitions("site_seed")
    )
    change_pct = F.expr("100 * try_divide(sum(change_sum), sum(n_pairs)) AS change_pct")
    tail_prob = (1 - confidence) / 2
    intervals = (
        site_sums.mapInArrow(
            lambda batches: _partial_resample_sums(batches, resamples),
            _RESAMPLE_SUMS_SCHEMA,
        )
        .groupBy(*group_cols, "resample")
        .agg(change_pct)
        .groupBy(*group_cols)
        .agg(F.percentile("change_pct", [tail_prob, 1 - tail_prob]).alias("bounds"))
        .selectExpr(
            *group_cols,
            "bounds[0] AS low_pct",
            "greatest(bounds[0], bounds[1]) AS high_pct",
        )
    )
    return (
        site_sums.groupBy(*group_cols)
        .agg(F.count("*").alias("n_sites"), change_pct)
        .join(intervals, group_cols)
    )


def _partial_resample_sums(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for each group and resample."""
    totals = defaultdict(lambda: np.zeros((2, resamples)))
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK).to_pandas()
            seeds, site_idx = np.unique(
                chunk["site_seed"].to_numpy().view(np.uint64), return_inverse=True
            )
            weights = np.searchsorted(
                _POISSON_CDF, uniform_draws(seeds, resamples)
            ).astype(float)
            sums = chunk[["change_sum", "n_pairs"]].to_numpy(float)
            for group_key, row_idx in chunk.groupby(
                list(ANNUAL_TREND_KEY)
            ).indices.items():
                totals[group_key] += sums[row_idx].T @ weights[site_idx[row_idx]]
    for (basis, year, day_type), (change_sum, n_pairs) in totals.items():
        yield pa.record_batch(
            {
                "basis": pa.repeat(basis, resamples),
                "year": np.full(resamples, year, np.int32),
                "day_type": pa.repeat(day_type, resamples),
                "resample": np.arange(resamples),
                "change_sum": change_sum,
                "n_pairs": n_pairs,
            }
        )
