"""A monthly traffic index that is robust to sites opening, closing or missing months.

This is a two-way fixed effects model, log traffic = site effect + period effect, fitted by least squares
for each day type. Demeaning each site eliminates the site effects, of which there may be billions, and
leaves one normal equation per period. Tasks aggregate these equations in a single pass. The result is a
square matrix over the months with data, which stays below 100 MB for three centuries of data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month, split_epoch_month

_TERMS_SCHEMA = "day_type string, period bigint, other bigint, overlap double, n_sites bigint, excess double"
_INDEX_SCHEMA = "day_type string, period bigint, n_sites bigint, traffic_index double"


def fit_network_index(counts: DataFrame, base_year: int) -> DataFrame:
    """Compute the index for each period connected to the first period of `base_year` through shared sites.

    The index is normalised so that its geometric mean over the base year is 100.
    """
    series = (
        counts.filter("adt > 0")
        .groupBy("site_id", "day_type")
        .agg(
            F.collect_list(
                F.struct(epoch_month().alias("period"), F.ln("adt").alias("value"))
            ).alias("months")
        )
        .selectExpr("day_type", "months.period AS periods", "months.value AS values")
    )
    return (
        series.mapInArrow(_partial_equation_terms, _TERMS_SCHEMA)
        .groupBy("day_type", "period", "other")
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "n_sites", "excess")))
        .groupBy("day_type")
        .applyInArrow(lambda terms: _solve_index(terms, base_year), _INDEX_SCHEMA)
        .withColumns(split_epoch_month(F.col("period")))
        .select("day_type", "year", "month", "n_sites", "traffic_index")
    )


def _partial_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums for the normal equations `(diag(n_sites) - overlap) @ effects = excess`."""
    for batch in batches:
        for day_type in batch["day_type"].unique():
            sites = batch.filter(pc.equal(batch["day_type"], day_type))
            site_idx = np.asarray(sites["periods"].value_parent_indices())
            periods, period_idx = np.unique(
                np.asarray(sites["periods"].flatten()), return_inverse=True
            )
            values = np.asarray(sites["values"].flatten())
            periods_per_site = np.bincount(site_idx)
            incidence = np.zeros((len(sites), len(periods)))
            incidence[site_idx, period_idx] = 1
            overlap = (incidence.T / periods_per_site) @ incidence
            excess = np.bincount(
                period_idx,
                values - (np.bincount(site_idx, values) / periods_per_site)[site_idx],
            )
            row, column = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "day_type": pa.repeat(day_type, len(row)),
                    "period": periods[row],
                    "other": periods[column],
                    "overlap": overlap[row, column],
                    "n_sites": np.bincount(period_idx)[row] * (row == column),
                    "excess": excess[row] * (row == column),
                }
            )


def _solve_index(terms: pa.Table, base_year: int) -> pa.Table:
    periods, row = np.unique(np.asarray(terms["period"]), return_inverse=True)
    overlap = np.zeros((len(periods), len(periods)))
    overlap[row, np.searchsorted(periods, terms["other"])] = terms["overlap"]
    n_sites = np.bincount(row, terms["n_sites"]).astype(np.int64)
    excess = np.bincount(row, terms["excess"])

    in_base_year = periods // 12 == base_year
    is_reference = in_base_year & (in_base_year.cumsum() == 1)
    connected = is_reference
    while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable

    free = connected & ~is_reference
    effects = np.zeros(len(periods))
    effects[free] = np.linalg.solve(
        (np.diag(n_sites) - overlap)[np.ix_(free, free)], excess[free]
    )
    if is_reference.any():
        effects -= effects[connected & in_base_year].mean()
    return pa.table(
        {
            "day_type": pa.repeat(terms["day_type"][0], connected.sum()),
            "period": periods[connected],
            "n_sites": n_sites[connected],
            "traffic_index": 100 * np.exp(effects[connected]),
        }
    )
