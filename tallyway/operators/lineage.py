"""Compute the transitive closure of site splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.comparison import split_links
from tallyway.session import checkpoint

_PAIR_KEY = ["site_id", "descendant_id"]


def resolve_split_lineage(splits: DataFrame) -> DataFrame:
    """Return every site-descendant pair with its minimum `depth` and an `in_cycle` flag.

    Uses path doubling: each iteration extends the shortest paths of length exactly `max_depth` with
    every known path, doubling the depth covered. A chain of length n takes about log2(n) iterations.
    """
    paths = checkpoint(
        split_links(splits).selectExpr(
            "site_id", "donor_id AS descendant_id", "1 AS depth"
        )
    )
    max_depth = 1
    while not (frontier := paths.filter(F.col("depth") == max_depth)).isEmpty():
        extended_paths = (
            frontier.selectExpr("site_id", "descendant_id AS via")
            .join(paths.withColumnRenamed("site_id", "via"), "via")
            .filter("site_id != descendant_id")
            .selectExpr(*_PAIR_KEY, f"depth + {max_depth} AS depth")
        )
        paths = checkpoint(
            paths.union(extended_paths)
            .groupBy(*_PAIR_KEY)
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2
    reverse_paths = paths.selectExpr(
        "descendant_id AS site_id", "site_id AS descendant_id", "true AS returns"
    )
    return paths.join(reverse_paths, _PAIR_KEY, "left").selectExpr(
        *_PAIR_KEY, "depth", "returns IS NOT NULL AS in_cycle"
    )
