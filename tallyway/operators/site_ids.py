"""Matching and remapping of mistyped site ids to registered ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.session import broadcast_if_small

# Normalise an id to lowercase letters and digits. If the id has a quoted part, use only that part.
_NORMALISED_ID_SQL = r"""regexp_replace(
    lower(if(site_id LIKE '%"%"%', split_part(site_id, '"', 2), site_id)), r'[^\p{L}\p{Nd}]', '') AS plain"""


def match_unregistered_ids(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each unregistered `site_id` with its `n_matches` in the register, and `target_id` if the match is unique.

    Ids match if they are equal after normalising to lowercase letters and digits.
    """
    matches = (
        sites.selectExpr("site_id", _NORMALISED_ID_SQL)
        .filter("plain != ''")
        .groupBy("plain")
    )
    matches = matches.agg(
        F.expr("count(*) AS n_matches"),
        F.expr("if(count(*) = 1, min(site_id), NULL) AS target_id"),
    )
    unregistered = (
        records.select("site_id").distinct().join(sites, "site_id", "left_anti")
    )
    return broadcast_if_small(
        unregistered.selectExpr("site_id", _NORMALISED_ID_SQL).join(
            matches, "plain", "left"
        )
    )


def remap_site_ids(records: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace `site_id` with the `target_id` from `id_mapping` where there is one, keeping the original as `old_site_id`."""
    joined = records.join(id_mapping, "site_id", "left").withColumn(
        "old_site_id", F.col("site_id")
    )
    return joined.withColumn("site_id", F.coalesce("target_id", "site_id")).select(
        *records.columns, "old_site_id"
    )
