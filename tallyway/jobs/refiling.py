"""Remap records with mistyped site IDs to the matching registered site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.current import DAILY_COUNTS, MONTHLY_VALUES, VersionedTable
from tallyway.operators.site_ids import remap_site_ids, match_unregistered_ids
from tallyway.operators.versions import keep_latest
from tallyway.session import (
    broadcast_if_small,
    run_actions_concurrently,
    new_scratch_path,
)
from tallyway.sources.tables import (
    copy_reference_tables,
    read_input,
    table_path,
    write_records,
    write_table,
)


def refile_mistyped_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both record tables with corrected site IDs, plus an audit log, and report on each unregistered ID.

    An unregistered ID is 'refiled' if exactly one registered ID has the same letters and digits, and
    otherwise 'ambiguous' or 'unknown'. Of its `n_records` records, `n_current` now supply the current
    valid value for their key, and `n_filled` of those supply a value that was previously missing.
    """
    output_dir = output_dir or new_scratch_path(spark, "refiled")
    copy_reference_tables(spark, input_dir, output_dir)
    correct_ids = partial(_correct_site_ids, spark, input_dir, output_dir)
    reports = run_actions_concurrently(
        spark,
        lambda: correct_ids("daily", DAILY_COUNTS),
        lambda: correct_ids("monthly", MONTHLY_VALUES),
    )
    return DataFrame.union(*reports)


def _correct_site_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    kind: str,
    series: VersionedTable,
) -> DataFrame:
    records = read_input(spark, input_dir, f"{kind}_records")
    sites = read_input(spark, input_dir, "sites")
    unregistered_ids = match_unregistered_ids(records, sites)
    corrected_df = remap_site_ids(records, unregistered_ids)
    write_records(corrected_df.select(*records.columns), output_dir, f"{kind}_records")
    audit_log = (
        corrected_df.filter("site_id != old_site_id")
        .select("record_id", "old_site_id", "site_id")
        .distinct()
    )
    write_table(audit_log, table_path(output_dir, f"{kind}_moves"))

    affected_sites = broadcast_if_small(
        unregistered_ids.selectExpr("coalesce(target_id, site_id) AS site_id")
    )

    def get_current_values(df: DataFrame) -> DataFrame:
        versions = series.typed(df.join(affected_sites, "site_id", "left_semi"))
        return keep_latest(versions, series.spec.key).filter(series.measured)

    existing_keys = get_current_values(records).selectExpr(
        *series.spec.key, "true AS was_there"
    )
    by_old_id = (
        get_current_values(corrected_df)
        .join(existing_keys, list(series.spec.key), "left")
        .groupBy(F.col("old_site_id").alias("site_id"))
    )
    status_sql = "CASE WHEN n_matches = 1 THEN 'refiled' WHEN n_matches > 1 THEN 'ambiguous' ELSE 'unknown' END AS status"
    return (
        records.join(unregistered_ids, "site_id")
        .groupBy("site_id", F.expr(status_sql), "target_id")
        .agg(F.expr("count(DISTINCT record_id) AS n_records"))
        .join(
            by_old_id.agg(
                F.expr("count(*) AS n_current"),
                F.expr("count(was_there) AS n_replaced"),
            ),
            "site_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            f"'{kind}' AS kind",
            "* EXCEPT (n_replaced)",
            "n_current - n_replaced AS n_filled",
        )
    )
