"""Data quality checks on the input: key constraints, dropped records, site registration and outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month, try_make_date
from tallyway.operators.placement import transform_by_site


def find_key_violations(
    table: DataFrame, key: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Return the `key` values that are duplicated or contain a null, with `n_rows` and `n_distinct` row counts.

    Pass `row_id` if rows sharing that column are known to be exact duplicates; no other non-key column is then read.
    """
    identity_columns = (
        [row_id] if row_id else [name for name in table.columns if name not in key]
    )
    violation_filter = " OR ".join(["n_rows > 1", *(f"{name} IS NULL" for name in key)])
    return (
        table.groupBy(*key, *identity_columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
        .filter(violation_filter)
    )


def require_unique_key(table: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `ValueError` unless `key` is unique and non-null, which Parquet cannot enforce."""
    if _is_unique_by_bitmap(table, key):
        return
    violation_filter = " OR ".join(["count > 1", *(f"{name} IS NULL" for name in key)])
    examples = table.groupBy(*key).count().filter(violation_filter).limit(3).collect()
    if examples:
        raise ValueError(f"{table_name} has repeated or null keys, such as {examples}")


def record_quality_audit(records: DataFrame) -> DataFrame:
    """Count each site's daily records by mutually exclusive category, plus the suspect ones that are kept.

    The records are shuffled once, by site. Only skewed sites need a shuffle for each aggregation.
    """
    return transform_by_site(
        records, _audit_with_partial_aggregation, _audit_with_partial_aggregation
    )


def _audit_with_partial_aggregation(records: DataFrame) -> DataFrame:
    """Aggregate by version, then by day, then by site, with partial aggregation at each step."""
    versions = records.groupBy(
        "site_id",
        try_make_date().alias("date"),
        "fetched_at",
        "record_id",
        "dir1",
        "dir2",
        "total",
    ).count()
    days = versions.groupBy("site_id", "date").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.expr("max(struct(fetched_at, record_id, dir1, dir2, total)) AS newest"),
    )
    is_kept = "date IS NOT NULL AND newest.total != 0"
    metrics = {
        "n_rows": "sum(n_rows)",
        "n_repeated": "sum(n_rows - n_versions)",
        "n_bad_date": "sum(if(date IS NULL, n_versions, 0))",
        "n_superseded": "sum(if(date IS NULL, 0, n_versions - 1))",
        "n_unmeasured": "count_if(date IS NOT NULL AND coalesce(newest.total, 0) = 0)",
        "n_kept": f"count_if({is_kept})",
        "n_negative": f"count_if({is_kept} AND newest.total < 0)",
        "n_null_direction": f"count_if({is_kept} AND (newest.dir1 IS NULL OR newest.dir2 IS NULL))",
        "n_sum_mismatch": f"count_if({is_kept} AND cast(newest.dir1 AS decimal(20)) + newest.dir2 != newest.total)",
    }
    return days.groupBy("site_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )


def site_register(sites: DataFrame, daily: DataFrame, values: DataFrame) -> DataFrame:
    """Return every site that is registered or has data, with its name, direction labels and data coverage."""
    daily_coverage = daily.groupBy("site_id").agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    monthly_coverage = values.groupBy("site_id").agg(
        F.count_distinct(epoch_month()).alias("n_months")
    )
    return (
        sites.withColumn("registered", F.lit(True))
        .join(daily_coverage, "site_id", "full")
        .join(monthly_coverage, "site_id", "full")
        .selectExpr(
            "site_id",
            "registered IS NOT NULL AS registered",
            "name",
            "dir1_label",
            "dir2_label",
            "coalesce(n_days, 0) AS n_days",
            "first_date",
            "last_date",
            "coalesce(n_months, 0) AS n_months",
        )
    )


def suggest_site_ids(sites: DataFrame, records: DataFrame) -> DataFrame:
    """Return each unregistered id in `records` with its `n_records` and the best matching registered id.

    Matching ignores case, whitespace and punctuation, and tries both the whole id and each token delimited by
    commas, semicolons or quotes. `n_matches` counts the matching registered ids; `suggested_id` is the longest match.
    """
    unregistered = (
        records.groupBy("site_id")
        .agg(F.count("*").alias("n_records"))
        .join(sites, "site_id", "left_anti")
    )
    registered = (
        sites.groupBy(_normalise_site_id(F.col("site_id")).alias("spelling"))
        .agg(F.min("site_id").alias("known_id"), F.count("*").alias("n_known"))
        .filter("spelling != ''")
    )
    tokens = F.array_append(F.split("site_id", '[,;"]'), F.col("site_id"))
    return (
        unregistered.withColumn(
            "spelling",
            F.explode(F.array_distinct(F.transform(tokens, _normalise_site_id))),
        )
        .join(registered, "spelling", "left")
        .groupBy("site_id", "n_records")
        .agg(
            F.expr(
                "min_by(known_id, (-length(spelling), known_id)) FILTER (WHERE n_known > 0) AS suggested_id"
            ),
            F.expr("coalesce(sum(n_known), 0) AS n_matches"),
        )
    )


def counter_outages(daily: DataFrame) -> DataFrame:
    """Return each gap between two measured days as `site_id, first_date, last_date, n_days`."""
    previous_date = F.lag("date").over(Window.partitionBy("site_id").orderBy("date"))
    return (
        daily.select("site_id", "date", previous_date.alias("previous"))
        .selectExpr(
            "site_id",
            "date_add(previous, 1) AS first_date",
            "date_sub(date, 1) AS last_date",
            "datediff(date, previous) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def _is_unique_by_bitmap(table: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a date- or month-based key can be proved unique and non-null without shuffling every row.

    Each row sets one bit in a bitmap of 64 consecutive days or months. If no bit is set twice, the key is unique.
    """
    key_types = {name: dtype for name, dtype in table.dtypes if name in key}
    if key_types.get("date") == "date":
        time_index, other_keys = F.unix_date("date"), [
            name for name in key if name != "date"
        ]
    elif key_types.get("year") == key_types.get("month") == "int":
        time_index, other_keys = epoch_month(), [
            name for name in key if name not in ("year", "month")
        ]
    else:
        return False
    buckets = (
        table.select(*other_keys, time_index.alias("_time"))
        .groupBy(*other_keys, F.expr("shiftright(_time, 6) AS _stretch"))
        .agg(
            F.expr(
                "count(*) != bit_count(bit_or(shiftleft(1L, int(_time & 63)))) AS _repeats"
            )
        )
    )
    return buckets.filter(
        " OR ".join(
            ["_repeats", *(f"{name} IS NULL" for name in (*other_keys, "_stretch"))]
        )
    ).isEmpty()


def _normalise_site_id(site_id: Column) -> Column:
    return F.regexp_replace(F.lower(site_id), r"[^\p{L}\p{N}]", "")
