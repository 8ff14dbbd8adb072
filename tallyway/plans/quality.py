"""Queries for data quality checks and anomaly detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.network import Network
from tallyway.operators import anomalies, lineage, quality, reports
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.schemas import NATURAL_KEYS, ROW_ID_COLUMNS
from tallyway.sources.tables import read_input


def key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate natural keys in each input table. An `n_distinct` of 1 indicates exact duplicates."""
    violations = (
        quality.find_key_violations(
            read_input(spark, input_dir, name), key, ROW_ID_COLUMNS.get(name)
        ).select(
            F.lit(name).alias("table_name"),
            "site_id",
            F.concat_ws("|", *key[1:]).alias("key_rest"),
            "n_rows",
            "n_distinct",
        )
        for name, key in NATURAL_KEYS.items()
    )
    return reduce(DataFrame.union, violations)


def record_quality_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each site's retained daily records, and its dropped records by reason."""
    return quality.record_quality_audit(read_input(spark, input_dir, "daily_records"))


def site_register(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every site with its data coverage, including unregistered sites and sites without data."""
    network = Network(spark, input_dir, settings)
    return quality.site_register(
        network.input("sites"), network.daily_counts, network.monthly_values
    )


def suggest_site_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each mistyped site id in the records to the most likely registered site."""
    daily, monthly = (
        read_input(spark, input_dir, name).select("site_id")
        for name in ("daily_records", "monthly_records")
    )
    return quality.suggest_site_ids(
        read_input(spark, input_dir, "sites"), daily.union(monthly)
    )


def counter_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every run of consecutive days on which an active counter reported no measurement."""
    return quality.counter_outages(Network(spark, input_dir).daily_counts)


def reconcile_monthly(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the published monthly averages with those computed from the daily counts."""
    network = Network(spark, input_dir, settings)
    return reports.reconcile_monthly(
        network.daily_counts, network.calendar, network.monthly_counts
    )


def detect_shifted_series(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect monthly series that appear to be labelled with the wrong months, based on the site's daily counts."""
    network = Network(spark, input_dir, settings)
    return anomalies.detect_shifted_series(
        network.daily_counts,
        network.monthly_values,
        network.calendar,
        settings.legacy_until,
    )


def detect_level_breaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect each site's strongest sustained level shift, such as from an undeclared split or a relocated counter."""
    network = Network(spark, input_dir, settings)
    return anomalies.detect_level_breaks(
        network.monthly_counts, network.input("site_splits")
    )


def flag_abnormal_days(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = 6.0,
) -> DataFrame:
    """Flag daily counts that are outliers relative to comparable days for the same site and month."""
    network = Network(spark, input_dir, settings)
    return anomalies.flag_abnormal_days(
        network.daily_counts, network.calendar, threshold=threshold
    )


def resolve_split_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve all counters that now share an original site's traffic, and detect cycles in the split rules."""
    return lineage.resolve_split_lineage(read_input(spark, input_dir, "site_splits"))
