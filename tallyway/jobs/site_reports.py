"""Publish one JSON document per site, for point lookups without Spark tables or SQL."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.network import Network
from tallyway.operators import quality, reports, series, trends
from tallyway.operators.placement import by_site
from tallyway.session import checkpoint, run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.folders import HadoopDirectory, escape_glob

_REPORTS_FOLDER = "site_reports.json"
# Written last as a commit marker, so the partial output of an interrupted run cannot be opened.
_LAYOUT_FILE = f"{_REPORTS_FOLDER}/_LAYOUT"
# Target number of sites per bucket. A lookup reads a single bucket directory.
_SITES_PER_BUCKET = 200
_MAX_BUCKETS = 50_000


def publish_site_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each site's register entry, annual levels, growth, outages and peak days; return a per-site summary."""
    output_dir = output_dir or new_scratch_path(spark, "site-reports")
    network = Network(spark, input_dir, settings).by_site()
    daily_counts, monthly_values = run_actions_concurrently(
        spark,
        lambda: checkpoint(network.daily_counts.drop("dir1", "dir2")),
        lambda: checkpoint(network.monthly_values),
    )
    monthly_counts = network.counts_from(monthly_values)
    sections = {
        "levels": (
            trends.annual_level(monthly_counts, network.day_counts),
            ["year", "day_type"],
        ),
        "growth": (reports.site_growth(monthly_counts, reports.GROWTH_SINCE), ["date"]),
        "outages": (
            quality.counter_outages(
                by_site(daily_counts, network.tasks("daily_records"))
            ),
            ["first_date"],
        ),
        "peaks": (
            series.peak_days(daily_counts, network.weather, network.calendar, 10),
            ["year", "rank"],
        ),
    }
    documents = quality.site_register(
        network.input("sites"), daily_counts, monthly_values
    )
    for name, (df, sort_columns) in sections.items():
        entries = F.sort_array(
            F.collect_list(
                F.struct(*sort_columns, F.struct(*df.columns).alias("entry"))
            )
        )["entry"]
        documents = documents.join(
            df.groupBy("site_id").agg(entries.alias(name)), "site_id", "left"
        )
        documents = documents.withColumn(name, F.coalesce(name, F.array()))

    n_sites = (
        monthly_values.select("site_id")
        .union(network.input("sites").select("site_id"))
        .distinct()
        .count()
    )
    n_buckets = min(n_sites // _SITES_PER_BUCKET + 1, _MAX_BUCKETS)
    writer = (
        documents.withColumn("bucket", _site_bucket(F.col("site_id"), n_buckets))
        .hint("rebalance", "bucket")
        .write
    )
    writer.partitionBy("bucket").json(
        f"{output_dir}/{_REPORTS_FOLDER}", mode="overwrite", ignoreNullFields=False
    )
    layout = {"schema": documents.schema.jsonValue(), "n_buckets": n_buckets}
    HadoopDirectory(spark, output_dir).write_text(_LAYOUT_FILE, json.dumps(layout))
    return _read(spark, f"{output_dir}/{_REPORTS_FOLDER}", documents.schema).selectExpr(
        "site_id",
        "registered",
        "name",
        *(f"bigint(size({name})) AS n_{name}" for name in sections),
        "aggregate(outages.n_days, 0L, (days, more) -> days + more) AS outage_days",
        "try_element_at(growth.growth_pct, -1) AS latest_growth_pct",
        "array_max(peaks.total) AS peak_total",
    )


def site_report(spark: SparkSession, reports_dir: str, site: str) -> DataFrame:
    """Return the published report for one site. Only that site's bucket directory is listed and read."""
    directory = HadoopDirectory(spark, reports_dir)
    layout = json.loads(directory.read_text(_LAYOUT_FILE))
    schema = StructType.fromJson(layout["schema"])
    (bucket,) = (
        spark.range(1).select(_site_bucket(F.lit(site), layout["n_buckets"])).first()
    )
    if not directory.exists(bucket_dir := f"{_REPORTS_FOLDER}/bucket={bucket}"):
        return spark.createDataFrame([], schema)
    return _read(spark, f"{reports_dir}/{bucket_dir}", schema).filter(
        F.col("site_id") == site
    )


def _site_bucket(site_id: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(site_id), F.lit(n_buckets))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(escape_glob(path), schema, mode="FAILFAST")
