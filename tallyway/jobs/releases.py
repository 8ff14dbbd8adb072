"""Versioned data releases for clients that only have a Parquet reader.

    release-0002/NAME.parquet            full snapshots of the four `RELEASE_TABLES`
    release-0002/changes/NAME.parquet    keys changed since the previous release, with old and new values
    release-0002/manifest.json           each table's columns, key and row count
    quarantine/                          data excluded by the last run

A release is staged in a hidden directory and committed with a single rename. It is immutable after that.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.jobs.current import YEAR_MONTH_FROM_DATE_SQL, MONTHLY_VALUES
from tallyway.jobs.ingest import parse_distinct_pages, rejects_path, write_parsed_pages
from tallyway.network import Network
from tallyway.operators.cleaning import monthly_values, clean_months_by_site_packed
from tallyway.operators.pages import PAGE_KINDS, PageKind
from tallyway.operators.quality import require_unique_key
from tallyway.operators.repairs import displaced_values
from tallyway.operators.site_ids import remap_site_ids, match_unregistered_ids
from tallyway.operators.versions import changes, drop_unchanged_periods
from tallyway.session import (
    broadcast_if_small,
    run_actions_concurrently,
    new_scratch_path,
)
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.folders import HadoopDirectory, escape_glob
from tallyway.sources.schemas import DATABASE_TABLES
from tallyway.sources.tables import (
    COMPRESSION,
    read_input,
    read_table,
    table_path,
    write_table,
)

RELEASE_TABLES = {
    "daily_counts": DATABASE_TABLES["daily_counts"],
    "weather_table": DATABASE_TABLES["weather_table"],
    "monthly_counts": MONTHLY_VALUES.spec,
    "monthly_comparison": DATABASE_TABLES["monthly_comparison"],
}
_MANIFEST_FILE = "manifest.json"
_ROW_COUNT_FIELDS = ("before", "inserted", "deleted", "updated", "after")


def publish_data_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the next release with new pages, corrected IDs and month shifts applied; return `release_summary`.

    The responses are first unioned with the existing records and take precedence on ties. Mistyped site
    IDs are then corrected, the latest versions selected, and the monthly series shifted to the correct
    months. No release is added if the result matches the latest one. In a new output directory, the
    uncorrected records are published first as a baseline, so the first corrections also get a change log.
    """
    output_dir = output_dir or new_scratch_path(spark, "releases")
    directory = HadoopDirectory(spark, output_dir)

    def ensure_baseline_release() -> None:
        if not _list_releases(directory):
            _publish_release(
                Network(
                    spark, input_dir, replace(settings, correct_shifts=False)
                ).by_site(),
                directory,
            )

    _, corrected_network = run_actions_concurrently(
        spark,
        ensure_baseline_release,
        lambda: _build_corrected_network(spark, input_dir, output_dir, settings),
    )
    _publish_release(corrected_network, directory)
    return release_summary(spark, output_dir)


def release_summary(spark: SparkSession, releases_dir: str) -> DataFrame:
    """Return row counts and change counts between the last two releases, per table and year.

    `n_before + n_inserted - n_deleted` equals `n_after`. The first release is compared with itself.
    """
    releases = _list_releases(HadoopDirectory(spark, releases_dir))[-2:]
    if not releases:
        raise FileNotFoundError(f"no release has been published at {releases_dir}")
    dfs = []
    for name, spec in RELEASE_TABLES.items():
        group_exprs = f"'{name}' AS table_name", (
            "year" if "year" in spec.key else "year(date) AS year"
        )
        dfs.append(
            _read(spark, releases[0], name).selectExpr(
                *group_exprs, "'before' AS action"
            )
        )
        dfs.append(
            _read(spark, releases[-1], name).selectExpr(
                *group_exprs, "'after' AS action"
            )
        )
        if len(releases) > 1:
            change_log = spark.read.parquet(
                escape_glob(table_path(f"{releases[-1]}/changes", name))
            )
            dfs.append(change_log.selectExpr(*group_exprs, "action"))
    count_exprs = (
        F.expr(f"count_if(action = '{action}') AS n_{action}")
        for action in _ROW_COUNT_FIELDS
    )
    return reduce(DataFrame.union, dfs).groupBy("table_name", "year").agg(*count_exprs)


def _build_corrected_network(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings
) -> Network:
    """Build the network with new pages, corrected IDs and month shifts applied, and quarantine excluded data."""
    quarantine_dir = f"{output_dir}/quarantine"

    def load_corrected_records(kind: PageKind) -> DataFrame:
        parsed_df = parse_distinct_pages(
            read_input(spark, input_dir, kind.responses), kind
        )
        new_records = write_parsed_pages(
            parsed_df,
            kind,
            new_scratch_path(spark, "pages"),
            rejects_path(quarantine_dir, kind),
        )
        records = read_input(spark, input_dir, kind.records).unionByName(
            new_records, allowMissingColumns=True
        )
        return remap_site_ids(
            records,
            match_unregistered_ids(records, read_input(spark, input_dir, "sites")),
        ).drop("old_site_id")

    daily_df, monthly_df = run_actions_concurrently(
        spark, *(partial(load_corrected_records, kind) for kind in PAGE_KINDS)
    )
    settings = replace(settings, correct_shifts=True)
    network = Network(
        spark, input_dir, settings, daily_records=daily_df, monthly_records=monthly_df
    )
    shifts = network.input("site_shifts")
    shifted_sites = broadcast_if_small(shifts.select("site_id"))
    displaced_df = displaced_values(
        monthly_values(monthly_df.join(shifted_sites, "site_id", "left_semi")), shifts
    )
    write_table(displaced_df, table_path(quarantine_dir, "displaced_values"))
    return network.by_site()


def _publish_release(network: Network, directory: HadoopDirectory) -> None:
    """Publish the tables of `network` as the next release, unless they match the latest release."""
    spark, manifest_entries = network.spark, {}
    previous_dir = next(reversed(_list_releases(directory)), None)
    release_number = _number(previous_dir) + 1 if previous_dir else 1

    with directory.draft() as staging_dir:

        def write(name: str, df: DataFrame) -> DataFrame:
            manifest_entries[name] = _write_release_table(
                df, name, f"{directory.uri}/{staging_dir}", previous_dir
            )
            return _read(spark, f"{directory.uri}/{staging_dir}", name)

        def write_monthly_tables() -> None:
            counts = write("monthly_counts", network.monthly_counts)
            counts = clean_months_by_site_packed(
                counts, network.tasks("monthly_records")
            )
            write("monthly_comparison", network.comparison_from(counts))

        run_actions_concurrently(
            spark,
            write_monthly_tables,
            lambda: write("daily_counts", network.daily_counts),
            lambda: write("weather_table", network.weather),
        )
        if not previous_dir or any(
            entry["n_changed"] for entry in manifest_entries.values()
        ):
            manifest = {
                "release": release_number,
                "tables": {name: manifest_entries[name] for name in RELEASE_TABLES},
            }
            directory.write_text(
                f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2)
            )
            directory.rename(staging_dir, f"release-{release_number:04d}")


def _write_release_table(
    df: DataFrame, name: str, release_dir: str, previous_dir: str | None
) -> dict:
    """Write and validate one table, write its change log, and return its manifest entry."""
    spec = RELEASE_TABLES[name]
    # Sort by key so that clients filtering on date or year can skip row groups.
    sorted_df = df.select(*spec.columns).sortWithinPartitions(*spec.key)
    written_df = write_table(
        sorted_df, table_path(release_dir, name), compression=COMPRESSION
    )
    require_unique_key(written_df, spec.key, name)
    entry = {
        "columns": dict(written_df.dtypes),
        "key": spec.key,
        "n_rows": written_df.count(),
    }
    if previous_dir:
        old_df = _read(df.sparkSession, previous_dir, name)
        new_df = written_df
        if "site_id" in spec.key:
            old_df, new_df = drop_unchanged_periods(
                old_df,
                new_df,
                YEAR_MONTH_FROM_DATE_SQL if "date" in spec.key else "year",
            )
        changed_df = changes(
            old_df, new_df, spec.key, written_df.drop(*spec.key).columns
        ).filter("action != 'unchanged'")
        change_log = write_table(
            changed_df,
            table_path(f"{release_dir}/changes", name),
            compression=COMPRESSION,
        )
        entry["n_changed"] = change_log.count()
    return entry


def _list_releases(directory: HadoopDirectory) -> list[str]:
    """Return the directories of all published releases, oldest first."""
    names = (
        manifest_path.partition("/")[0]
        for manifest_path in directory.glob(f"release-*/{_MANIFEST_FILE}")
    )
    return [f"{directory.uri}/{name}" for name in sorted(names, key=_number)]


def _number(release_dir: str) -> int:
    return int(release_dir.rpartition("-")[2])


def _read(spark: SparkSession, release_dir: str, name: str) -> DataFrame:
    return read_table(
        spark,
        table_path(release_dir, name),
        StructType.fromDDL(RELEASE_TABLES[name].schema),
    )
