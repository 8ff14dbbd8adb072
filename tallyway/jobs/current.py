"""Persistent state for upsert and streaming jobs: the latest version of every key ingested so far."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.cleaning import type_daily, type_monthly
from tallyway.operators.placement import by_site, estimate_num_tasks
from tallyway.operators.versions import keep_latest, deduplicate_skewed_sites
from tallyway.sources.folders import STATE_COMPLETE, STATE_FILE, HadoopDirectory
from tallyway.sources.live_tables import PartitionLayout, IncrementalTable, UpdateScope
from tallyway.sources.schemas import DATABASE_TABLES, WEATHER_COLUMNS, TableSpec

# When `fetched_at` ties, a version from a stored page takes precedence over one from an earlier crawl.
# For versions from a page, `record_id` holds the response id.
_VERSION_COLUMNS = "fetched_at timestamp_ntz, from_page boolean, record_id bigint"
_VERSION_ORDER = ("fetched_at", "from_page", "record_id")

# Compact a log once it averages more than this many excess files per directory, relative to target-size files.
_MAX_SPARE_FILES = 32
# Compaction writes one file per `lane` of a partition, so the target must be small enough for those files to meet it.
_TARGET_FILE_BYTES = 128 << 10


@dataclass(frozen=True)
class VersionedTable:
    """Definition of a table whose values are republished as new versions.

    Attributes:
        name: Table name.
        spec: Key columns, and the value columns that a newer version overwrites.
        typed: Converts records to these columns and drops invalid keys.
        measured: SQL predicate on a version. A version that fails it is a tombstone for its key.
        period: SQL expression for the time period to partition by.
    """

    name: str
    spec: TableSpec
    typed: Callable[[DataFrame], DataFrame]
    measured: str
    period: str


YEAR_MONTH_FROM_DATE_SQL = "year(date) * 100 + month(date)"
YEAR_MONTH_SQL = "year * 100 + month"

_WEATHER_READINGS_SPEC = TableSpec(
    "date date, site_id string, "
    + ", ".join(f"{name} double" for name in WEATHER_COLUMNS),
    key=("date", "site_id"),
)
_MONTHLY_VALUES_SPEC = TableSpec(
    "year int, month int, site_id string, day_type string, adt bigint",
    key=("year", "month", "site_id", "day_type"),
)

DAILY_COUNTS = VersionedTable(
    "daily_counts",
    DATABASE_TABLES["daily_counts"],
    type_daily,
    "total != 0",
    YEAR_MONTH_FROM_DATE_SQL,
)
WEATHER_READINGS = VersionedTable(
    "weather_readings", _WEATHER_READINGS_SPEC, type_daily, "true", "year(date)"
)
# Partition by month, since values are only compared with the same month in other years.
MONTHLY_VALUES = VersionedTable(
    "monthly_values", _MONTHLY_VALUES_SPEC, type_monthly, "adt != 0", "month"
)


class VersionLog:
    """Append-only Parquet log under `output_dir/versions` that records each new latest version of a key.

    Tombstones are retained so that a stale fetch cannot restore a deleted value. Selecting the latest
    version is order-independent and idempotent, so an interrupted append can safely be retried.
    Compaction rewrites the log into the next numbered directory (a generation).
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        series: VersionedTable,
        site_buckets: int = 1,
    ) -> None:
        self.layout = PartitionLayout(series.period, site_buckets)
        self._spark = spark
        self._output_dir = output_dir
        self._series = series
        self._folder = HadoopDirectory(spark, f"{output_dir}/versions/{series.name}")
        self._compact_number = None

    def exists(self) -> bool:
        """Return whether anything has been merged yet."""
        return self._number() > 0

    def table(self) -> IncrementalTable:
        """Return the client-facing table of current values."""
        return IncrementalTable(
            self._spark,
            self._output_dir,
            self._series.name,
            self._series.spec,
            self.layout,
        )

    def tasks(self, scope: UpdateScope | None = None) -> int:
        """Estimate the number of tasks needed to process the versions in `scope`."""
        return estimate_num_tasks(self._spark, self._read(scope).count())

    def current(
        self, scope: UpdateScope | None = None, n_site_partitions: int | None = None
    ) -> DataFrame:
        """Return the latest version of each key in `scope`, excluding tombstoned keys.

        Callers that then partition the result by site can pass `n_site_partitions` to avoid an extra shuffle.
        """
        return self._newest(scope, n_site_partitions).filter(self._series.measured)

    def merge(self, records: DataFrame, from_pages: bool = False) -> UpdateScope | None:
        """Append the records that are newer than the stored version of their key and return the update scope.

        The scope covers all input records, appended or not, so a restart still refreshes all derived data.
        """
        typed = self._series.typed(records).withColumn("from_page", F.lit(from_pages))
        if "response_id" in records.columns:
            lineage_cols = {
                "from_page": F.isnotnull("response_id"),
                "record_id": F.coalesce("response_id", "record_id"),
            }
            typed = typed.withColumns(lineage_cols)
        versions = typed.select(*self._series.spec.columns, *_VERSION_ORDER)
        if not self.exists():
            self._rewrite(versions)
            return None

        scope = self.layout.reach_of(versions)
        combined = (
            self._read(scope)
            .selectExpr("*", "true AS stored")
            .union(versions.selectExpr("*", "false"))
        )
        new_versions = (
            self._winners(combined, (*_VERSION_ORDER, "stored"))
            .filter("NOT stored")
            .drop("stored")
        )
        self._compact_number = None
        self._write(new_versions, self._number(), "append")
        n_files, n_dirs, n_bytes = HadoopDirectory(
            self._spark, self._path(self._number())
        ).usage()
        if n_files - n_bytes // _TARGET_FILE_BYTES > _MAX_SPARE_FILES * n_dirs:
            self.compact()
        return scope

    def publish(
        self, records: DataFrame, from_pages: bool = False, with_unchanged: bool = False
    ) -> DataFrame:
        """Merge `records`, refresh the table of current values, and return its changes."""
        scope = self.merge(records, from_pages)
        return self.table().refresh(
            self.current,
            scope,
            clustered=self._is_compact(),
            with_unchanged=with_unchanged,
        )

    def compact(self) -> None:
        """Write the latest version of each key to a new generation. Earlier generations are no longer read."""
        self._rewrite(self._read(None))

    def _is_compact(self) -> bool:
        return self._compact_number == self._number()

    def _newest(
        self, scope: UpdateScope | None, n_site_partitions: int | None
    ) -> DataFrame:
        versions = self._read(scope)
        key_cols = self._series.spec.key
        if self._is_compact():
            return versions
        if n_site_partitions:
            versions = by_site(versions, n_site_partitions)
        else:
            # The log has few versions per key, so sorting whole input splits for map-side deduplication isn't worth it.
            versions = versions.repartition(self.tasks(scope), *key_cols)
        return keep_latest(versions, key_cols, _VERSION_ORDER)

    def _read(self, scope: UpdateScope | None) -> DataFrame:
        schema = f"{self._series.spec.schema}, {_VERSION_COLUMNS}"
        return self.layout.read(self._spark, self._path(self._number()), schema, scope)

    def _winners(self, versions: DataFrame, order: tuple[str, ...]) -> DataFrame:
        """Return the latest version of each key, using one shuffle to both deduplicate and partition for writing."""
        key_cols = self._series.spec.key
        size_stats = self.layout.census(versions)
        repartitioned = self.layout.gathered(
            deduplicate_skewed_sites(versions, size_stats, key_cols, order), size_stats
        )
        dedup_cols = dict.fromkeys(
            [*self.layout.partitions, "site_id", "lane", *key_cols]
        )
        return keep_latest(repartitioned, list(dedup_cols), order).drop("lane")

    def _write(self, latest_versions: DataFrame, number: int, mode: str) -> None:
        # Parquet v2 delta-encodes ids and timestamps, and the deltas are small within a site.
        writer = self.layout.writer(latest_versions, clustered=True).option(
            "parquet.writer.version", "v2"
        )
        writer.parquet(self._path(number), mode=mode)

    def _rewrite(self, versions: DataFrame) -> None:
        next_generation = self._number() + 1
        self._write(
            self._winners(versions, _VERSION_ORDER), next_generation, "overwrite"
        )
        HadoopDirectory(self._spark, self._path(next_generation)).set_state(
            STATE_COMPLETE
        )
        self._compact_number = next_generation

    def _number(self) -> int:
        return max(
            (
                int(name.partition("/")[0])
                for name in self._folder.glob(f"[0-9]*/{STATE_FILE}")
            ),
            default=0,
        )

    def _path(self, number: int) -> str:
        return f"{self._folder.uri}/{number:05d}"
