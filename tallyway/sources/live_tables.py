"""Plain Parquet tables that are updated incrementally by dynamically overwriting the partitions that changed.

    daily_counts.parquet/period=201204/bucket_of_16=3/part-*.parquet

Any Parquet client can read these tables directly. Each supports one writer at a time and can be recomputed
from its source data, which is how a restarted job recovers from an interrupted write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.operators.placement import SkewStats, collect_skew_stats
from tallyway.operators.versions import PERIODS_PER_ROW, changes, mark_unchanged
from tallyway.session import broadcast_if_count_within_limit, checkpoint
from tallyway.sources.folders import STATE_COMPLETE, HadoopDirectory, escape_glob
from tallyway.sources.schemas import TableSpec
from tallyway.sources.tables import COMPRESSION, table_path

# Up to this many site ids are pushed down to the scan, which then skips the row groups of all other sites.
_MAX_PUSHDOWN_SITES = 200
_RULES_FILE = "_RULES"
_IN_SCOPE_CONDITION = (
    "site_id = reached_site AND array_contains(reached_periods, period)"
)
# Partitions are salted by site into groups ("lanes") of about this many rows, so no task sorts a large one whole.
_ROWS_PER_LANE = 100_000
# A task that rewrites files sorts all their rows. Spark limits the files per task, so this bounds the sort size.
_MAX_ROWS_PER_FILE = 125_000


@dataclass(frozen=True)
class UpdateScope:
    """The rows a batch can affect: all rows in `periods`, or only those of the given `sites` in those periods.

    `sites` has the columns `period` and `site_id`. `site_filter` is a pushdown predicate that all of them satisfy.
    `periods_by_site` holds the same data with one row per site, so it can be broadcast for far larger batches.
    Wherever a scope is expected, None means the whole table.
    """

    periods: list[int]
    sites: DataFrame | None = None
    site_filter: Column | None = None
    periods_by_site: DataFrame | None = None


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme: by `period`, an integer SQL expression, then by site hash bucket."""

    period: str
    site_buckets: int = 1

    @property
    def partitions(self) -> dict[str, Column]:
        """The partition columns by name. The bucket count is part of the name, so it cannot change silently."""
        columns = {"period": F.expr(self.period)}
        if self.site_buckets > 1:
            columns[f"bucket_of_{self.site_buckets}"] = F.expr(
                f"int(pmod(xxhash64(site_id), {self.site_buckets}))"
            )
        return columns

    def placed(self, df: DataFrame) -> DataFrame:
        """Add any missing partition columns to `df`."""
        return df.withColumns(
            {
                name: expr
                for name, expr in self.partitions.items()
                if name not in df.columns
            }
        )

    def census(self, df: DataFrame) -> SkewStats:
        """Collect skew statistics by counting rows per site and per partition."""
        return collect_skew_stats(self.placed(df), list(self.partitions))

    def gathered(self, df: DataFrame, skew_stats: SkewStats) -> DataFrame:
        """Repartition `df` into bounded-size tasks by the partition columns and a `lane` salt, adding both."""
        salt = F.expr(
            f"pmod(xxhash64(site_id, period), {skew_stats.largest_group // _ROWS_PER_LANE + 1})"
        )
        return (
            self.placed(df)
            .withColumn("lane", salt)
            .repartition(skew_stats.n_tasks, *self.partitions, "lane")
        )

    def reach_of(self, df: DataFrame) -> UpdateScope:
        """Return the update scope covering the periods and sites in `df`."""
        sites = checkpoint(self.placed(df).select("period", "site_id").distinct())
        partition_aggs = (F.collect_set(name).alias(name) for name in self.partitions)
        summary = (
            self.placed(sites)
            .agg(F.count("*").alias("size"), *partition_aggs)
            .first()
            .asDict()
        )
        n_pairs = summary.pop("size")
        periods = sorted(summary.pop("period"))
        site_filter = F.lit(True)
        by_site = sites.groupBy(F.col("site_id").alias("reached_site"))
        by_site = by_site.agg(F.collect_list("period").alias("reached_periods"))
        n_sites = by_site.count()
        if n_sites <= _MAX_PUSHDOWN_SITES:
            site_filter = F.col("site_id").isin(
                [site_id for (site_id,) in by_site.select("reached_site").collect()]
            )
        for name, buckets in summary.items():
            site_filter &= F.col(name).isin(buckets)
        by_site = broadcast_if_count_within_limit(
            by_site, n_sites + n_pairs // PERIODS_PER_ROW
        )
        return UpdateScope(
            periods,
            broadcast_if_count_within_limit(sites, n_pairs),
            site_filter,
            by_site,
        )

    def within(self, df: DataFrame, scope: UpdateScope | None) -> DataFrame:
        """Return the rows of `df` inside `scope`."""
        if scope is None:
            return df
        in_scope = self.placed(df).filter(F.col("period").isin(scope.periods))
        if scope.sites is not None:
            in_scope = in_scope.filter(scope.site_filter).join(
                scope.periods_by_site, F.expr(_IN_SCOPE_CONDITION), "left_semi"
            )
        return in_scope.select(*df.columns)

    def beyond(self, df: DataFrame, scope: UpdateScope | None) -> DataFrame:
        """Return the rows of `df` outside `scope`."""
        if scope is None:
            return df.limit(0)
        if scope.sites is None:
            return (
                self.placed(df)
                .filter(~F.col("period").isin(scope.periods))
                .select(*df.columns)
            )
        return (
            self.placed(df)
            .join(scope.periods_by_site, F.expr(_IN_SCOPE_CONDITION), "left_anti")
            .select(*df.columns)
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        scope: UpdateScope | None = None,
    ) -> DataFrame:
        """Read the rows in `scope` from the table at `path`, without the partition columns."""
        columns = StructType.fromDDL(schema).names
        df = spark.read.schema(schema).parquet(escape_glob(path))
        if (partition_cols := df.columns[len(columns) :]) and partition_cols != list(
            self.partitions
        ):
            raise ValueError(
                f"{path} is partitioned by {partition_cols}; keep site_buckets as it was in the first run"
            )
        return self.within(df, scope).select(*columns)

    def writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        """Return a partitioned writer for `df` that produces evenly sized files sorted by site.

        Set `clustered` to skip the shuffle when `df` comes from `gathered` or directly from files in this layout.
        """
        partition_cols = list(self.partitions)
        sort_cols = (
            [*partition_cols, "site_id"] if "site_id" in df.columns else partition_cols
        )
        clustered_df = (
            self.placed(df)
            if clustered
            else self.placed(df).hint("rebalance", *partition_cols)
        )
        writer = clustered_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            *partition_cols
        )
        return writer.options(
            compression=COMPRESSION, maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )


class IncrementalTable:
    """The table `NAME.parquet` in `output_dir`, with the schema of `spec`. A row's key determines its partition."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        spec: TableSpec,
        layout: PartitionLayout,
    ) -> None:
        self._spark = spark
        self._path = table_path(output_dir, name)
        self._folder = HadoopDirectory(spark, self._path)
        self._spec = spec
        self._layout = layout

    def exists(self) -> bool:
        """Return whether the table has been fully written at least once."""
        return self._folder.state() is not None

    def read(self, scope: UpdateScope | None = None) -> DataFrame:
        """Read the rows in `scope`. Consume the result before the next refresh, which replaces files."""
        return self._layout.read(self._spark, self._path, self._spec.schema, scope)

    def refresh(
        self,
        compute_rows: Callable[[UpdateScope | None], DataFrame],
        scope: UpdateScope | None = None,
        rules_fingerprint: str = "",
        clustered: bool = False,
        with_unchanged: bool = False,
    ) -> DataFrame:
        """Replace the rows in `scope` with `compute_rows(scope)` and return the resulting `changes`.

        Unchanged partitions are not rewritten. The whole table is recomputed if it is new, if a previous write
        was interrupted, or if `rules_fingerprint`, which identifies everything else its rows depend on, has
        changed since the last refresh. Set `clustered` if a new table's rows can be written without a shuffle.
        Set `with_unchanged` to include the table's unchanged rows in the result.
        """
        state = self._folder.state()
        key_cols = list(self._spec.key)
        scope = (
            scope
            if state == STATE_COMPLETE and self._follows(rules_fingerprint)
            else None
        )
        new_df = compute_rows(scope).select(*self._spec.columns)
        existing_df = self.read(scope) if state else new_df.limit(0)
        value_cols = new_df.drop(*key_cols).columns
        diff_df = changes(existing_df, new_df, key_cols, value_cols)
        if state:
            diff_df = checkpoint(diff_df)
            self._apply(diff_df, scope)
        else:
            self._create(new_df, clustered)
        if not self._follows(rules_fingerprint):
            self._folder.write_text(_RULES_FILE, rules_fingerprint)
        self._folder.set_state(STATE_COMPLETE)
        if with_unchanged:
            return diff_df.unionByName(
                mark_unchanged(self._layout.beyond(self.read(), scope), value_cols)
            )
        return diff_df.filter("action != 'unchanged'")

    def _follows(self, rules_fingerprint: str) -> bool:
        return self._folder.read_text(_RULES_FILE, default="") == rules_fingerprint

    def _create(self, df: DataFrame, clustered: bool) -> None:
        self._layout.writer(df, clustered).parquet(self._path, mode="overwrite")
        if not self._folder.glob("period=*"):
            self._write_empty([0] * len(self._layout.partitions))

    def _apply(self, diff_df: DataFrame, scope: UpdateScope | None) -> None:
        """Overwrite the changed partitions. Their rows outside `scope` are copied without a shuffle."""
        layout = self._layout
        partition_cols = list(self._layout.partitions)
        key_cols = list(self._spec.key)
        actions = layout.placed(
            diff_df.filter("action != 'unchanged'").select(*key_cols, "action")
        )
        changed_partitions = actions.groupBy(*partition_cols).agg(
            F.expr("every(action = 'deleted') AS shrinks")
        )
        periods, any_delete_only = changed_partitions.agg(
            F.collect_set("period"), F.bool_or("shrinks")
        ).first()
        if not periods:
            return

        def filter_to_changed_partitions(df: DataFrame) -> DataFrame:
            df = layout.placed(df).filter(F.col("period").isin(periods))
            # Safe to broadcast: at most one row per partition, and Spark already lists all partitions in memory.
            return (
                df.join(F.broadcast(changed_partitions), partition_cols, "left_semi")
                if layout.site_buckets > 1
                else df
            )

        existing_df = self._spark.read.schema(self._spec.schema).parquet(
            escape_glob(self._path)
        )
        new_df = filter_to_changed_partitions(
            diff_df.filter("action != 'deleted'").select(*self._spec.columns)
        )
        merged_df = filter_to_changed_partitions(
            layout.beyond(existing_df, scope)
        ).unionByName(new_df.hint("rebalance", *partition_cols))
        # Dynamic overwrite only replaces partitions that receive rows, so emptied ones are cleared separately.
        emptied_partitions = (
            changed_partitions.select(*partition_cols)
            .subtract(merged_df.select(*partition_cols).distinct())
            .collect()
            if any_delete_only
            else []
        )

        self._folder.set_state("changing")
        writer = layout.writer(merged_df, clustered=True).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite")
        for partition in emptied_partitions:
            self._write_empty(partition)

    def _write_empty(self, partition: list[int]) -> None:
        """Overwrite a partition with a zero-row file, so that clients can still infer the schema."""
        partition_dir = "/".join(
            f"{name}={value}" for name, value in zip(self._layout.partitions, partition)
        )
        self._spark.createDataFrame([], self._spec.schema).limit(0).write.parquet(
            f"{self._path}/{partition_dir}", "overwrite"
        )
