"""Table lineage for the data model: how each derived table is built from the inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import (
    calendars,
    cleaning,
    comparison,
    placement,
    repairs,
    versions,
)
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.database import database_exists, read_database_table
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import NATURAL_KEYS, SCHEMAS
from tallyway.sources.tables import read_input

# Number of bits per column that typically vary within a page of records. Affects shuffle size only, never the rows.
_PACKED_BIT_WIDTHS = {
    "daily_records": {"record_id": 8, "day": 5, "dir1": 14, "dir2": 14, "total": 15},
    "monthly_records": {"record_id": 8, "year": 5, "month": 4},
}


class Network:
    """A counting network's input tables and the tables derived from them, all as lazy DataFrames.

    Inputs are read from `input_dir` on first use. A DataFrame passed under an input's name, such
    as `holiday_rules=...`, overrides the stored table.

    `input_dir` may also be a built database. Its materialised tables are then read instead of
    recomputed, so the records are cleaned once rather than for every query.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        **inputs: DataFrame,
    ) -> None:
        if unknown := sorted(inputs.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown input tables: {unknown}")
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self._inputs = inputs
        self._is_by_site = False
        self._min_task_rows = 0
        self._censuses: dict[str, placement.SkewStats] = {}

    def by_site(self, min_task_rows: int = 0) -> Network:
        """The same network, with its daily and monthly tables partitioned by site into tasks of a bounded size.

        Asking for such a table counts its records first. In return they are shuffled just once, for the
        cleaning and for all work within a site that follows. `min_task_rows` keeps a small input from being
        spread over all cores.
        """
        network = Network(self.spark, self.input_dir, self.settings, **self._inputs)
        network._is_by_site = True
        network._min_task_rows = min_task_rows
        return network

    def tasks(self, table_name: str) -> int | None:
        """Return the partition count that `by_site` uses for a record table, or None if Spark chooses it."""
        return (
            self._census(table_name).n_tasks
            if self._is_by_site and not self._is_database
            else None
        )

    def input(self, name: str) -> DataFrame:
        """Return a raw input table."""
        if name not in self._inputs:
            self._inputs[name] = read_input(self.spark, self.input_dir, name)
        return self._inputs[name]

    @cached_property
    def dates(self) -> DataFrame:
        """Date spine for the configured years: `date, weekday`."""
        return calendars.date_spine(self.spark, self.settings.years)

    @cached_property
    def holidays(self) -> DataFrame:
        """Holidays in the configured years: `year, rule_order, date, name`."""
        return self._holidays_of(self.settings.years)

    @cached_property
    def calendar(self) -> DataFrame:
        """Day type of each date: `date, weekday, day_type`."""
        return self._stored_or(
            "calendar_table", lambda: self.calendar_of(self.settings.years)
        )

    @cached_property
    def day_counts(self) -> DataFrame:
        """`year, month, day_type, n_days`."""
        return calendars.day_counts(self.calendar)

    @cached_property
    def newest_days(self) -> DataFrame:
        """The latest daily record for each site and date, including days without a measurement."""
        return cleaning.newest_days(self._versions("daily_records"))

    @cached_property
    def daily_counts(self) -> DataFrame:
        """Cleaned daily counts: `date, site_id, dir1, dir2, total`."""
        return self._stored_or(
            "daily_counts", lambda: cleaning.drop_zero_days(self.newest_days)
        )

    @cached_property
    def weather(self) -> DataFrame:
        """The weather site's six readings for each `date`."""

        def derive() -> DataFrame:
            return cleaning.weather_table(
                cleaning.newest_days(self.input("daily_records")),
                self.settings.weather_site,
            )

        return self._stored_or("weather_table", derive)

    @cached_property
    def monthly_values(self) -> DataFrame:
        """Monthly values as published: `year, month, site_id, day_type, adt`."""
        return cleaning.monthly_values(self._versions("monthly_records"))

    @cached_property
    def monthly_counts(self) -> DataFrame:
        """The monthly values with one continuous workday series."""
        counts = self._stored_or(
            "monthly_counts",
            lambda: self.counts_from(self.shifted(self.monthly_values)),
        )
        return counts.drop("seasonal_index")

    @cached_property
    def comparison(self) -> DataFrame:
        """Each monthly count compared with its two baselines, with split sites merged."""
        return self._stored_or(
            "monthly_comparison", lambda: self.comparison_from(self.monthly_counts)
        )

    def calendar_of(self, years: Sequence[int]) -> DataFrame:
        """Build `calendar` for any `years`, e.g. those in the data. A database has only its build-time holidays."""
        days = calendars.classify_weekdays(calendars.date_spine(self.spark, years))
        return calendars.apply_holidays(days, self._holidays_of(years))

    def shifted(self, values: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Move monthly values to their correct months if `correct_shifts` is set; otherwise return them unchanged."""
        if not self.settings.correct_shifts:
            return values
        return repairs.apply_shifts(
            values, self.input("site_shifts"), n_tasks or self.tasks("monthly_records")
        )

    def counts_from(self, values: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Compute `monthly_counts` from the given monthly values."""
        n_tasks = n_tasks or self.tasks("monthly_records")
        return repairs.monthly_counts(
            values, self.day_counts, self.settings.legacy_until, n_tasks=n_tasks
        )

    def comparison_from(
        self, counts: DataFrame, n_tasks: int | None = None
    ) -> DataFrame:
        """Compute `comparison` from the given monthly counts."""
        splits = self.input("site_splits")
        n_tasks = n_tasks or self.tasks("monthly_records")
        return comparison.monthly_comparison(
            counts, splits, self.settings.base_year, n_tasks=n_tasks
        )

    def rules(self, *table_names: str) -> str:
        """Return a short fingerprint of the configured years, the holiday rules and the named input tables."""
        settings = self.settings
        years = (
            settings.first_year,
            settings.last_year,
            settings.legacy_until,
            settings.base_year,
        )
        return f"years {years}, lists {versions.checksum(*map(self.input, ('holiday_rules', *table_names)))}"

    def _census(self, name: str) -> placement.SkewStats:
        if name not in self._censuses:
            self._censuses[name] = placement.collect_skew_stats(
                self.input(name), min_task_rows=self._min_task_rows
            )
        return self._censuses[name]

    def _versions(self, name: str) -> DataFrame:
        if not self._is_by_site:
            return self.input(name)
        skew_stats = self._census(name)
        records = versions.deduplicate_skewed_sites(
            self.input(name), skew_stats, NATURAL_KEYS[name]
        )
        repartition = partial(placement.by_site, n_tasks=skew_stats.n_tasks)
        return placement.shuffle_packed(records, _PACKED_BIT_WIDTHS[name], repartition)

    def _holidays_of(self, years: Sequence[int]) -> DataFrame:
        return self._stored_or(
            "holiday_table",
            lambda: calendars.holiday_table(self.input("holiday_rules"), years),
        )

    @cached_property
    def _is_database(self) -> bool:
        return database_exists(HadoopDirectory(self.spark, self.input_dir))

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return (
            read_database_table(self.spark, self.input_dir, name)
            if self._is_database
            else derive()
        )
