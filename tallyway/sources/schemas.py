"""Declared schemas and keys for the input tables and the database tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

COUNT_COLUMNS = ("dir1", "dir2", "total")
WEATHER_COLUMNS = ("rain", "snow", "temp_min", "temp_max", "temp_7", "temp_19")

SCHEMAS = {
    "daily_records": (
        "record_id bigint, year int, month int, day int, site_id string, "
        "dir1 bigint, dir2 bigint, total bigint, rain double, snow double, "
        "temp_min double, temp_max double, temp_7 double, temp_19 double, fetched_at timestamp_ntz"
    ),
    "monthly_records": (
        "record_id bigint, year int, month int, site_id string, day_code int, adt double, "
        "fetched_at timestamp_ntz"
    ),
    "raw_daily": (
        "response_id bigint, site_id string, year int, month int, body string, fetched_at timestamp_ntz"
    ),
    "raw_monthly": (
        "response_id bigint, site_id string, request_code string, body string, fetched_at timestamp_ntz"
    ),
    "sites": "site_id string, name string, dir1_label string, dir2_label string",
    "site_splits": "site_id string, donor_id string, split_year int",
    "site_shifts": "site_id string, from_year int, to_year int, months int",
    "holiday_rules": "rule_order bigint, name string, month int, day int, easter_offset int",
}

# Natural keys are not unique in the inputs: a key may appear once per fetch and delivery.
NATURAL_KEYS = {
    "daily_records": ("site_id", "year", "month", "day"),
    "monthly_records": ("site_id", "year", "month", "day_code"),
    "raw_daily": ("site_id", "year", "month"),
    "raw_monthly": ("site_id", "request_code"),
    "site_splits": ("site_id", "donor_id"),
    "site_shifts": ("site_id", "from_year"),
}

# Rows with the same value in this column are duplicates.
ROW_ID_COLUMNS = {
    "daily_records": "record_id",
    "monthly_records": "record_id",
    "raw_daily": "response_id",
    "raw_monthly": "response_id",
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema, primary key and partition columns."""

    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


DATABASE_TABLES = {
    "holiday_table": TableSpec(
        "year int, rule_order bigint, date date, name string",
        key=("year", "rule_order"),
    ),
    "calendar_table": TableSpec(
        "date date, weekday int, day_type string", key=("date",)
    ),
    "daily_counts": TableSpec(
        "date date, site_id string, dir1 bigint, dir2 bigint, total bigint",
        key=("date", "site_id"),
        partition_by=("year",),
    ),
    "weather_table": TableSpec(
        "date date, " + ", ".join(f"{name} decimal(5, 2)" for name in WEATHER_COLUMNS),
        key=("date",),
    ),
    "monthly_counts": TableSpec(
        "year int, month int, site_id string, day_type string, adt bigint, seasonal_index double",
        key=("year", "month", "site_id", "day_type"),
        partition_by=("year",),
    ),
    "monthly_comparison": TableSpec(
        "basis string, year int, month int, site_id string, day_type string, "
        "adt bigint, base_adt bigint, change double",
        key=("basis", "year", "month", "site_id", "day_type"),
        partition_by=("year",),
    ),
    "sites": TableSpec(SCHEMAS["sites"], key=("site_id",)),
}
