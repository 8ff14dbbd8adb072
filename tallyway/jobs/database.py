"""The analytical database: seven stored tables and eleven views over them."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyway.network import Network
from tallyway.operators import calendars, trends
from tallyway.operators.cleaning import clean_months_by_site_packed
from tallyway.operators.indices import seasonal_index
from tallyway.operators.quality import require_unique_key
from tallyway.session import run_actions_concurrently, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.database import building, database_exists, read_database_table
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import DATABASE_TABLES
from tallyway.sources.tables import COMPRESSION, read_input, table_path, write_table


class TrafficDatabase:
    """The database stored at `path`. Any session can open it and call `publish` to query it with SQL."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not database_exists(HadoopDirectory(spark, path)):
            raise FileNotFoundError(f"no database has been built at {path}")
        self.spark = spark
        self.path = path

    def table(self, name: str, year: int | None = None) -> DataFrame:
        """Read one of the `DATABASE_TABLES`. The three large tables can be filtered to a single `year`."""
        return read_database_table(self.spark, self.path, name, year)

    @cached_property
    def objects(self) -> dict[str, DataFrame]:
        """All tables and views, keyed by name."""
        tables = {name: self.table(name) for name in DATABASE_TABLES}
        calendar = tables["calendar_table"]
        counts = tables["monthly_counts"]
        comparison = tables["monthly_comparison"]
        day_counts = calendars.day_counts(calendar)
        return tables | {
            "day_counts_wide": calendars.day_counts_wide(calendar),
            "day_counts": day_counts,
            "monthly_trend": trends.monthly_trend(comparison),
            "quarterly_level": trends.quarterly_level(counts, day_counts),
            "quarterly_comparison": trends.quarterly_comparison(comparison, day_counts),
            "quarterly_trend": trends.quarterly_trend(comparison, day_counts),
            "annual_level": trends.annual_level(counts, day_counts),
            "annual_comparison": trends.annual_comparison(comparison, day_counts),
            "annual_trend": trends.annual_trend(comparison),
            "summer_trend": trends.season_trend(comparison, trends.SUMMER_MONTHS),
            "winter_trend": trends.season_trend(comparison, trends.WINTER_MONTHS),
        }

    def publish(self) -> None:
        """Register every table and view as a temporary view for `spark.sql`."""
        for name, df in self.objects.items():
            df.createOrReplaceTempView(name)

    def inventory(self) -> DataFrame:
        """Register all tables and views and return their row counts as `object_name, kind, n_rows`."""
        self.publish()
        count_queries = (
            f"SELECT '{name}' AS object_name, '{'table' if name in DATABASE_TABLES else 'view'}' AS kind, "
            f"count(*) AS n_rows FROM {name}"
            for name in self.objects
        )
        return self.spark.sql(" UNION ALL ".join(count_queries))


def build_traffic_database(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    splits_dir: str | None = None,
) -> DataFrame:
    """Build the seven tables from the records, register the eleven views, and return their row counts.

    `splits_dir` overrides the directory that `site_splits` is read from, e.g. the output of `audit_split_rules`.
    """
    network = Network(
        spark,
        input_dir,
        settings,
        site_splits=read_input(spark, splits_dir or input_dir, "site_splits"),
    )
    return write_database_tables(
        network, output_dir or new_scratch_path(spark, "database")
    ).inventory()


def query_database(spark: SparkSession, database_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables and views of an existing database."""
    TrafficDatabase(spark, database_dir).publish()
    return spark.sql(statement)


def write_database_tables(network: Network, path: str) -> TrafficDatabase:
    """Overwrite all database tables at `path` with those of `network`, and validate that their keys are unique."""
    spark = network.spark
    directory = HadoopDirectory(network.spark, path)
    if directory.uri == HadoopDirectory(spark, network.input_dir).uri:
        raise ValueError(
            "the database needs a folder of its own; it would overwrite the input table sites"
        )
    network = network.by_site()

    def write(name: str, df: DataFrame) -> DataFrame:
        partition_by = DATABASE_TABLES[name].partition_by
        return write_table(
            df,
            table_path(path, name),
            partition_by,
            clustered=True,
            compression=COMPRESSION,
        )

    def write_daily_counts() -> None:
        # Sort by date so that date filters can skip data using the file statistics.
        sorted_df = network.daily_counts.selectExpr(
            "*", "year(date) AS year"
        ).sortWithinPartitions("year", "date")
        write("daily_counts", sorted_df)

    def write_monthly_tables() -> None:
        counts = write(
            "monthly_counts", seasonal_index(network.monthly_counts, network.day_counts)
        )
        counts = clean_months_by_site_packed(counts, network.tasks("monthly_records"))
        write("monthly_comparison", network.comparison_from(counts))

    def validate_key(name: str) -> None:
        require_unique_key(
            read_database_table(spark, path, name), DATABASE_TABLES[name].key, name
        )

    with building(directory):
        run_actions_concurrently(
            spark,
            write_monthly_tables,
            write_daily_counts,
            lambda: write("weather_table", network.weather),
            lambda: write("holiday_table", network.holidays),
            lambda: write("calendar_table", network.calendar),
            lambda: write("sites", network.input("sites")),
        )
        run_actions_concurrently(
            spark, *(partial(validate_key, name) for name in DATABASE_TABLES)
        )
    return TrafficDatabase(spark, path)
