"""Import manually maintained reference tables from CSV files into an input directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.quality import require_unique_key
from tallyway.sources.csv_files import read_csv
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.holidays import austrian_holidays
from tallyway.sources.schemas import SCHEMAS
from tallyway.sources.tables import table_path, write_table

REFERENCE_TABLES = ("sites", "site_splits", "site_shifts", "holiday_rules")


def import_lists(spark: SparkSession, lists_dir: str, output_dir: str) -> DataFrame:
    """Import the sites, splits, shifts and holiday rules from `NAME.csv` files, and return their row counts.

    A missing file gives an empty table, except for the holiday rules, which default to Austria's.
    Nothing is written unless site IDs and rule numbers are unique.
    """
    tables = {
        name: spark.createDataFrame([], SCHEMAS[name]) for name in REFERENCE_TABLES
    }
    tables["holiday_rules"] = austrian_holidays(spark)
    directory = HadoopDirectory(spark, lists_dir)
    if not (
        found_names := [
            name for name in REFERENCE_TABLES if directory.exists(f"{name}.csv")
        ]
    ):
        raise FileNotFoundError(
            f"{lists_dir} holds none of the lists {REFERENCE_TABLES}"
        )
    tables |= {
        name: read_csv(spark, f"{lists_dir}/{name}.csv", SCHEMAS[name])
        for name in found_names
    }

    require_unique_key(tables["sites"], ["site_id"], "sites")
    require_unique_key(tables["holiday_rules"], ["rule_order"], "holiday_rules")
    row_counts = [
        write_table(df, table_path(output_dir, name)).selectExpr(
            f"'{name}' AS list", "count(*) AS n_rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, row_counts)
