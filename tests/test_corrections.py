"""Tests for applying month-shift corrections to an existing database."""

import pytest

from tallyway.jobs.corrections import correct_database
from tallyway.jobs.database import TrafficDatabase, write_database_tables
from tallyway.network import Network
from tallyway.settings import Settings
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import DATABASE_TABLES
from tests.support import (
    assert_same_rows,
    list_data_files,
    monthly_record,
    read_as_external_client,
    stop_at,
    write_inputs,
)

INITIAL_ROWS = [
    ("old", 2004, 1, 100),
    ("old", 2005, 1, 60),
    ("other", 2004, 1, 8),
    ("other", 2005, 1, 4),
]
INITIAL_ROWS += [("donor", 2004, 12, 1), ("donor", 2005, 1, 25), ("donor", 2005, 2, 50)]
CORRECTED_ROWS = [*INITIAL_ROWS[:4], ("donor", 2004, 12, 25), ("donor", 2005, 1, 50)]


class SmallDatabase:
    """Test database in which a donor site's values are recorded one month late."""

    def __init__(self, spark, tmp_path):
        records = [
            monthly_record(i, site, year, month, 2, adt)
            for i, (site, year, month, adt) in enumerate(INITIAL_ROWS)
        ]
        self.spark = spark
        self.folder = tmp_path / "db [1]"
        self.inputs = write_inputs(
            tmp_path / "in",
            monthly_records=records,
            site_splits=[("old", "donor", 2005)],
        )
        self.rules = write_inputs(
            tmp_path / "rules", site_shifts=[("donor", 2005, None, -1)]
        )
        write_database_tables(Network(spark, self.inputs), str(self.folder))

    def correct(self, rules_dir: str):
        changes_df = correct_database(
            self.spark, str(self.folder), self.inputs, rules_dir
        )
        return changes_df.drop("day_type", "prev_year_change")

    def counts(self):
        return read_as_external_client(
            self.folder / "monthly_counts.parquet", "site_id", "year", "month", "adt"
        )


@pytest.fixture
def database(spark, tmp_path):
    return SmallDatabase(spark, tmp_path)


def test_correction_is_visible_in_plain_parquet_idempotent_and_reversible(
    spark, database
):
    expected_changes = [
        (2004, 12, "updated", 1, 25),
        (2005, 1, "updated", 25, 50),
        (2005, 2, "deleted", 50, None),
    ]
    assert_same_rows(
        database.correct(database.rules), [("donor", *row) for row in expected_changes]
    )
    assert_same_rows(database.counts(), CORRECTED_ROWS)
    assert_same_rows(
        spark.sql("SELECT year, change_pct FROM annual_trend"), [(2005, (10 - 50) / 2)]
    )
    displaced_values = read_as_external_client(
        database.folder / "displaced_values.parquet",
        "listed_year",
        "listed_month",
        "adt",
    )
    assert_same_rows(displaced_values, [(2004, 12, 1)])

    files_before = list_data_files(database.folder / "monthly_counts.parquet")
    assert_same_rows(database.correct(database.rules), [])
    assert list_data_files(database.folder / "monthly_counts.parquet") == files_before

    reverted_df = database.correct(database.inputs).select("action", "adt")
    assert_same_rows(reverted_df, [("updated", 1), ("updated", 25), ("inserted", 50)])
    assert_same_rows(database.counts(), INITIAL_ROWS)


def test_crash_before_swap_changes_nothing_and_crash_during_swap_recovers_on_rerun(
    spark, database
):
    with stop_at(HadoopDirectory, "set_state"):
        database.correct(database.rules)
    assert_same_rows(database.counts(), INITIAL_ROWS)
    assert not (database.folder / "displaced_values.parquet").exists()

    with stop_at(
        HadoopDirectory,
        "rename",
        lambda _, name, new_name: new_name == "monthly_counts.parquet",
    ):
        database.correct(database.rules)
    with pytest.raises(ValueError, match="has not finished"):
        TrafficDatabase(spark, str(database.folder))
    database.correct(database.rules)
    assert_same_rows(database.counts(), CORRECTED_ROWS)


def test_corrected_database_matches_full_rebuild_with_shifts(
    spark, hostile_dir, tmp_path
):
    corrected_db = write_database_tables(
        Network(spark, hostile_dir), f"{tmp_path}/corrected"
    )
    correct_database(spark, corrected_db.path, hostile_dir, hostile_dir)
    rebuilt_db = write_database_tables(
        Network(spark, hostile_dir, Settings(correct_shifts=True)), f"{tmp_path}/built"
    )
    for table_name in ("monthly_counts", "monthly_comparison"):
        actual = read_as_external_client(
            tmp_path / f"corrected/{table_name}.parquet",
            *DATABASE_TABLES[table_name].columns,
        )
        assert_same_rows(actual, rebuilt_db.table(table_name))
