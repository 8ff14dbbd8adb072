"""Tests for batch job outputs and idempotent reruns."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyway.definitions import sql_definition
from tallyway.jobs import ingest
from tallyway.jobs.database import (
    TrafficDatabase,
    build_traffic_database,
    query_database,
)
from tallyway.jobs.full_refresh import full_refresh_from_pages
from tallyway.jobs.lists import import_lists
from tests.support import (
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    write_inputs,
)

LEADING_SORT_COLUMNS = {
    "reconcile_monthly": 2,
    "site_growth": 2,
    "month_snapshot": 0,
    "quarterly_growth": 4,
    "annual_growth": 3,
}


def read_csv_text(directory: Path) -> str:
    return "".join(
        path.read_bytes().decode() for path in sorted(directory.glob("*.csv"))
    )


def test_ingestion_quarantines_invalid_responses_and_overwrites_on_rerun(
    spark, tmp_path
):
    valid_response = (
        1,
        "a",
        2012,
        1,
        chart_body([[], ["Mo", 1, 2, 3, 0, 0, 0, 0, 0]]),
        BASE_FETCH_TIME,
    )
    # Synthetic HTML error page.
    invalid_response = (2, "a", 2012, 2, "<html>", BASE_FETCH_TIME)
    output_dir = tmp_path / "out"
    records_df = ingest.ingest_daily_pages(
        spark,
        write_inputs(tmp_path / "in", raw_daily=[valid_response, invalid_response] * 2),
        str(output_dir),
    )
    assert_same_rows(records_df.select("response_id", "total"), [(1, 3)])
    assert_same_rows(
        pq.read_table(output_dir / "daily_rejects.parquet"),
        [(*invalid_response, "bad_json")],
    )

    assert ingest.ingest_daily_pages(
        spark, write_inputs(tmp_path / "empty"), str(output_dir)
    ).isEmpty()
    assert not pq.read_table(output_dir / "daily_rejects.parquet")


@pytest.fixture(scope="module")
def database_dir(spark, sample_dir, hostile_dir, tmp_path_factory) -> str:
    """Build the database from the edge-case dataset, overwriting an earlier build."""
    path = str(tmp_path_factory.mktemp("database"))
    for input_dir in (sample_dir, hostile_dir):
        build_traffic_database(spark, input_dir, path)
    return path


def test_database_supports_sql_queries(spark, database_dir):
    assert_same_rows(
        query_database(spark, database_dir, "SELECT count(*) FROM calendar_table"),
        [(5113,)],
    )


@pytest.mark.parametrize("site_ids", [["a", "a"], [None]])
def test_duplicate_or_null_key_fails_build_and_prevents_opening_database(
    spark, tmp_path, site_ids
):
    input_dir = write_inputs(
        tmp_path / "in", sites=[(site_id, None, None, None) for site_id in site_ids]
    )
    with pytest.raises(ValueError, match="sites has repeated or null keys"):
        build_traffic_database(spark, input_dir, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="has not finished"):
        TrafficDatabase(spark, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        TrafficDatabase(spark, input_dir)


def test_database_build_rejects_input_dir_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="a folder of its own"):
        build_traffic_database(spark, write_inputs(tmp_path), f"file://{tmp_path}/")


def test_lists_are_imported_from_csv(spark, tmp_path):
    sites_csv = 'site_id,name,dir1_label,dir2_label\nquay,"Kai, ""Süd""",in,\n'
    (tmp_path / "sites.csv").write_text(sites_csv, encoding="utf-8")
    row_counts_df = import_lists(spark, str(tmp_path), str(tmp_path / "in"))
    assert dict(row_counts_df.collect()) == {
        "sites": 1,
        "site_splits": 0,
        "site_shifts": 0,
        "holiday_rules": 13,
    }

    (tmp_path / "sites.csv").write_text(sites_csv + "quay,again,,\n", encoding="utf-8")
    with pytest.raises(ValueError):
        import_lists(spark, str(tmp_path), str(tmp_path / "in"))
    assert_same_rows(
        pq.read_table(tmp_path / "in" / "sites.parquet"),
        [("quay", 'Kai, "Süd"', "in", None)],
    )
