"""Tests for record archive ingestion and compaction."""

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tallyway.jobs.archive import add_pages_to_archive, compact_record_archive
from tallyway.jobs.current import DAILY_COUNTS, VersionLog
from tallyway.operators.revisions import drop_redundant_versions
from tallyway.plans.daily import daily_counts
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import NATURAL_KEYS
from tallyway.sources.tables import read_input
from tests.support import (
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    daily_record,
    list_data_files,
    monthly_record,
    write_inputs,
)


def make_daily_response(response_id: int, *totals: int) -> tuple:
    """Build a raw response with the given daily totals, starting on 1 January 2012."""
    day_rows = [["Mo", 1, 1, total, 0, 0, 0, 0, 0] for total in totals]
    return (response_id, "a", 2012, 1, chart_body([[], *day_rows]), BASE_FETCH_TIME)


def test_deduplicates_pages_and_breaks_ties_independently_of_run_order(spark, tmp_path):
    archive_dir = tmp_path / "archive [1]"
    empty_page = (3, "a", 2012, 1, "", BASE_FETCH_TIME)
    table_path = archive_dir / "daily_records.parquet"
    seed_records = [
        daily_record(2**63 - 1, "a", (2012, 1, 2), 5),
        daily_record(-(2**63), "a", (2012, 1, 3), 6),
    ]
    first_input_dir = write_inputs(
        tmp_path / "first",
        daily_records=seed_records,
        raw_daily=[make_daily_response(9, 90), empty_page],
    )
    second_input_dir = write_inputs(
        tmp_path / "second",
        raw_daily=[
            make_daily_response(7, 70, 71),
            make_daily_response(9, 90),
            empty_page,
        ]
        * 2,
    )
    add_pages_to_archive(spark, first_input_dir, str(archive_dir))
    existing_files = set(table_path.glob("*.parquet"))

    assert_same_rows(
        add_pages_to_archive(spark, second_input_dir, str(archive_dir)),
        [("daily", "a", 2012, 2, 3)],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(table_path.glob("*.parquet")) - existing_files
        )
        == 2
    )
    assert len(pq.read_table(table_path)["record_id"].unique()) == 5
    assert pq.read_table(archive_dir / "daily_rejects.parquet")[
        "response_id"
    ].to_pylist() == [3]

    compact_record_archive(spark, str(archive_dir), f"{tmp_path}/compacted")
    version_log = VersionLog(spark, str(tmp_path), DAILY_COUNTS)
    version_log.merge(read_input(spark, str(archive_dir), "daily_records"))
    for counts_df in (
        daily_counts(spark, str(archive_dir)),
        daily_counts(spark, f"{tmp_path}/compacted"),
        version_log.current(),
    ):
        assert_same_rows(
            counts_df.selectExpr("day(date)", "total"), [(1, 90), (2, 71), (3, 6)]
        )


def test_ids_resume_from_high_water_mark_and_unchanged_lookup_table_is_not_rewritten(
    spark, tmp_path
):
    archive_dir = tmp_path / "archive"
    seed_records = [daily_record(100, "a", (2012, 1, 2), 5)]
    table_dir = HadoopDirectory(spark, archive_dir / "daily_records.parquet")

    def ingest_and_get_record_id(response_id: int) -> int:
        input_dir = write_inputs(
            tmp_path / str(response_id),
            daily_records=seed_records,
            raw_daily=[make_daily_response(response_id, 70)],
        )
        add_pages_to_archive(spark, input_dir, str(archive_dir))
        new_records = pq.read_table(
            archive_dir / "daily_records.parquet",
            filters=[("response_id", "=", response_id)],
        )
        return new_records["record_id"][0].as_py()

    assert 100 < ingest_and_get_record_id(1) < 5000
    lookup_files = list_data_files(archive_dir / "holiday_rules.parquet")
    # Simulate one run that crashed after reserving IDs, then one that crashed while writing the marker file.
    table_dir.write_text("_LAST_ID", "5000\n")
    second_id = ingest_and_get_record_id(2)
    table_dir.write_text("_LAST_ID", "5")
    assert 5000 < second_id < ingest_and_get_record_id(3)
    assert list_data_files(archive_dir / "holiday_rules.parquet") == lookup_files


def test_completes_partially_ingested_page(spark, tmp_path):
    # The truncated page simulates a run that crashed after writing one of the two days.
    add_pages_to_archive(
        spark,
        write_inputs(tmp_path / "part", raw_daily=[make_daily_response(7, 70)]),
        str(tmp_path),
    )
    full_input_dir = write_inputs(
        tmp_path / "whole", raw_daily=[make_daily_response(7, 70, 71)]
    )
    assert_same_rows(
        add_pages_to_archive(spark, full_input_dir, str(tmp_path)),
        [("daily", "a", 2012, 0, 2)],
    )


@pytest.mark.parametrize("job", [add_pages_to_archive, compact_record_archive])
def test_refuses_to_overwrite_input_dir(spark, tmp_path, job):
    with pytest.raises(ValueError, match="folder of their own"):
        job(spark, write_inputs(tmp_path), f"{tmp_path}/")


def test_compaction_is_exact_for_hot_key_spanning_many_partitions(spark, table):
    rng = random.Random(0)
    adt_values = [None, float("nan"), 1.0, 1.0, 1.0, 1.0 + 1e-12]
    sites = ["hot"] * 8 + ["b", "c", "steady", "steady"]
    versions = []
    for record_id in range(400):
        site = rng.choice(sites)
        adt = 2.0 if site == "steady" else rng.choice(adt_values)
        versions.append(
            monthly_record(record_id, site, 2012, 13, 3, adt, hours=rng.randrange(40))
        )
    rows_with_duplicates = versions + versions[:3] * 100 + rng.choices(versions, k=200)

    expected = []
    for _, history in groupby(
        sorted(versions, key=lambda row: (row[3], row[6], row[0])),
        key=lambda row: row[3],
    ):
        history = list(history)
        changed_rows = [
            row
            for prev_row, row in zip(history, history[1:-1])
            if repr(row[5]) != repr(prev_row[5])
        ]
        expected += [history[0], *changed_rows, history[-1]]

    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        records_df = table("monthly_records", rows_with_duplicates).repartition(5)
        compacted_df = drop_redundant_versions(
            records_df, NATURAL_KEYS["monthly_records"], ["adt"]
        )
        assert_same_rows(compacted_df, expected, tolerance=0)
        assert_same_rows(
            drop_redundant_versions(
                compacted_df, NATURAL_KEYS["monthly_records"], ["adt"]
            ),
            expected,
        )
    finally:
        spark.conf.unset(conf_key)
