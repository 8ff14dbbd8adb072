"""Tests for versioned releases: contents, change logs and atomic publishing."""

import json
from datetime import date

import pytest

from tallyway.jobs import releases
from tallyway.jobs.releases import publish_data_release
from tallyway.network import Network
from tallyway.sources.folders import HadoopDirectory
from tests.support import (
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    daily_record,
    list_data_files,
    deliver,
    monthly_record,
    read_as_external_client,
    stop_at,
    write_inputs,
)

FIRST, SECOND = date(2012, 1, 1), date(2012, 1, 2)
EXPECTED_SUMMARY = [
    ("daily_counts", 2012, 2, 1, 1, 1, 2),
    ("monthly_counts", 2004, 1, 0, 0, 1, 1),
    ("monthly_counts", 2005, 1, 0, 1, 0, 0),
]


@pytest.fixture
def inputs(tmp_path) -> str:
    """Write inputs with a page that updates a day, a mistyped site ID and a month shift that causes a key collision."""
    revised_page = (
        1,
        "KAI",
        2012,
        1,
        chart_body([[], ["Mo", 3, 4, 7, 0, 0, 0, 0, 0]]),
        BASE_FETCH_TIME,
    )
    return write_inputs(
        tmp_path / "in",
        daily_records=[
            daily_record(8, "kai", FIRST, 5),
            daily_record(9, "kai ", SECOND, 6),
        ],
        monthly_records=[
            monthly_record(1, "kai", 2004, 12, 2, 10),
            monthly_record(2, "Kai", 2005, 1, 2, 20),
        ],
        raw_daily=[revised_page, (2, "kai", 2012, 1, "<html>", BASE_FETCH_TIME)],
        sites=[("kai", "Kai", None, None)],
        site_shifts=[("kai", 2005, None, -1)],
    )


def list_published_entries(directory) -> list[str]:
    return sorted(
        path.name for path in directory.iterdir() if path.name != "quarantine"
    )


def test_releases_apply_corrections_log_changes_and_are_immutable(
    spark, inputs, tmp_path
):
    output_dir = tmp_path / "out [1]"
    with stop_at(
        HadoopDirectory, "rename", lambda _, source, target: target == "release-0002"
    ):
        publish_data_release(spark, inputs, str(output_dir))
    assert list_published_entries(output_dir) == ["release-0001"]

    assert_same_rows(
        publish_data_release(spark, inputs, str(output_dir)), EXPECTED_SUMMARY
    )
    second_release_dir = output_dir / "release-0002"
    counts = read_as_external_client(
        second_release_dir / "daily_counts.parquet", "site_id", "date", "total"
    )
    assert_same_rows(counts, [("kai", FIRST, 7), ("kai", SECOND, 6)])
    assert_same_rows(
        read_as_external_client(
            second_release_dir / "changes/daily_counts.parquet",
            "site_id",
            "date",
            "action",
            "old_total",
            "total",
        ),
        [
            ("kai", FIRST, "updated", 5, 7),
            ("kai", SECOND, "inserted", None, 6),
            ("kai ", SECOND, "deleted", 6, None),
        ],
    )
    manifest_entry = json.loads((second_release_dir / "manifest.json").read_text())[
        "tables"
    ]["monthly_counts"]
    assert manifest_entry["n_rows"] == 1 and list(manifest_entry["columns"]) == [
        "year",
        "month",
        "site_id",
        "day_type",
        "adt",
    ]
    assert_same_rows(
        read_as_external_client(
            output_dir / "quarantine/daily_rejects.parquet", "response_id"
        ),
        [(2,)],
    )
    assert_same_rows(
        read_as_external_client(
            output_dir / "quarantine/displaced_values.parquet", "listed_year", "adt"
        ),
        [(2004, 10)],
    )

    files_before = list_data_files(output_dir / "release-0001") | list_data_files(
        second_release_dir
    )
    assert_same_rows(
        publish_data_release(spark, inputs, str(output_dir)), EXPECTED_SUMMARY
    )
    assert list_published_entries(output_dir) == ["release-0001", "release-0002"]

    deliver(
        tmp_path / "in", "daily_records", [daily_record(10, "kai", SECOND, 0, hours=1)]
    )
    deletion_summary_df = publish_data_release(spark, inputs, str(output_dir)).filter(
        "n_before != n_after"
    )
    assert_same_rows(deletion_summary_df, [("daily_counts", 2012, 2, 0, 1, 0, 1)])
    assert list_published_entries(output_dir)[
        -1
    ] == "release-0003" and files_before < list_data_files(output_dir)


def test_table_with_duplicate_keys_is_not_published(spark, inputs, tmp_path):
    network = Network(spark, inputs)
    network.daily_counts = network.daily_counts.union(network.daily_counts)
    with pytest.raises(ValueError, match="repeated or null keys"):
        releases._publish_release(network, HadoopDirectory(spark, f"{tmp_path}/out"))
    with pytest.raises(FileNotFoundError):
        releases.release_summary(spark, f"{tmp_path}/out")
