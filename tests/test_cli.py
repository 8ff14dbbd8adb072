"""Tests for the CLI, including that every command handles empty input tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from tallyway.cli import discover_commands, main
from tests.support import write_inputs

COMMANDS_WITH_INPUT_DIR = [
    command
    for command in discover_commands().values()
    if "input_dir" in inspect.signature(command).parameters
]
EMPTY_INPUT_ROW_COUNTS = {
    "calendar_table": 5113,
    "calendar_listing": 5113,
    "day_counts_wide": 168,
    "day_counts": 672,
    "build_traffic_database": 18,
    "build_and_report": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(run_ahead, empty_dir):
    return run_ahead(empty_dir)


@pytest.mark.parametrize("query", COMMANDS_WITH_INPUT_DIR)
def test_empty_input_returns_expected_row_count(empty_results, query):
    assert len(empty_results[query].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_commands())


def test_prints_query_result_using_given_settings(spark, empty_dir, capsys):
    main(["day_counts_wide", empty_dir, "--first-year", "2020", "--last-year", "2020"])
    assert capsys.readouterr().out.count("|2020|") == 12


def test_writes_query_result_using_query_specific_options(spark, hostile_dir, tmp_path):
    main(
        [
            "trend_as_of",
            hostile_dir,
            str(tmp_path),
            "--cutoffs",
            "2013-02-01",
            "2013-08-01",
        ]
    )
    main(
        [
            "quarterly_level",
            hostile_dir,
            str(tmp_path),
            "--csv",
            "--quarters",
            "calendar",
        ]
    )
    cutoffs = (
        pq.read_table(tmp_path / "trend_as_of.parquet")["as_of"].unique().to_pylist()
    )
    assert sorted(map(str, cutoffs)) == ["2013-02-01", "2013-08-01"]
    assert list((tmp_path / "quarterly_level.csv").glob("*.csv"))


def test_job_requires_and_writes_to_output_dir(spark, hostile_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["stream_ingest_daily_pages", hostile_dir])
    main(
        [
            "stream_ingest_daily_pages",
            hostile_dir,
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert pq.read_table(tmp_path / "daily_rejects.parquet")
