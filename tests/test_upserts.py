"""Tests for incremental table refreshes and idempotent, restartable merges."""

import datetime
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyway import Settings
from tallyway.definitions import sql_definition
from tallyway.jobs import current
from tallyway.jobs.current import DAILY_COUNTS, VersionLog
from tallyway.jobs.upserts import (
    refresh_comparison,
    upsert_daily_counts,
    upsert_monthly_values,
)
from tallyway.sources.live_tables import PartitionLayout, IncrementalTable, UpdateScope
from tallyway.sources.schemas import TableSpec
from tests.support import (
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    daily_record,
    list_data_files,
    monthly_record,
    read_as_external_client,
    expect_crash_before_state,
    write_inputs,
)


def make_id_table(spark, base_dir) -> IncrementalTable:
    """A table of ids, partitioned by their tens."""
    return IncrementalTable(
        spark,
        str(base_dir),
        "numbers",
        TableSpec("id bigint", ("id",)),
        PartitionLayout("int(id div 10)"),
    )


def test_refresh_rewrites_only_changed_partitions_and_can_empty_one(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table_path = tmp_path / "numbers.parquet"
    table.refresh(lambda _: spark.range(0, 40, 5))
    untouched_files = list_data_files(table_path / "period=0") | list_data_files(
        table_path / "period=3"
    )

    changes_df = table.refresh(
        lambda _: spark.range(36).filter("id IN (11, 15, 30, 35)"),
        UpdateScope([1, 2, 3]),
    )
    assert_same_rows(
        changes_df,
        [(10, "deleted"), (11, "inserted"), (20, "deleted"), (25, "deleted")],
    )
    assert_same_rows(
        read_as_external_client(table_path, "id"),
        [(0,), (5,), (11,), (15,), (30,), (35,)],
    )
    assert untouched_files < list_data_files(table_path)


def test_failed_refresh_leaves_table_unchanged(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.refresh(lambda _: spark.range(3))
    with pytest.raises(PySparkException):
        table.refresh(
            lambda _: spark.range(50).selectExpr(
                "if(id < 49, id, raise_error('stop')) AS id"
            )
        )
    assert_same_rows(table.read(), spark.range(3))


def test_partially_updated_table_gets_full_refresh(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.refresh(lambda _: spark.range(30))
    with expect_crash_before_state("numbers", "complete"):
        table.refresh(lambda _: spark.range(0), UpdateScope([1]))
    table.refresh(
        lambda scope: PartitionLayout("id div 10").within(spark.range(31), scope),
        UpdateScope([3]),
    )
    assert_same_rows(table.read(), spark.range(31))


def test_rule_change_triggers_one_full_refresh(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    seen_scopes = []
    scope = UpdateScope([0])
    for rules in ("old", "old", "new", "new"):
        table.refresh(
            lambda refresh_scope: seen_scopes.append(refresh_scope) or spark.range(3),
            scope,
            rules,
        )
    assert seen_scopes == [None, scope, None, scope]


def test_path_may_contain_glob_characters_and_empty_table_keeps_schema(spark, tmp_path):
    base_dir = tmp_path / "run [1] {ä}"
    for size in (0, 25, 3, 0):
        make_id_table(spark, base_dir).refresh(lambda _: spark.range(size))
        assert_same_rows(
            read_as_external_client(base_dir / "numbers.parquet", "id"),
            spark.range(size),
        )


def count_rows_written(directory) -> int:
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(directory))


FORTY_SITE_RECORDS = [
    daily_record(0, f"site {n}", date(2012, month, 1), 5)
    for n in range(40)
    for month in (1, 2)
]
REVISED_RECORDS = [
    daily_record(1, "site 7", date(2012, 2, 1), 6),
    daily_record(2, "site 8", date(2012, 2, 1), 0),
]


def test_merge_writes_only_newer_versions_and_compaction_preserves_rows(
    spark, table, tmp_path
):
    log = VersionLog(spark, str(tmp_path), DAILY_COUNTS)
    for batch, n_rows in (
        (FORTY_SITE_RECORDS, 80),
        (FORTY_SITE_RECORDS, 80),
        (FORTY_SITE_RECORDS + REVISED_RECORDS, 82),
        (REVISED_RECORDS, 82),
    ):
        log.merge(table("daily_records", batch))
        assert count_rows_written(tmp_path) == n_rows
    before_df = log.current()
    log.compact()
    assert_same_rows(log.current(), before_df)
    assert count_rows_written(tmp_path) == 82 + 80 and before_df.count() == 79


def test_log_auto_compacts_small_files_and_keeps_tombstones(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(current, "_MAX_SPARE_FILES", 1)
    for batch in (FORTY_SITE_RECORDS, REVISED_RECORDS, FORTY_SITE_RECORDS):
        VersionLog(spark, str(tmp_path), DAILY_COUNTS).merge(
            table("daily_records", batch)
        )
    counts_df = VersionLog(spark, str(tmp_path), DAILY_COUNTS).current()
    assert len(counts_df.inputFiles()) == 2 and counts_df.count() == 79


def test_small_merge_prunes_partitions_and_pushes_down_site_filter(
    spark, table, tmp_path
):
    log = VersionLog(spark, str(tmp_path), DAILY_COUNTS, site_buckets=8)
    log.merge(table("daily_records", FORTY_SITE_RECORDS))
    affected_df = log.current(log.merge(table("daily_records", REVISED_RECORDS[:1])))
    scan_metadata = (
        affected_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "EqualTo(site_id,site 7)" in scan_metadata.apply("PushedFilters")
    assert "201202" in scan_metadata.apply(
        "PartitionFilters"
    ) and "bucket_of_8" in scan_metadata.apply("PartitionFilters")
    with pytest.raises(ValueError, match="partitioned by"):
        VersionLog(spark, str(tmp_path), DAILY_COUNTS, site_buckets=4).current()


@pytest.fixture
def revised_january(tmp_path) -> str:
    """Write records for 1 to 6 January, a page with the same fetch time that revises some, and a stale page."""
    records = [
        daily_record(100 + day, "a", date(2012, 1, day), 0 if day == 5 else 10, (4, 6))
        for day in range(1, 7)
    ]

    def make_page(response_id, counts, fetched_at):
        return (
            response_id,
            "a",
            2012,
            1,
            chart_body([[], *(["", *day, 0, 0, 0, 0, 0] for day in counts)]),
            fetched_at,
        )

    zero_counts = (0, 0, 0)
    revised_page = make_page(
        1,
        [
            (4, 6, 10),
            (4, None, 10),
            (4, 6, None),
            zero_counts,
            zero_counts,
            zero_counts,
            (1, 1, 2),
        ],
        BASE_FETCH_TIME,
    )
    stale_page = make_page(
        2, [(9, 9, 18)] * 7, BASE_FETCH_TIME - datetime.timedelta(days=1)
    )
    return write_inputs(
        tmp_path / "in", daily_records=records, raw_daily=[revised_page, stale_page]
    )


EXPECTED_ACTIONS = [
    (1, "unchanged"),
    (2, "updated"),
    (3, "deleted"),
    (4, "unchanged"),
    (6, "unchanged"),
    (7, "inserted"),
]


def test_upsert_prefers_pages_on_ties_ignores_stale_pages_and_is_idempotent(
    spark, revised_january, tmp_path
):
    def run_upsert():
        return upsert_daily_counts(spark, revised_january, str(tmp_path)).selectExpr(
            "day(date)", "action"
        )

    def list_table_files():
        return list_data_files(tmp_path / "daily_counts.parquet") | list_data_files(
            tmp_path / "versions"
        )

    assert_same_rows(run_upsert(), EXPECTED_ACTIONS)
    stored_df = spark.read.parquet(f"{tmp_path}/daily_counts.parquet")
    initial_files = list_table_files()
    assert_same_rows(
        stored_df.selectExpr("day(date)", "dir2"),
        [(1, 6), (2, None), (4, 6), (6, 6), (7, 1)],
    )
    assert_same_rows(run_upsert(), [(day, "unchanged") for day in (1, 2, 4, 6, 7)])
    assert list_table_files() == initial_files


def test_interrupted_upsert_keeps_old_table_and_completes_on_restart(
    spark, revised_january, tmp_path
):
    with expect_crash_before_state("daily_counts", "changing"):
        upsert_daily_counts(spark, revised_january, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/daily_counts.parquet")
    assert_same_rows(
        stored_df.selectExpr("day(date)", "total"),
        [(day, 10) for day in (1, 2, 3, 4, 6)],
    )
    report_df = upsert_daily_counts(spark, revised_january, str(tmp_path))
    assert_same_rows(report_df.selectExpr("day(date)", "action"), EXPECTED_ACTIONS)


def test_monthly_upsert_is_idempotent(spark, hostile_dir, tmp_path):
    first_run_df = upsert_monthly_values(spark, hostile_dir, str(tmp_path))
    rerun_df = upsert_monthly_values(spark, hostile_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.groupBy("action").count(),
        [("unchanged", first_run_df.filter("action != 'deleted'").count())],
    )


def test_donor_revision_propagates_across_buckets_only_to_its_old_site(spark, tmp_path):
    adt_by_site = {"old": 100, "revised donor": 10, "other donor": 1, "bystander": 7}
    records = [
        monthly_record(0, site, year, 5, 2, adt)
        for site, adt in adt_by_site.items()
        for year in (2004, 2005)
    ]
    page = (
        1,
        "revised donor",
        "sof",
        chart_body([["Monat", 2005], ["Mai", 20]]),
        BASE_FETCH_TIME,
    )
    splits = [("old", "revised donor", 2005), ("old", "other donor", 2005)]
    input_dir = write_inputs(
        tmp_path / "in", monthly_records=records, raw_monthly=[page], site_splits=splits
    )
    with expect_crash_before_state("monthly_comparison", "changing"):
        refresh_comparison(spark, input_dir, str(tmp_path), Settings(site_buckets=1000))
    initial_files = list_data_files(tmp_path / "monthly_comparison.parquet")
    changes_df = refresh_comparison(
        spark, input_dir, str(tmp_path), Settings(site_buckets=1000)
    )
    assert_same_rows(
        changes_df.select("site_id", "old_adt", "adt"),
        [("old", 111, 121), ("revised donor", 10, 20)],
    )
    assert (
        len(list_data_files(tmp_path / "monthly_comparison.parquet") - initial_files)
        == 2
    )


def test_split_rule_change_updates_comparison_without_new_pages(spark, tmp_path):
    records = [monthly_record(0, "old", year, 5, 2, 100) for year in (2004, 2005)]
    initial_dir = write_inputs(
        tmp_path / "first",
        monthly_records=[*records, monthly_record(0, "new", 2005, 5, 2, 10)],
    )
    refresh_comparison(spark, initial_dir, str(tmp_path))
    edited_dir = write_inputs(tmp_path / "edited", site_splits=[("old", "new", 2005)])
    changes_df = refresh_comparison(spark, edited_dir, str(tmp_path))
    assert_same_rows(
        changes_df.select("site_id", "action", "old_adt", "adt"),
        [("old", "updated", 100, 110)],
    )


def test_revision_of_shifted_donor_updates_corrected_month(spark, tmp_path):
    # The donor's May value is reported under January.
    records = [monthly_record(0, "old", year, 5, 2, 100) for year in (2004, 2005)]
    input_dir = write_inputs(
        tmp_path / "in",
        monthly_records=[*records, monthly_record(0, "donor", 2005, 1, 2, 10)],
        raw_monthly=[
            (
                1,
                "donor",
                "sof",
                chart_body([["Monat", 2005], ["Jänner", 20]]),
                BASE_FETCH_TIME,
            )
        ],
        site_splits=[("old", "donor", 2005)],
        site_shifts=[("donor", 2005, None, 4)],
    )
    changes_df = refresh_comparison(
        spark, input_dir, str(tmp_path), Settings(correct_shifts=True)
    )
    assert_same_rows(
        changes_df.select("site_id", "month", "old_adt", "adt"), [("old", 5, 110, 120)]
    )
