"""Tests for shuffle volume, output size and the number of rows per task."""

import gzip
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyway.definitions import sql_definition
from tallyway.jobs.archive import archive_ingested_pages, compact_record_archive
from tallyway.jobs.control_reports import build_and_report, publish_control_reports
from tallyway.jobs.corrections import correct_database
from tallyway.jobs.current import DAILY_COUNTS, MONTHLY_VALUES, VersionLog
from tallyway.jobs.database import build_traffic_database, write_database_tables
from tallyway.jobs.releases import publish_data_release
from tallyway.jobs.site_reports import publish_site_reports
from tallyway.jobs.summaries import count_revision_history
from tallyway.jobs.upserts import refresh_comparison
from tallyway.models import site_fit
from tallyway.network import Network
from tallyway.operators import placement, versions
from tallyway.operators.quality import require_unique_key
from tallyway.plans import growth
from tallyway.plans.daily import rolling_traffic
from tallyway.plans.quality import record_quality_audit
from tallyway.settings import DEFAULT_SETTINGS
from tallyway.sources.tables import read_input
from tallyway.streaming.records import stream_daily_counts, stream_daily_wide
from tests import support
from tests.support import (
    BASE_FETCH_TIME,
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_bytes,
    chart_body,
    daily_record,
    list_data_files,
    consecutive_dates,
    monthly_record,
    read_as_external_client,
    peak_mean_rows_per_task,
    count_shuffled_rows,
    write_inputs,
)

# The sites and their counts are synthetic test data.
SITES = [DEFAULT_SETTINGS.weather_site, *(f"site {n}" for n in range(1, 200))]
SITE_DAYS = list(product(SITES[:40], consecutive_dates("2011-01-01", 730)))
MONTHLY_KEYS = list(product(SITES, range(2011, 2014), range(1, 13), range(3)))


@pytest.fixture(scope="module")
def daily_dir(tmp_path_factory) -> str:
    """Write one record per key in `SITE_DAYS`, plus a duplicated page that revises one of them."""
    records = [
        daily_record(n, site, day, 100 + n % 7)
        for n, (site, day) in enumerate(SITE_DAYS)
    ]
    page = (
        1,
        "site 1",
        2012,
        1,
        chart_body([[], ["So", 3, 4, 7, 0, 0, 0, 0, 0]]),
        BASE_FETCH_TIME,
    )
    return write_inputs(
        tmp_path_factory.mktemp("daily"), daily_records=records, raw_daily=[page] * 2
    )


@pytest.fixture
def crowded(monkeypatch):
    """Lower the skew threshold so that all but the smallest sites are treated as skewed."""
    monkeypatch.setattr("tallyway.operators.placement.MAX_SITE_ROWS", 5)


def test_archive_compresses_exports_and_shuffles_each_record_once(
    spark, daily_dir, tmp_path
):
    n_shuffled = count_shuffled_rows(
        spark, lambda: archive_ingested_pages(spark, daily_dir, str(tmp_path)).collect()
    )
    for name, n_rows in (("daily", len(SITE_DAYS) + 1), ("wide", len(SITE_DAYS))):
        files = (tmp_path / f"exports/{name}.csv").glob("part-*")
        assert (
            sum(gzip.decompress(file.read_bytes()).count(b"\n") - 1 for file in files)
            == n_rows
        )
    assert n_shuffled < 1.4 * len(SITE_DAYS)


@pytest.mark.parametrize("name", ["daily_counts", "monthly_counts"])
def test_cleaned_counts_match_sql_for_skewed_sites(spark, hostile_dir, crowded, name):
    assert_matches_sql(
        getattr(Network(spark, hostile_dir).by_site(), name),
        sql_definition(name),
        hostile_dir,
    )


@pytest.mark.parametrize("broken", [("a", 1969, 12), ("a", None, 1), (None, 2012, 1)])
@pytest.mark.parametrize("key", [["site_id", "date"], ["year", "month", "site_id"]])
def test_unique_key_check_detects_single_duplicate_or_null_key(spark, key, broken):
    def validate_keys(rows):
        months_df = spark.createDataFrame(rows, "site_id string, year int, month int")
        require_unique_key(
            months_df.selectExpr("*", "make_date(year, month, 1) AS date"),
            key,
            "months",
        )

    valid_rows = list(product("ab", range(1965, 1975), range(1, 13)))
    validate_keys(valid_rows)
    with pytest.raises(ValueError, match="repeated or null keys"):
        validate_keys([*valid_rows, broken])


def test_release_joins_only_changed_months(spark, daily_dir, tmp_path):
    assert count_shuffled_rows(
        spark, lambda: publish_data_release(spark, daily_dir, str(tmp_path))
    ) < 2.6 * len(SITE_DAYS)
    changes = read_as_external_client(
        tmp_path / "release-0002/changes/daily_counts.parquet",
        "site_id",
        "action",
        "total",
    )
    assert_same_rows(changes, [("site 1", "updated", 7)])


def test_swapped_direction_counts_mark_period_as_changed(spark):
    day = SITE_DAYS[0][1]
    before_df = spark.createDataFrame(
        [(day, "a", 5, None, 5), (day, "b", 1, 1, 2)], support.DAILY_COUNTS_SCHEMA
    )
    after_df = spark.createDataFrame(
        [(day, "a", None, 5, 5), (day, "b", 1, 1, 2)], support.DAILY_COUNTS_SCHEMA
    )
    for df in versions.drop_unchanged_periods(before_df, after_df, "year(date)"):
        assert_same_rows(df.select("site_id"), [("a",)])


def test_log_merge_deduplicates_and_partitions_in_one_shuffle(
    spark, daily_dir, tmp_path
):
    log = VersionLog(spark, str(tmp_path), DAILY_COUNTS)
    assert count_shuffled_rows(
        spark, lambda: log.merge(read_input(spark, daily_dir, "daily_records"))
    ) < 1.2 * len(SITE_DAYS)
    assert log.current().count() == len(SITE_DAYS)


def test_log_keeps_latest_versions_with_skewed_sites_and_many_write_tasks(
    spark, hostile_dir, tmp_path, crowded, monkeypatch
):
    monkeypatch.setattr("tallyway.sources.live_tables._ROWS_PER_LANE", 20)
    log = VersionLog(spark, str(tmp_path), DAILY_COUNTS)
    log.publish(read_input(spark, hostile_dir, "daily_records"))
    assert_matches_sql(log.table().read(), sql_definition("daily_counts"), hostile_dir)


def test_merge_does_not_shuffle_unaffected_sites(spark, table, daily_dir, tmp_path):
    log = VersionLog(spark, str(tmp_path), DAILY_COUNTS)
    log.publish(read_input(spark, daily_dir, "daily_records"))
    revised_df = table(
        "daily_records", [daily_record(0, *key, 7, hours=1) for key in SITE_DAYS[:730]]
    )
    assert count_shuffled_rows(spark, lambda: log.publish(revised_df)) < 0.3 * len(
        SITE_DAYS
    )
    assert_same_rows(
        log.table().read().selectExpr("count(*)", "count_if(total = 7)"),
        [(len(SITE_DAYS), 730)],
    )


def test_compaction_shuffles_each_record_once(spark, daily_dir, tmp_path):
    n_shuffled = count_shuffled_rows(
        spark, lambda: compact_record_archive(spark, daily_dir, str(tmp_path)).collect()
    )
    assert n_shuffled < 1.2 * len(SITE_DAYS)


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session with AQE disabled, so that small shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def refetched_dir(tmp_path_factory) -> str:
    """Write a hot key with runs of equal totals, some spanning several slices, and a site with only two records."""
    day = SITE_DAYS[0][1]
    totals = [
        run % 3 for run in range(40) for _ in range(700 if run % 13 == 5 else run % 4)
    ]
    records = [
        daily_record(n, "hot", day, total or None, hours=n // 500)
        for n, total in enumerate(totals)
    ]
    records += records[:1] * 500 + [daily_record(-n, "quiet", day, n) for n in (1, 2)]
    return write_inputs(tmp_path_factory.mktemp("refetched"), daily_records=records)


def test_skewed_sites_are_compacted_across_slices(
    sliced, refetched_dir, tmp_path, crowded
):
    report_df = compact_record_archive(sliced, refetched_dir, str(tmp_path))
    assert_matches_sql(report_df, sql_definition("compaction_counts"), refetched_dir)


@pytest.fixture(scope="module")
def monthly_dir(tmp_path_factory) -> str:
    """Write one record per key in `MONTHLY_KEYS`, plus one site split and one site shift."""
    return write_inputs(
        tmp_path_factory.mktemp("monthly"),
        monthly_records=[
            monthly_record(n, *key, 100 + n % 7, hours=-24)
            for n, key in enumerate(MONTHLY_KEYS)
        ],
        site_splits=[("site 1", "site 2", 2012)],
        site_shifts=[("site 3", 2012, None, 1)],
    )


@pytest.fixture
def task_rows(monkeypatch) -> int:
    """Lower the target rows per task so the test inputs need more tasks than the session has shuffle partitions."""
    monkeypatch.setattr("tallyway.operators.placement.ROWS_PER_TASK", 1500)
    return 1500


def test_correction_impact_rows_per_task_are_bounded(spark, monthly_dir, task_rows):
    # Each task reads its values twice: once as reported and once to apply the shift correction.
    assert (
        peak_mean_rows_per_task(
            spark, lambda: growth.correction_impact(spark, monthly_dir).collect()
        )
        <= 2 * task_rows
    )


def test_correction_does_not_shuffle_comparison_or_validated_keys(
    spark, monthly_dir, tmp_path
):
    database_path = write_database_tables(
        Network(spark, monthly_dir), str(tmp_path)
    ).path
    assert count_shuffled_rows(
        spark, lambda: correct_database(spark, database_path, monthly_dir, monthly_dir)
    ) < 9 * len(MONTHLY_KEYS)


def test_initial_comparison_load_shuffles_values_twice_without_shuffling_output(
    spark, monthly_dir, tmp_path
):
    assert count_shuffled_rows(
        spark, lambda: refresh_comparison(spark, monthly_dir, str(tmp_path))
    ) < 2.6 * len(MONTHLY_KEYS)


def test_revision_history_shuffles_each_record_once(spark, daily_dir, tmp_path):
    assert count_shuffled_rows(
        spark, lambda: count_revision_history(spark, daily_dir, str(tmp_path))
    ) < 1.2 * len(SITE_DAYS)


def test_revision_history_of_skewed_sites_is_merged_across_slices(
    sliced, refetched_dir, hostile_dir, tmp_path, crowded
):
    for input_dir in (refetched_dir, hostile_dir):
        history_df = count_revision_history(sliced, input_dir, str(tmp_path))
        assert_matches_sql(
            history_df, sql_definition("count_revision_history"), input_dir
        )


def test_control_reports_aggregate_daily_counts_before_shuffle(
    sliced, daily_dir, tmp_path
):
    database_path = write_database_tables(
        Network(sliced, daily_dir), f"{tmp_path}/database"
    ).path
    n_shuffled = count_shuffled_rows(
        sliced,
        lambda: publish_control_reports(sliced, database_path, f"{tmp_path}/reports"),
    )
    assert n_shuffled < 0.3 * len(SITE_DAYS)


def test_control_reports_do_not_shuffle_months_without_daily_counts(
    spark, monthly_dir, tmp_path
):
    database_path = write_database_tables(
        Network(spark, monthly_dir), f"{tmp_path}/database"
    ).path
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    n_shuffled = count_shuffled_rows(
        session,
        lambda: publish_control_reports(session, database_path, f"{tmp_path}/reports"),
    )
    assert n_shuffled < 1.2 * len(MONTHLY_KEYS)


@pytest.fixture(scope="module")
def noisy_daily_dir(tmp_path_factory) -> str:
    """Write one record per key in `SITE_DAYS`, each with three independent random counts."""
    counts = np.random.default_rng(0).integers(1, 5000, (len(SITE_DAYS), 3)).tolist()
    records = [
        daily_record(n, *key, counts[n][0], counts[n][1:])
        for n, key in enumerate(SITE_DAYS)
    ]
    return write_inputs(tmp_path_factory.mktemp("noisy_daily"), daily_records=records)


def test_build_and_report_shuffle_bytes_per_record_are_bounded(
    spark, noisy_daily_dir, tmp_path
):
    assert count_shuffled_bytes(
        spark, lambda: build_and_report(spark, noisy_daily_dir, str(tmp_path))
    ) < 22 * len(SITE_DAYS)


def test_bit_packed_shuffle_preserves_all_values(spark):
    ints = [None, 0, -1, 31, 32, -(2**31), 2**31 - 1]
    longs = [None, 0, -1, 2**28 - 1, 2**31, -(2**63), 2**63 - 1]
    rows = list(product("a", ints, longs, longs, [0.5]))
    df = spark.createDataFrame(
        rows, "site_id string, day int, dir1 bigint, dir2 bigint, total double"
    )
    shuffled_df = placement.shuffle_packed(
        df, {"day": 5, "dir1": 28, "dir2": 31}, placement.by_site
    )
    assert shuffled_df.schema == df.schema
    assert Counter(map(tuple, shuffled_df.collect())) == Counter(rows)
    assert {
        row.total
        for row in placement.shuffle_packed(
            df, {"total": 8}, placement.by_site
        ).collect()
    } == {0.5}
    with pytest.raises(ValueError, match="64 in all"):
        placement.shuffle_packed(
            df, {"day": 6, "dir1": 28, "dir2": 31}, placement.by_site
        )


def test_initial_wide_table_load_shuffles_daily_records_twice(
    spark, daily_dir, tmp_path, monkeypatch
):
    # A real streaming query would run its jobs outside the job group whose shuffled rows are counted.
    batch_df = read_input(spark, daily_dir, "daily_records")
    monkeypatch.setattr(
        "tallyway.streaming.records.run_stream",
        lambda _, process_batch, *args: process_batch(batch_df, 0),
    )
    assert count_shuffled_rows(
        spark, lambda: stream_daily_wide(spark, daily_dir, str(tmp_path))
    ) < 2.4 * len(SITE_DAYS)
    assert read_as_external_client(
        tmp_path / "daily_wide.parquet", "date"
    ).num_rows == len(SITE_DAYS)


def test_trend_as_of_rows_per_task_are_bounded(spark, monthly_dir, task_rows):
    assert (
        peak_mean_rows_per_task(
            spark, lambda: growth.trend_as_of(spark, monthly_dir).collect()
        )
        <= task_rows
    )


def test_trend_from_daily_counts_rows_per_task_are_bounded(spark, daily_dir, task_rows):
    assert (
        peak_mean_rows_per_task(
            spark, lambda: growth.trend_from_daily_counts(spark, daily_dir).collect()
        )
        <= 4 * task_rows
    )


def test_database_build_shuffles_only_records_and_monthly_counts(
    spark, daily_dir, monthly_dir, tmp_path
):
    assert count_shuffled_rows(
        spark, lambda: build_traffic_database(spark, daily_dir, str(tmp_path))
    ) < 1.3 * len(SITE_DAYS)
    assert count_shuffled_rows(
        spark, lambda: build_traffic_database(spark, monthly_dir, str(tmp_path))
    ) < 3 * len(MONTHLY_KEYS)


def test_log_read_rows_per_task_are_bounded(spark, monthly_dir, tmp_path, task_rows):
    def read_log():
        assert VersionLog(
            spark, str(tmp_path), MONTHLY_VALUES
        ).current().count() == len(MONTHLY_KEYS)

    VersionLog(spark, str(tmp_path), MONTHLY_VALUES).merge(
        read_input(spark, monthly_dir, "monthly_records")
    )
    assert peak_mean_rows_per_task(spark, read_log) <= task_rows


def test_site_is_not_refitted_with_same_change_points(monkeypatch):
    design_matrices = []
    original_fit = site_fit._huber_ridge
    monkeypatch.setattr(
        site_fit,
        "_huber_ridge",
        lambda design, y: design_matrices.append(design.tobytes())
        or original_fit(design, y),
    )
    rng = np.random.default_rng(0)
    day = np.arange(600)
    fit = site_fit.fit_site(
        day, rng.normal(size=(600, 2)), 5 + (day >= 300) + rng.normal(0, 0.05, 600)
    )
    assert fit.changes == [(300, False)] and len(design_matrices) == len(
        set(design_matrices)
    )


def test_rolling_traffic_rows_per_task_are_bounded(spark, daily_dir, task_rows):
    assert (
        peak_mean_rows_per_task(
            spark, lambda: rolling_traffic(spark, daily_dir).toArrow()
        )
        <= task_rows
    )


def test_stream_splits_large_months_by_max_rows_per_file(
    spark, daily_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyway.sources.live_tables._MAX_ROWS_PER_FILE", 500)
    assert stream_daily_counts(spark, daily_dir, str(tmp_path)).count() == len(
        SITE_DAYS
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path))
        == 500
    )


def test_site_reports_select_peaks_before_shuffle(sliced, daily_dir, tmp_path):
    assert count_shuffled_rows(
        sliced, lambda: publish_site_reports(sliced, daily_dir, str(tmp_path))
    ) < 2.2 * len(SITE_DAYS)


def test_quality_audit_shuffles_each_record_once(spark, daily_dir):
    assert count_shuffled_rows(
        spark, lambda: record_quality_audit(spark, daily_dir).collect()
    ) < 1.2 * len(SITE_DAYS)


def test_quality_audit_matches_sql_for_skewed_sites(spark, hostile_dir, crowded):
    assert_matches_sql(
        record_quality_audit(spark, hostile_dir),
        sql_definition("record_quality_audit"),
        hostile_dir,
    )
