"""Tests that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyway import Settings
from tallyway.definitions import sql_definition
from tallyway.jobs.archive import add_pages_to_archive
from tallyway.plans import daily, quality
from tallyway.streaming import pages, reconciliation, records
from tallyway.streaming.runner import TriggerConfig
from tests.support import (
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    daily_record,
    deliver,
    monthly_record,
    read_as_external_client,
    expect_crash_before_state,
    write_inputs,
)

BUCKET_KWARGS = {"settings": Settings(site_buckets=2)}
STREAM_CASES = [
    (pages.stream_ingest_daily_pages, "daily_page_records", {}),
    (pages.stream_ingest_monthly_pages, "monthly_page_records", {}),
    (pages.stream_fetch_health, "fetch_health", {}),
    (records.stream_silent_sites, "silent_sites", {}),
    (records.stream_daily_counts, "daily_counts", BUCKET_KWARGS),
    (records.stream_monthly_adt, "monthly_adt", BUCKET_KWARGS),
    (records.stream_daily_wide, "daily_wide", BUCKET_KWARGS),
    (records.stream_monthly_trend, "monthly_trend", BUCKET_KWARGS),
]


def test_deleted_day_is_removed_from_monthly_adt_and_not_restored_by_stale_record(
    spark, tmp_path
):
    input_dir = write_inputs(tmp_path / "in")
    day = date(2012, 1, 2)

    def deliver_and_run(record):
        deliver(tmp_path / "in", "daily_records", [record])
        return records.stream_monthly_adt(
            spark, input_dir, str(tmp_path / "out")
        ).select("n_days", "adt")

    assert_same_rows(deliver_and_run(daily_record(1, "a", day, 5)), [(1, 5)])
    with expect_crash_before_state("monthly_adt", "changing"):
        deliver_and_run(daily_record(2, "a", day, None, hours=2))
    assert deliver_and_run(daily_record(3, "a", day, 7, hours=1)).isEmpty()


def test_new_holiday_rule_updates_months_outside_next_batch(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")

    def deliver_and_run(record):
        deliver(tmp_path / "in", "daily_records", [record])
        return records.stream_monthly_adt(
            spark, input_dir, str(tmp_path / "out")
        ).select("month", "day_type")

    assert_same_rows(
        deliver_and_run(daily_record(1, "a", date(2012, 1, 6), 5)), [(1, "mon_fri")]
    )
    deliver(tmp_path / "in", "holiday_rules", [(1, "Epiphany", 1, 6, None)])
    assert_same_rows(
        deliver_and_run(daily_record(2, "b", date(2012, 3, 1), 5)),
        [(1, "sun_holiday"), (3, "mon_fri")],
    )


def test_late_and_revised_weather_propagates_to_all_sites(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    day = date(2012, 1, 2)

    def deliver_and_get_rain(*new_records):
        deliver(tmp_path / "in", "daily_records", new_records)
        wide_df = records.stream_daily_wide(
            spark, input_dir, str(tmp_path / "out"), Settings(site_buckets=4)
        )
        return [float(row.rain) for row in wide_df.collect()]

    assert (
        deliver_and_get_rain(*(daily_record(n, f"site {n}", day, 5) for n in range(10)))
        == []
    )
    assert (
        deliver_and_get_rain(daily_record(10, "zirbelkai", day, 0, weather=[1.0] * 6))
        == [1.0] * 10
    )
    assert (
        deliver_and_get_rain(
            daily_record(11, "zirbelkai", day, None, weather=[2.0] * 6, hours=1)
        )
        == [2.0] * 10
    )


def test_removing_last_year_over_year_pair_deletes_only_its_trend_row(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")

    def deliver_and_run(*new_records):
        deliver(tmp_path / "in", "monthly_records", new_records)
        trend_df = records.stream_monthly_trend(spark, input_dir, str(tmp_path / "out"))
        return trend_df.select("month", "change_pct")

    pairs = [
        monthly_record(0, "a", year, month, 2, adt)
        for month in (4, 5)
        for year, adt in ((2004, 10), (2005, 15))
    ]
    assert_same_rows(deliver_and_run(*pairs), [(4, 50.0), (5, 50.0)])
    assert_same_rows(
        deliver_and_run(monthly_record(1, "a", 2004, 4, 2, 0, hours=1)), [(5, 50.0)]
    )


def test_site_is_removed_from_silent_sites_after_catching_up(spark, tmp_path):
    def deliver_and_run(*new_records):
        deliver(tmp_path / "in", "daily_records", new_records)
        return records.stream_silent_sites(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    first, last = date(2012, 1, 1), date(2012, 1, 15)
    assert_same_rows(
        deliver_and_run(daily_record(1, "a", first, 5), daily_record(2, "b", last, 5)),
        [("a", first, last, 14)],
    )
    assert deliver_and_run(daily_record(3, "a", date(2012, 1, 2), 1)).isEmpty()


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            records.stream_daily_counts,
            spark,
            input_dir,
            output_dir,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for total in (5, 6):
                deliver(
                    tmp_path / "in",
                    "daily_records",
                    [daily_record(total, "a", date(2012, 1, 1), total)],
                )
                query.processAllAvailable()
                assert_same_rows(
                    read_as_external_client(
                        tmp_path / "out/daily_counts.parquet", "total"
                    ),
                    [(total,)],
                )
        finally:
            query.stop()
        assert future.result().count() == 1


def make_daily_response(response_id: int, *totals: int | None) -> tuple:
    """Build a raw response with the given daily totals, starting on Wednesday, 1 February 2012."""
    return (
        response_id,
        "a",
        2012,
        2,
        chart_body([[], *(["", 1, 1, total, 0, 0, 0, 0, 0] for total in totals)]),
        BASE_FETCH_TIME,
    )


def test_duplicate_responses_are_parsed_once_per_file_and_stored_once(
    spark, tmp_path, monkeypatch
):
    n_parsed = spark.sparkContext.accumulator(0)
    original_parse = pages.parse_pages
    counting_udf = F.udf(lambda body: n_parsed.add(1) or body).asNondeterministic()
    monkeypatch.setattr(
        pages,
        "parse_pages",
        lambda df, page_type: original_parse(
            df.withColumn("body", counting_udf("body")), page_type
        ),
    )
    for other_id in (2, 3):
        deliver(
            tmp_path / "in",
            "raw_daily",
            [make_daily_response(1, 5, 6)] * 25_000
            + [make_daily_response(other_id, 7)],
        )
    stored_df = pages.stream_ingest_daily_pages(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert_same_rows(
        stored_df.select("response_id", "total"), [(1, 5), (1, 6), (2, 7), (3, 7)]
    )
    assert n_parsed.value <= 4


def test_stream_over_growing_archive_matches_batch_queries(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    output_dir = tmp_path / "out"

    def append_to_archive(name: str, **tables) -> None:
        add_pages_to_archive(
            spark, write_inputs(tmp_path / name, **tables), archive_dir
        )

    def reconcile_and_verify():
        result_df = reconciliation.reconcile_archive(
            spark, archive_dir, str(output_dir), f"{tmp_path}/progress"
        )
        assert_same_rows(
            result_df.select(result_df.columns[:6]),
            quality.reconcile_monthly(spark, archive_dir),
        )
        return read_as_external_client(
            output_dir / "reconciliation.parquet", *result_df.columns[3:]
        )

    # The pages have the same fetch time. The later response is archived first, so it gets the smaller record ids.
    append_to_archive(
        "days",
        daily_records=[daily_record(100, "a", (2012, 2, 2), 30)],
        raw_daily=[make_daily_response(9, 10)],
    )
    assert_same_rows(reconcile_and_verify(), [])
    monthly_response = (
        4,
        "a",
        "wt",
        chart_body([["Monat", 2012], ["Februar", 25]]),
        BASE_FETCH_TIME,
    )
    append_to_archive(
        "value", raw_daily=[make_daily_response(7, 70)], raw_monthly=[monthly_response]
    )
    with expect_crash_before_state("reconciliation", "complete"):
        reconcile_and_verify()
    assert_same_rows(reconcile_and_verify(), [(20, 25, -5, 2, 1, 4)])
    assert_same_rows(
        records.stream_daily_counts(spark, archive_dir),
        daily.daily_counts(spark, archive_dir),
    )

    append_to_archive(
        "withdrawal",
        raw_daily=[make_daily_response(11, None, None), make_daily_response(10, 1, 1)],
    )
    assert_same_rows(reconcile_and_verify(), [])
