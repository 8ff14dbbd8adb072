"""Tests for faulty-day screening and annual totals, using inputs small enough to verify by hand."""

from datetime import date

from tallyway.jobs.annual_totals import publish_annual_totals
from tallyway.operators.screening import screen_days
from tests.support import (
    DAILY_COUNTS_SCHEMA,
    assert_same_rows,
    daily_record,
    consecutive_dates,
    read_as_external_client,
    write_inputs,
)


def test_screening_rules_respect_thresholds_and_precedence(spark, austria):
    weekdays = [day for day in consecutive_dates("2012-03-01", 14) if day.weekday() < 5]
    totals_with_spike = [100, 101, 102, 103, 104, 105, 106, 310, 400]
    # site_id -> (dates, totals, directional counts, expected reasons)
    cases = {
        "over new year": (
            consecutive_dates("2011-12-30", 5),
            [20] * 4 + [21],
            (0, 20),
            ["stuck"] * 4 + ["one_sided"],
        ),
        "three days": (
            consecutive_dates("2012-01-01", 3),
            [50] * 3,
            (25, 25),
            [None] * 3,
        ),
        "with a gap": (
            consecutive_dates("2012-01-01", 2) + consecutive_dates("2012-01-04", 2),
            [50] * 4,
            (None, 50),
            [None] * 4,
        ),
        "quiet": (consecutive_dates("2012-01-01", 4), [19] * 4, (0, 19), [None] * 4),
        "negative": (
            consecutive_dates("2012-01-01", 4),
            [-1] * 4,
            (20, 0),
            ["negative"] * 4,
        ),
        "spike": (weekdays, totals_with_spike, (1, 1), [None] * 8 + ["spike"]),
        "beyond the calendar": (
            [day.replace(year=2040) for day in weekdays],
            totals_with_spike,
            (1, 1),
            [None] * 9,
        ),
    }
    expected = [
        (day, site, *directions, total, reason)
        for site, (days, totals, directions, reasons) in cases.items()
        for day, total, reason in zip(days, totals, reasons)
    ]
    daily_df = spark.createDataFrame(
        [row[:-1] for row in expected], DAILY_COUNTS_SCHEMA
    )
    assert_same_rows(screen_days(daily_df, austria.calendar), expected)


def test_imputes_faulty_and_missing_days_using_day_factors(spark, tmp_path):
    # The continuous site alternates between 5 and 15, so the first 300 dates have day factors of 0.5 and 1.5.
    days = consecutive_dates("2017-01-01", 365)
    records = [
        daily_record(0, "continuous", day, (5, 15)[i % 2])
        for i, day in enumerate(days[:300])
    ]
    records += [
        daily_record(0, "short", days[i], total)
        for i, total in ((0, 50), (1, -1), (3, 150))
    ]
    records += [
        daily_record(0, "late", day, 30) for day in (days[299], date(2018, 1, 2))
    ]
    totals_df = publish_annual_totals(
        spark, write_inputs(tmp_path / "in", daily_records=records), str(tmp_path)
    )
    assert_same_rows(
        totals_df,
        [
            ("continuous", 2017, 300, 0, 0, 3000, 3000.0),
            ("short", 2017, 2, 1, 1, 200, 200 + 100 * (1.5 + 0.5)),
            ("late", 2017, 1, 0, 65, 30, 30 + 20.0 * 65),
            ("late", 2018, 1, 0, 1, 30, None),
        ],
    )
    assert_same_rows(
        read_as_external_client(tmp_path / "faulty_days.parquet", "total", "reason"),
        [(-1, "negative")],
    )
    assert (
        len(read_as_external_client(tmp_path / "valid_days.parquet", "date"))
        == len(records) - 1
    )

    assert publish_annual_totals(
        spark, write_inputs(tmp_path / "none"), str(tmp_path)
    ).isEmpty()
    assert not read_as_external_client(tmp_path / "faulty_days.parquet", "reason")
