"""Tests for Easter, holidays, day types and day counts against known dates."""

from datetime import date

import pytest
from dateutil.easter import easter

from tallyway import Settings
from tallyway.functions.dates import easter_sunday
from tallyway.operators import calendars
from tests.support import assert_same_rows, consecutive_dates


def test_easter_matches_dateutil_for_gregorian_years(spark):
    years_df = spark.range(1583, 4100).selectExpr("int(id) AS year")
    assert_same_rows(
        years_df.select("year", easter_sunday()),
        [(year, easter(year)) for year in range(1583, 4100)],
    )


def test_skips_holiday_rules_without_valid_date(table):
    rules = [
        (1, "leap", 2, 29, None),
        (2, "blank", None, None, None),
        (3, "offset wins", 2, 30, -2),
    ]
    assert_same_rows(
        calendars.holiday_table(table("holiday_rules", rules), [2011, 2012]),
        [
            (2012, 1, date(2012, 2, 29), "leap"),
            (2011, 3, date(2011, 4, 22), "offset wins"),
            (2012, 3, date(2012, 4, 6), "offset wins"),
        ],
    )


def test_austrian_calendar_day_types(austria):
    calendar_by_date = {row.date: row[1:] for row in austria.calendar.collect()}
    assert calendar_by_date[date(2012, 12, 8)] == (5, "sun_holiday")
    assert calendar_by_date[date(2012, 4, 6)] == (4, "mon_fri")
    assert calendar_by_date[date(2012, 12, 24)] == (0, "mon_fri")
    assert_same_rows(
        austria.calendar.groupBy("day_type").count(),
        [("mon_fri", 3510), ("sat", 712), ("sun_holiday", 891)],
    )


def test_listing_deduplicates_same_date_holidays_keeping_later_rule(austria):
    may_first_filter = "date = '2008-05-01'"
    assert austria.holidays.filter(may_first_filter).count() == 2
    listing_df = calendars.calendar_listing(austria.dates, austria.holidays)
    assert_same_rows(
        listing_df.filter(may_first_filter),
        [(date(2008, 5, 1), "Christi Himmelfahrt", 3)],
    )


def test_day_counts_sum_to_totals(austria):
    wide_rows = calendars.day_counts_wide(austria.calendar).collect()
    n_days = {row[:3]: row.n_days for row in austria.day_counts.collect()}
    assert (2008, 5, 19, 5, 7, 31) in wide_rows and (
        2012,
        12,
        19,
        4,
        8,
        31,
    ) in wide_rows
    for row in wide_rows:
        assert row.mon_fri + row.sat + row.sun_holiday == row.total_days
        assert n_days[row.year, row.month, "workday"] == row.mon_fri + row.sat


@pytest.mark.parametrize(
    "first_year, last_year", [(2012, 2011), (0, 5), (9000, 10_000)]
)
def test_rejects_invalid_year_range(spark, first_year, last_year):
    with pytest.raises(ValueError):
        calendars.date_spine(
            spark, Settings(first_year=first_year, last_year=last_year).years
        )


def test_calendar_can_be_limited_to_years_in_data(spark, austria):
    dates = [(date(year, 7, 1),) for year in (2017, 1012, 2014, 2017, 9999)]
    dates_df = spark.createDataFrame(dates, "date date")
    assert calendars.distinct_years(dates_df) == [1012, 2014, 2017, 9999]
    assert calendars.distinct_years(dates_df, bridge=2) == [
        1012,
        2014,
        2015,
        2016,
        2017,
        9999,
    ]
    assert calendars.date_spine(
        spark, calendars.distinct_years(dates_df.limit(0))
    ).isEmpty()

    calendar_df = austria.calendar_of([1012, 2017, 9999])
    expected_dates = (
        consecutive_dates("1012-01-01", 366)
        + consecutive_dates("2017-01-01", 365)
        + consecutive_dates("9999-01-01", 365)
    )
    assert_same_rows(
        calendar_df.drop("day_type"), [(day, day.weekday()) for day in expected_dates]
    )
    assert_same_rows(
        calendar_df.filter("date = '2017-04-17'"),
        [(date(2017, 4, 17), 0, "sun_holiday")],
    )
