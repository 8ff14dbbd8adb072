"""Tests for cleaning, repairs, comparisons and trends using small, hand-computed cases."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyway.functions.dates import QuarterScheme
from tallyway.functions.stats import rounded_quotient
from tallyway.operators import cleaning, indices, repairs, reports, trends
from tallyway.operators.comparison import monthly_comparison
from tallyway.plans import monthly
from tests.support import (
    DAILY_COUNTS_SCHEMA,
    MONTHLY_COUNTS_SCHEMA,
    assert_same_rows,
    daily_record,
    monthly_record,
    write_inputs,
)


def test_quotients_are_rounded_half_away_from_zero(spark):
    cases = [
        (1801, 2, 901),
        (-1801, 2, -901),
        (1801, -2, -901),
        (5, 4, 1),
        (7, 4, 2),
        (-1, 3, 0),
        (1, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a bigint, b bigint")
    assert_same_rows(
        df.select("a", "b", rounded_quotient(F.col("a"), F.col("b"))), cases
    )


def test_deduplication_uses_latest_version_even_if_it_is_a_deletion(table):
    day = date(2012, 1, 1)
    records = [
        *(
            daily_record(2, "late arrival", day, 5),
            daily_record(1, "late arrival", day, 6, hours=1),
        ),
        *(
            daily_record(3, "same instant", day, 5),
            daily_record(4, "same instant", day, -1, (0, None)),
        ),
        *(
            daily_record(5, "withdrawn", day, 5),
            daily_record(6, "withdrawn", day, 0, (3, 4), hours=1),
        ),
        daily_record(7, "no such day", (2012, 2, 30), 5),
    ]
    assert_same_rows(
        cleaning.daily_counts(table("daily_records", records * 2)),
        [(day, "late arrival", None, None, 6), (day, "same instant", 0, None, -1)],
    )


def test_weather_is_rounded_and_sentinel_values_become_null(table):
    record = daily_record(
        1,
        "w",
        date(2012, 1, 1),
        0,
        weather=(0.125, -0.125, 999.994, 999.995, math.nan, None),
    )
    assert_same_rows(
        cleaning.weather_table(
            cleaning.newest_days(table("daily_records", [record])), "w"
        ),
        [
            (
                date(2012, 1, 1),
                Decimal("0.13"),
                Decimal("-0.13"),
                Decimal("999.99"),
                None,
                None,
                None,
            )
        ],
    )


def test_workday_series_is_continuous_across_definition_change(table, austria):
    adts_by_month = {
        (2010, 1): (800, 300),
        (2011, 1): (1000, 403.9),
        (2012, 2): (0.6, 300),
        (2016, 1): (7, 0),
    }
    records = [
        monthly_record(0, "a", *month, code, adt)
        for month, values in adts_by_month.items()
        for code, adt in enumerate(values)
    ]
    assert_same_rows(
        austria.counts_from(
            cleaning.monthly_values(table("monthly_records", records))
        ).drop("site_id"),
        [
            (2010, 1, "workday", 800),
            *(
                (2011, 1, "mon_fri", 1000),
                (2011, 1, "sat", 403),
                (2011, 1, "workday", 901),
            ),
            *((2012, 2, "sat", 300), (2012, 2, "workday", 300)),
            (2016, 1, "mon_fri", 7),
        ],
    )


def test_shifts_cross_year_boundaries_and_flag_key_collisions(spark, table):
    rows = [
        (2012, 1, "a", "sat", 1),
        (2012, 8, "a", "sat", 2),
        (2013, 2, "a", "sat", 3),
        (2013, 1, "b", "sat", 4),
    ]
    counts_df = spark.createDataFrame(rows, MONTHLY_COUNTS_SCHEMA)
    shifts_df = table(
        "site_shifts",
        [("a", 2012, 2012, 5), ("a", 2012, 2012, 1), ("a", 2000, None, -1)],
    )
    assert_same_rows(
        repairs.shift_site_months(counts_df, shifts_df).select(
            "adt", "year", "month", "collides"
        ),
        [
            (1, 2012, 6, False),
            (2, 2013, 1, True),
            (3, 2013, 1, True),
            (4, 2013, 1, False),
        ],
    )
    assert_same_rows(
        repairs.apply_shifts(counts_df, shifts_df).select("adt"), [(1,), (3,), (4,)]
    )


@pytest.fixture(scope="module")
def aprils(spark, table):
    """Return the April comparison for five sites from 2011 to 2013; `outer` split from `inner` in 2012."""
    adts_by_site = {
        "a": (100, 110, 121),
        "b": (200, 260, None),
        "gap": (50, None, 75),
        "inner": (400, 300, 330),
        "outer": (None, 180, 198),
    }
    rows = [
        (year, 4, site, "sat", adt)
        for site in adts_by_site
        for year, adt in enumerate(adts_by_site[site], 2011)
        if adt
    ]
    splits_df = table(
        "site_splits",
        [("inner", "outer", 2012), ("inner", "outer", 2013), ("a", "a", 2012)],
    )
    return monthly_comparison(
        spark.createDataFrame(rows, MONTHLY_COUNTS_SCHEMA), splits_df, 2011
    )


def test_split_site_counts_are_added_only_when_base_year_predates_split(aprils):
    assert_same_rows(
        aprils.filter("site_id IN ('inner', 'gap') AND year > 2011").select(
            "basis", "year", "site_id", "adt", "change"
        ),
        [
            ("prev_year", 2012, "inner", 480, 0.2),
            ("prev_year", 2013, "inner", 330, 0.1),
            ("2011", 2012, "inner", 480, 0.2),
            ("2011", 2013, "inner", 528, 0.32),
            ("2011", 2013, "gap", 75, 0.5),
        ],
    )


def test_monthly_trends_report_two_standard_errors_and_annual_trends_one(aprils):
    expected_annual = [
        ("prev_year", 2012, 20.0, 4.714045),
        ("prev_year", 2013, 10.0, 0.0),
        ("2011", 2011, 0.0, 0.0),
        ("2011", 2012, 20.0, 4.714045),
        ("2011", 2013, 34.333333, 6.901422),
    ]
    assert_same_rows(
        trends.annual_trend(aprils).drop("day_type"), expected_annual, 1e-6
    )
    expected_monthly = [(*row[:3], 2 * row[3]) for row in expected_annual]
    assert_same_rows(
        trends.monthly_trend(aprils).drop("month", "day_type"), expected_monthly, 2e-6
    )


@pytest.fixture(scope="module")
def sundays(spark):
    """Return one site's Sunday/holiday counts for April, June and July of 2011 and 2012."""
    adts_by_year = {2011: (100, 300, 200), 2012: (110, 360, 260)}
    rows = [
        (year, month, "a", "sun_holiday", adt)
        for year in adts_by_year
        for month, adt in zip((4, 6, 7), adts_by_year[year])
    ]
    return spark.createDataFrame(rows, MONTHLY_COUNTS_SCHEMA)


def select_2012_rows(df, *columns):
    condition = (
        "year = 2012 AND basis = 'prev_year'"
        if "basis" in df.columns
        else "year = 2012"
    )
    return df.filter(condition).select(*columns)


def test_uneven_quarter_scheme_assigns_july_to_q2(sundays, austria):
    uneven_quarters_df = trends.quarterly_level(sundays, austria.day_counts)
    assert_same_rows(
        select_2012_rows(
            uneven_quarters_df, "quarter", "adt_mean", "adt_2se", "adt_weighted"
        ),
        [(2, 243.333333, 118.634203, 235.0)],
        1e-6,
    )
    calendar_quarters_df = trends.quarterly_level(
        sundays, austria.day_counts, QuarterScheme.CALENDAR
    )
    assert_same_rows(
        select_2012_rows(calendar_quarters_df, "quarter", "adt_mean"),
        [(2, 235.0), (3, 260.0)],
    )


def test_base_adt_is_weighted_by_base_year_day_counts(sundays, austria, table):
    comparison_df = monthly_comparison(sundays, table("site_splits"), 2011)
    quarterly_df = trends.quarterly_comparison(comparison_df, austria.day_counts)
    assert_same_rows(
        select_2012_rows(
            quarterly_df, "base_mean", "ratio_mean", "ratio_2se", "base_weighted"
        ),
        [(200.0, 1.2, 0.094281, 211.764706)],
        1e-6,
    )
    growth_df = reports.annual_growth(
        trends.annual_comparison(comparison_df, austria.day_counts)
    )
    assert_same_rows(
        select_2012_rows(growth_df, "rel_month", "rel_day"),
        [(21.666667, 10.972222)],
        1e-6,
    )


def test_april_belongs_to_both_seasons(sundays, table):
    comparison_df = monthly_comparison(sundays, table("site_splits"), 2011)
    assert_same_rows(
        select_2012_rows(
            trends.season_trend(comparison_df, trends.SUMMER_MONTHS), "change_pct"
        ),
        [(20.0,)],
    )
    assert_same_rows(
        select_2012_rows(
            trends.season_trend(comparison_df, trends.WINTER_MONTHS), "change_pct"
        ),
        [(10.0,)],
    )


def test_seasonal_index_is_rounded_to_five_decimals(sundays, austria):
    index_df = indices.seasonal_index(sundays, austria.day_counts)
    assert_same_rows(
        select_2012_rows(index_df, "month", "seasonal_index"),
        [(4, 0.46809), (6, 1.53191), (7, 1.10638)],
        0,
    )


def test_chained_index_stops_at_missing_or_non_positive_growth_factor(spark):
    change_pct_by_year = {
        2008: 5.0,
        2010: 100.0,
        2011: 25.0,
        2012: 10.0,
        2013: -100.0,
        2014: 10.0,
    }
    rows = [
        ("prev_year", year, "sat", change)
        for year, change in change_pct_by_year.items()
    ]
    rows += [("prev_year", 2014, "workday", 1.0), ("2011", 2012, "mon_fri", 1.0)]
    trend_df = spark.createDataFrame(
        rows, "basis string, year int, day_type string, change_pct double"
    )
    assert_same_rows(
        indices.chained_traffic_index(trend_df, 2011),
        [
            ("sat", 2009, None, 40.0),
            ("sat", 2010, 2.0, 80.0),
            ("sat", 2011, 1.25, 100.0),
            ("sat", 2012, 1.1, 110.0),
            ("workday", 2011, None, 100.0),
        ],
    )


def test_reconciliation_treats_weekday_holiday_as_sunday(spark, austria):
    totals = {2: 100, 3: 101, 6: 40}
    daily_df = spark.createDataFrame(
        [(date(2012, 1, day), "a", 0, 0, totals[day]) for day in totals],
        DAILY_COUNTS_SCHEMA,
    )
    published_rows = [
        (2012, 1, "a", "mon_fri", 100),
        (2012, 1, "a", "sun_holiday", 40),
        (2012, 1, "a", "sat", 7),
    ]
    assert_same_rows(
        reports.reconcile_monthly(
            daily_df,
            austria.calendar,
            spark.createDataFrame(published_rows, MONTHLY_COUNTS_SCHEMA),
        ),
        [
            ("a", "2012-01", "mon_fri", 101, 100, 1),
            ("a", "2012-01", "sun_holiday", 40, 40, 0),
        ],
    )


@pytest.fixture(scope="module")
def sundays_with_a_missing_year(tmp_path_factory) -> str:
    """Write inputs where site 'a' is missing May 2012 and site 'b' is missing the base year."""
    values = [
        ("a", 2010, 5, 80),
        ("a", 2011, 5, 100),
        ("a", 2012, 5, 0),
        ("a", 2013, 5, 150),
        ("a", 2014, 5, 120),
    ]
    values += [("a", 2012, 6, 70), ("b", 2012, 5, 40), ("b", 2013, 5, 50)]
    records = [
        monthly_record(i, site, year, month, 2, adt)
        for i, (site, year, month, adt) in enumerate(values)
    ]
    return write_inputs(tmp_path_factory.mktemp("sundays"), monthly_records=records)


def test_compare_previous_year_matches_only_consecutive_years(
    spark, sundays_with_a_missing_year
):
    assert_same_rows(
        monthly.compare_previous_year(spark, sundays_with_a_missing_year),
        [
            ("prev_year", 2011, 5, "a", "sun_holiday", 100, 80, 0.25),
            ("prev_year", 2014, 5, "a", "sun_holiday", 120, 150, -0.2),
            ("prev_year", 2013, 5, "b", "sun_holiday", 50, 40, 0.25),
        ],
    )


def test_compare_base_year_matches_earlier_and_later_years_across_gaps(
    spark, sundays_with_a_missing_year
):
    assert_same_rows(
        monthly.compare_base_year(spark, sundays_with_a_missing_year),
        [
            ("2011", 2010, 5, "a", "sun_holiday", 80, 100, -0.2),
            ("2011", 2011, 5, "a", "sun_holiday", 100, 100, 0.0),
            ("2011", 2013, 5, "a", "sun_holiday", 150, 100, 0.5),
            ("2011", 2014, 5, "a", "sun_holiday", 120, 100, 0.2),
        ],
    )
