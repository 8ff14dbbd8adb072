"""Query tests against hand-computed results on small site networks, including tie-breaking and threshold cases."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tallyway.jobs import refiling, site_reports, summaries
from tallyway.operators.series import backtest_short_counts
from tallyway.plans import crawl, daily, estimates, growth, monthly, quality
from tests.support import (
    DAILY_COUNTS_SCHEMA,
    BASE_FETCH_TIME,
    assert_same_rows,
    chart_body,
    daily_record,
    consecutive_dates,
    monthly_record,
    write_inputs,
)

MONDAY = date(2012, 1, 2)
SITE_ROWS = [("a", "Quay", "in", "out")]


def make_sunday_records(*values):
    """Build monthly records of Sunday traffic from (site, year, month, adt) tuples."""
    return [
        monthly_record(n, site, year, month, 2, adt)
        for n, (site, year, month, adt) in enumerate(values)
    ]


@pytest.fixture(scope="module")
def two_years(tmp_path_factory) -> str:
    """Write monthly Sunday records for 2004 and 2005 and return the input directory.

    January and February have 4 and 5 Sundays in 2004, and 5 and 4 in 2005.
    """
    values = [
        ("a", 2004, 1, 100),
        ("a", 2004, 2, 100),
        ("a", 2005, 1, 110),
        ("a", 2005, 2, 200),
    ]
    values += [
        ("b", 2004, 1, 10),
        ("b", 2005, 1, 14),
        ("closed", 2004, 1, 7),
        ("new", 2005, 1, 3),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("two-years"),
        monthly_records=make_sunday_records(*values),
    )


def test_annual_level_weights_months_by_day_count(spark, two_years):
    level_df = monthly.annual_level(spark, two_years).filter(
        "site_id = 'a' AND year = 2005"
    )
    assert_same_rows(
        level_df, [(2005, "sun_holiday", "a", 155.0, 45 / math.sqrt(2), 150.0)]
    )


def test_quarterly_trend_pools_site_months(spark, two_years):
    metrics = (108.0, 70.0, 1.5, 2 * math.sqrt(0.14 / 3), 1420 / 14, 940 / 13)
    assert_same_rows(
        growth.quarterly_trend(spark, two_years),
        [("prev_year", 2005, 1, "sun_holiday", *metrics)],
    )


def test_calendar_quarter_growth_weights_sites_equally(spark, two_years):
    expected = [("prev_year", 2005, 1, "sun_holiday", 2, (55 + 40) / 2, (50 + 40) / 2)]
    assert_same_rows(growth.calendar_quarter_growth(spark, two_years), expected)


def test_volume_change_is_decomposed_into_components(spark, tmp_path):
    values = [
        ("a", 2004, 1, 100),
        ("a", 2005, 1, 90),
        ("donor", 2005, 1, 30),
        ("closed", 2004, 1, 7),
    ]
    values += [("paused", 2004, 1, 2), ("paused", 2005, 2, 2)]
    input_dir = write_inputs(
        tmp_path,
        monthly_records=make_sunday_records(*values),
        site_splits=[("a", "donor", 2005)],
    )
    components = (100, -150, 100, 150, -28, -8)
    assert_same_rows(
        growth.explain_volume_change(spark, input_dir),
        [(2005, 1, 436, *components, 600)],
    )


def test_trend_as_of_uses_point_in_time_values(spark, tmp_path):
    records = [
        *make_sunday_records(("a", 2004, 1, 100), ("a", 2005, 1, 110)),
        monthly_record(9, "a", 2005, 1, 2, 150, hours=12),
    ]
    cutoffs = (date(2014, 1, 1), date(2014, 1, 2), date(2014, 1, 3))
    trend_df = growth.trend_as_of(
        spark, write_inputs(tmp_path, monthly_records=records), cutoffs=cutoffs
    )
    assert_same_rows(
        trend_df.select("as_of", "change_pct"), [(cutoffs[1], 10.0), (cutoffs[2], 50.0)]
    )


def test_coverage_uses_first_matching_status_and_key_violations_distinguish_duplicates_from_versions(
    spark, tmp_path
):
    pages = [(1, "a", 2012, 1, chart_body([[]]), BASE_FETCH_TIME)] * 2 + [
        (n, "a", 2012, n - 1, "", BASE_FETCH_TIME) for n in (2, 3, 4)
    ]
    input_dir = write_inputs(
        tmp_path,
        sites=SITE_ROWS,
        raw_daily=[*pages, (5, "A", 2012, 4, "", BASE_FETCH_TIME)],
        raw_monthly=[
            (1, "a", "wt", chart_body([["Monat", 2012]]), BASE_FETCH_TIME),
            (2, "a", "sa", "", BASE_FETCH_TIME),
        ],
        daily_records=[daily_record(1, "a", (2012, 2, 30), 0)],
        monthly_records=make_sunday_records(("a", 2012, 1, 0)) * 2,
    )
    daily_coverage_df = (
        crawl.daily_page_coverage(spark, input_dir)
        .filter("year = 2012 AND month <= 4")
        .drop("site_id", "year")
    )
    assert_same_rows(
        daily_coverage_df,
        [(1, 2, "fetched"), (2, 1, "archived"), (3, 1, "rejected"), (4, 0, "missing")],
    )
    monthly_coverage_df = crawl.monthly_page_coverage(spark, input_dir).drop("site_id")
    assert_same_rows(
        monthly_coverage_df,
        [("wt", 1, "fetched"), ("sa", 1, "rejected"), ("sof", 0, "archived")],
    )
    expected_violations = [
        ("raw_daily", "a", "2012|1", 3, 2),
        ("monthly_records", "a", "2012|1|2", 2, 1),
    ]
    assert_same_rows(quality.key_violations(spark, input_dir), expected_violations)


@pytest.fixture(scope="module")
def one_site(tmp_path_factory) -> str:
    """Write daily records for a single active site and return the input directory.

    The records cover six weekdays in January 2012, with a median of 100 and a median absolute deviation (MAD)
    of 1, plus one day 52 weeks after the first.
    """
    days = [*consecutive_dates("2012-01-02", 5), date(2012, 1, 9), date(2012, 12, 31)]
    counts = zip(
        days,
        [100, 100, 99, 101, 94, 107, 50],
        [(3, 0), (1, 4), (0, 0), (-1, 9), *[(None, 1)] * 3],
    )
    records = [daily_record(n, "a", *count) for n, count in enumerate(counts)]
    sites = [*SITE_ROWS, ("idle", None, "", "")]
    return write_inputs(
        tmp_path_factory.mktemp("one-site"), daily_records=records, sites=sites
    )


def test_day_is_flagged_abnormal_only_beyond_six_mads(spark, one_site):
    expected = [("a", date(2012, 1, 9), "mon_fri", 107, 100.0, 1.0, 7.0)]
    assert_same_rows(quality.flag_abnormal_days(spark, one_site), expected)


def test_direction_balance_breaks_ties_by_first_label(spark, one_site):
    assert_same_rows(
        daily.direction_balance(spark, one_site), [("a", 2012, 2, 4, 4, 0.5, 1, "in")]
    )


def test_rolling_windows_use_calendar_days(spark, one_site):
    rolling_df = (
        daily.rolling_traffic(spark, one_site)
        .filter("date >= '2012-01-09'")
        .drop("site_id", "date")
    )
    assert_same_rows(
        rolling_df,
        [(107, 5, 100.2, 6, 601 / 6, 601, None), (50, 1, 50.0, 7, 93.0, 651, 100)],
    )


def test_peak_days_break_ties_by_earliest_date(spark, one_site):
    peaks_df = (
        daily.peak_days(spark, one_site)
        .filter("rank <= 4")
        .selectExpr("rank", "day(date)")
    )
    assert_same_rows(peaks_df, [(1, 9), (2, 5), (3, 2), (4, 3)])


def test_site_register_and_traffic_rollup_aggregate_daily_counts(spark, one_site):
    expected_register = [
        ("a", True, "Quay", "in", "out", 7, MONDAY, date(2012, 12, 31), 0)
    ]
    expected_register += [("idle", True, None, "", "", 0, None, None, 0)]
    assert_same_rows(quality.site_register(spark, one_site), expected_register)
    rollup_df = summaries.traffic_rollup(spark, one_site).filter(
        "period = '2012' AND day_type = 'all'"
    )
    expected_values = ("2012", "all", 1, 7, 651, 107, 93.0)
    assert_same_rows(
        rollup_df, [("site", "a", *expected_values), ("network", "", *expected_values)]
    )


def test_site_reports_overwrite_previous_output_and_support_lookup(
    spark, one_site, hostile_dir, tmp_path
):
    published_df = site_reports.publish_site_reports(spark, hostile_dir, str(tmp_path))
    columns = ("site_id", "registered", "name")
    assert_same_rows(
        published_df.select(*columns),
        quality.site_register(spark, hostile_dir).select(*columns),
    )
    published_df = site_reports.publish_site_reports(spark, one_site, str(tmp_path))
    assert_same_rows(
        published_df.select("site_id", "n_levels", "peak_total"),
        [("a", 0, 107), ("idle", 0, None)],
    )
    (report,) = site_reports.site_report(spark, str(tmp_path), "a").collect()
    assert [peak.total for peak in report.peaks] == [107, 101, 100, 100, 99, 94, 50]
    assert (
        report.outages
        == quality.counter_outages(spark, one_site).orderBy("first_date").collect()
    )


def test_consensus_breaks_ties_by_smaller_reading_and_reverted_count_creates_new_version(
    spark, tmp_path
):
    fetches = [
        ("a", 5, 9.0),
        ("a", 5, 9.0),
        ("a", 6, 9.0),
        ("a", 5, 2.0),
        ("b", 0, 1.0),
    ]
    records = [
        daily_record(n, site, MONDAY, total, weather=[reading] * 6)
        for n, (site, total, reading) in enumerate(fetches)
    ]
    input_dir = write_inputs(tmp_path, daily_records=records)
    assert_same_rows(
        daily.consensus_weather(spark, input_dir),
        [(MONDAY, 2, *[Decimal("1.00")] * 6, 1, False)],
    )
    history_df = summaries.count_revision_history(spark, input_dir).select(
        "site_id", "version", "total", "valid_to"
    )
    assert_same_rows(
        history_df,
        [
            ("a", 1, 5, BASE_FETCH_TIME),
            ("a", 2, 6, BASE_FETCH_TIME),
            ("a", 3, 5, None),
            ("b", 1, 0, None),
        ],
    )


def test_records_with_mistyped_site_ids_are_reassigned_once(spark, tmp_path):
    site_days = [
        ("kai", 1),
        ("KAI ", 1),
        ('x "Kai" y', 2),
        ("KAI ", 30),
        ("a-b", 1),
        ("?", 1),
    ]
    records = [
        daily_record(n, site, (2012, 2, day), 5)
        for n, (site, day) in enumerate(site_days)
    ] * 2
    sites = [(site, None, None, None) for site in ("kai", "ab", "AB", "!")]
    report_df = refiling.refile_mistyped_records(
        spark,
        write_inputs(tmp_path / "in", daily_records=records, sites=sites),
        str(tmp_path),
    )
    expected = [
        ("KAI ", "refiled", "kai", 2, 1, 0),
        ('x "Kai" y', "refiled", "kai", 1, 1, 1),
    ]
    expected += [("a-b", "ambiguous", None, 1, 1, 0), ("?", "unknown", None, 1, 1, 0)]
    assert_same_rows(report_df, [("daily", *row) for row in expected])
    repaired_df = spark.read.parquet(f"{tmp_path}/daily_records.parquet")
    assert_same_rows(
        repaired_df.groupBy("site_id").count(), [("kai", 8), ("a-b", 2), ("?", 2)]
    )


def test_trend_significance_handles_ties_and_multiple_sites(spark, tmp_path):
    series = {
        "doubling": [1, 2, 4, 8],
        "tied": [5, 5, 10],
        "flat": [3, 3],
        "single": [3],
    }
    values = [
        (site, 2004 + n, 1, adt)
        for site, adts in series.items()
        for n, adt in enumerate(adts)
    ]
    result_df = estimates.site_trend_significance(
        spark, write_inputs(tmp_path, monthly_records=make_sunday_records(*values))
    )
    p_doubling = math.erfc(5 / math.sqrt(2 * 156 / 18))
    p_tied = math.erfc(1 / math.sqrt(2 * 48 / 18))
    expected = [
        ("doubling", 6, 100.0, 6, p_doubling, 3 * p_doubling),
        ("tied", 3, 100 * (2**0.5 - 1), 2, p_tied, 1.5 * p_tied),
    ]
    assert_same_rows(
        result_df.drop("day_type"), [*expected, ("flat", 1, 0.0, 0, 1.0, 1.0)]
    )


def test_decomposition_matches_least_squares_solution_with_missing_months(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    months = np.r_[0:20, 45:80]
    adts = rng.integers(50, 500, len(months))
    values = [
        ("a", 2003 + n // 12, n % 12 + 1, adt)
        for n, adt in zip(months.tolist(), adts.tolist())
    ]
    input_dir = write_inputs(
        tmp_path,
        monthly_records=make_sunday_records(
            *values, *(("short", *row[1:]) for row in values[:23])
        ),
    )
    result_rows = (
        estimates.decompose_monthly_traffic(spark, input_dir)
        .orderBy("year", "month")
        .collect()
    )

    seasonal_contrasts = np.vstack([np.eye(11), -np.ones(11)])
    smoothness_penalty = 120 * np.diff(np.eye(80), 2, axis=0)
    design_matrix = np.block(
        [
            [np.eye(80)[months], seasonal_contrasts[months % 12]],
            [smoothness_penalty, np.zeros((78, 11))],
        ]
    )
    solution = np.linalg.lstsq(design_matrix, np.append(np.log(adts), np.zeros(78)))[0]
    assert [row.trend for row in result_rows] == pytest.approx(
        np.exp(solution[months]), rel=1e-9
    )
    assert [row.adjusted_adt for row in result_rows] == pytest.approx(
        adts / np.exp(seasonal_contrasts @ solution[80:])[months % 12]
    )


def make_daily_records(*counts):
    """Build daily records from (site, day, total) tuples."""
    return [daily_record(n, *count) for n, count in enumerate(counts)]


def test_correction_impact_reports_one_variant_per_correction(spark, tmp_path):
    values = [
        ("a", 2004, 1, 100),
        ("a", 2005, 1, 60),
        ("donor", 2005, 1, 50),
        ("b", 2004, 1, 10),
        ("b", 2005, 2, 20),
    ]
    rules = {
        "site_splits": [("a", "donor", 2005)],
        "site_shifts": [("b", 2005, None, -1)],
    }
    impact_df = growth.correction_impact(
        spark,
        write_inputs(tmp_path, monthly_records=make_sunday_records(*values), **rules),
    )
    expected = [("none", 1, -40.0), ("splits", 1, 10.0), ("splits_and_shifts", 2, 55.0)]
    assert_same_rows(impact_df.select("variant", "n_pairs", "change_pct"), expected)


def test_quality_audit_assigns_each_record_to_first_matching_category(spark, tmp_path):
    fetches = [
        ((2012, 1, 1), 5),
        ((2012, 2, 30), 0),
        ((2012, 1, 1), 0),
        ((2012, 1, 2), -1, (1, 1)),
    ]
    fetches += [((2012, 1, 3), 4, (None, 1)), ((2012, 1, 4), 4, (3, 1))]
    records = make_daily_records(*(("a", *fetch) for fetch in fetches))
    audit_df = quality.record_quality_audit(
        spark, write_inputs(tmp_path, daily_records=records + records[:2])
    )
    assert_same_rows(audit_df, [("a", 8, 2, 1, 1, 1, 3, 1, 1, 1)])


def test_shift_detection_breaks_ties_by_small_negative_shift_and_requires_nine_pairs(
    spark, tmp_path
):
    first_sundays = [
        day
        for day in consecutive_dates("2012-01-01", 366)
        if day.weekday() == 6 and day.day <= 7
    ]
    counts = [
        (site, day, 2**day.month) for site in ("nine", "eight") for day in first_sundays
    ]
    counts += [("tied", day, 10 if day.month % 2 else 20) for day in first_sundays]
    values = [
        (site, 2012, n + 1, 4 * 2**n)
        for site, n_months in (("nine", 9), ("eight", 8))
        for n in range(n_months)
    ]
    values += [("tied", 2012, month, 20 if month % 2 else 10) for month in range(1, 13)]
    input_dir = write_inputs(
        tmp_path,
        daily_records=make_daily_records(*counts),
        monthly_records=make_sunday_records(*values),
    )
    expected = [
        ("nine", 2012, 1, 9, 0.0, math.log(2)),
        ("tied", 2012, -1, 11, 0.0, math.log(2)),
    ]
    assert_same_rows(quality.detect_shifted_series(spark, input_dir), expected)


def test_level_break_detection_picks_earliest_window_on_ties_and_requires_ten_months(
    spark, tmp_path
):
    series = [("halved", 12, 50), ("ten", 10, 200), ("nine", 9, 200)]
    values = [
        (site, month + 1, adt)
        for site, n_months, adt in series
        for month in range(n_months)
    ]
    records = [
        monthly_record(n, site, 2005, month, 0, adt)
        for n, (site, month, adt) in enumerate(values)
    ]
    records += [
        monthly_record(100 + n, site, 2004, month, 0, 100)
        for n, (site, month, _) in enumerate(values)
    ]
    splits = [("halved", "donor", 2005), ("ten", "donor", 2006)]
    breaks_df = quality.detect_level_breaks(
        spark, write_inputs(tmp_path, monthly_records=records, site_splits=splits)
    )
    assert_same_rows(
        breaks_df,
        [("halved", 2005, 1, 12, 0.5, True), ("ten", 2005, 1, 10, 2.0, False)],
    )


def test_trend_from_daily_counts_rounds_half_up(spark, tmp_path):
    daily_records = make_daily_records(
        ("a", (2012, 1, 1), 100), ("a", (2012, 1, 8), 101), ("a", (2013, 1, 6), 202)
    )
    monthly_records = make_sunday_records(("a", 2012, 1, 100), ("a", 2013, 1, 150))
    input_dir = write_inputs(
        tmp_path, daily_records=daily_records, monthly_records=monthly_records
    )
    trend_df = growth.trend_from_daily_counts(spark, input_dir).drop("change_2se_pct")
    assert_same_rows(trend_df, [("prev_year", 2013, 1, "sun_holiday", 1, 100.0, 50.0)])


def test_holiday_effect_excludes_other_holidays_from_baseline(spark, tmp_path):
    may_day = date(2012, 5, 1)
    peace_day = date(2012, 5, 8)
    counts = [
        ("a", (2012, 4, 17), 90),
        ("a", (2012, 4, 24), 110),
        ("a", may_day, 50),
        ("a", peace_day, 220),
    ]
    counts += [("b", may_day, 10), ("b", (2012, 5, 15), 10), ("alone", may_day, 7)]
    rules = [(1, "May Day", 5, 1, None), (2, "Peace Day", 5, 8, None)]
    effect_df = daily.holiday_effect(
        spark,
        write_inputs(
            tmp_path, daily_records=make_daily_records(*counts), holiday_rules=rules
        ),
    )
    assert_same_rows(
        effect_df.drop("weekday"),
        [(may_day, "May Day", 2, -25.0), (peace_day, "Peace Day", 1, 100.0)],
    )


def test_short_count_expansion_requires_270_days_per_reference_site(spark, tmp_path):
    days = consecutive_dates("2012-01-01", 270)
    counts = [("full", day, 150 if n % 2 else 50) for n, day in enumerate(days)]
    counts += [("almost", day, 10) for day in days[:269]]
    counts += [
        ("short", days[0], 20),
        ("short", (2012, 12, 31), 1000),
        ("late", (2012, 12, 31), 7),
    ]
    expanded_df = daily.expand_short_counts(
        spark, write_inputs(tmp_path, daily_records=make_daily_records(*counts))
    ).drop("year")
    expected = [
        ("full", 270, 100.0, 100.0),
        ("almost", 269, 10.0, 2690 / 268.5),
        ("short", 2, 510.0, 40.0),
    ]
    assert_same_rows(expanded_df, [*expected, ("late", 1, 7.0, None)])


def test_backtest_uses_only_other_sites_and_consecutive_days(spark):
    totals = {
        "level": {1: 10, 2: 10, 3: 10, 4: 10},
        "uneven": {1: 5, 2: 15, 3: 5, 5: 15},
        "short": {4: 9},
    }
    rows = [
        (date(2012, 1, day), site, None, None, total)
        for site in totals
        for day, total in totals[site].items()
    ]
    backtest_df = backtest_short_counts(
        spark.createDataFrame(rows, DAILY_COUNTS_SCHEMA), (1, 3, 4), continuous_days=4
    )
    expected_one_day = (1, 1, 6, 2, (150 - 100 / 3) / 6, (350 + 100 / 3) / 6, 100.0)
    assert_same_rows(
        backtest_df,
        [expected_one_day, (3, 1, 2, 2, (20 - 50 / 3) / 2, (20 + 50 / 3) / 2, 20.0)],
    )


def test_ambiguous_site_id_resolves_to_smallest_candidate(spark, tmp_path):
    records = make_daily_records(
        *((site, MONDAY, 5) for site in ("kai", "KAI ", "KAI ", "a-b", "?"))
    )
    sites = [(site, None, None, None) for site in ("kai", "ab", "AB")]
    suggestions_df = quality.suggest_site_ids(
        spark, write_inputs(tmp_path, daily_records=records, sites=sites)
    )
    assert_same_rows(
        suggestions_df, [("KAI ", 2, "kai", 1), ("a-b", 1, "AB", 2), ("?", 1, None, 0)]
    )
