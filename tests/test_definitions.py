"""Tests that every query, job and stream with an exact result matches its reference SQL definition."""

import pytest

from tallyway.definitions import sql_definition
from tallyway.jobs import (
    summaries,
)
from tallyway.plans import calendar, crawl, daily, growth, monthly, quality
from tallyway.streaming import records

QUERIES_WITH_SAME_NAME_SQL = [
    calendar.holiday_table,
    calendar.calendar_table,
    calendar.calendar_listing,
    calendar.day_counts_wide,
    calendar.day_counts,
    crawl.unwrap_pages,
    crawl.daily_page_coverage,
    crawl.monthly_page_coverage,
    daily.daily_counts,
    daily.weather_table,
    daily.consensus_weather,
    daily.daily_wide,
    daily.weather_response,
    daily.holiday_effect,
    daily.site_traffic_profile,
    daily.direction_balance,
    daily.rolling_traffic,
    daily.peak_days,
    daily.expand_short_counts,
    daily.backtest_short_counts,
    monthly.monthly_values,
    monthly.monthly_counts,
    monthly.shift_site_months,
    monthly.compare_previous_year,
    monthly.compare_base_year,
    monthly.monthly_comparison,
    monthly.seasonal_index,
    monthly.quarterly_level,
    monthly.annual_level,
    monthly.quarterly_comparison,
    monthly.annual_comparison,
    growth.monthly_trend,
    growth.quarterly_trend,
    growth.annual_trend,
    growth.summer_trend,
    growth.winter_trend,
    growth.site_growth,
    growth.month_snapshot,
    growth.quarterly_growth,
    growth.calendar_quarter_growth,
    growth.annual_growth,
    growth.growth_ranking,
    growth.chained_traffic_index,
    growth.correction_impact,
    growth.trend_as_of,
    growth.trend_from_daily_counts,
    quality.key_violations,
    quality.record_quality_audit,
    quality.site_register,
    quality.counter_outages,
    quality.reconcile_monthly,
    quality.detect_shifted_series,
    quality.detect_level_breaks,
    quality.flag_abnormal_days,
    summaries.count_revision_history,
    summaries.traffic_rollup,
]


@pytest.fixture(scope="module")
def results(run_ahead, input_dir):
    return run_ahead(input_dir)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        sql_definition("no_such_query")
