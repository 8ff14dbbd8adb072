"""Tests for imputation, prediction and forecasting: row coverage, holdout accuracy and data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyway import Network
from tallyway.models.forecast import forecast_monthly_adt, predict_daily_counts
from tallyway.models.imputation import impute_missing_days
from tallyway.plans import estimates
from tests.support import (
    assert_same_rows,
    daily_record,
    consecutive_dates,
    run_reference_sql,
    monthly_record,
    to_pandas,
    write_inputs,
)

SITE_BASE_LEVELS = {"zirbelkai": 500, "a": 2000, "b": 8000}


def synthetic_total(base_level: int, day: date, temperature: float) -> int:
    """Return a temperature-dependent daily total; busier sites lose a larger share of traffic at weekends."""
    return round(
        base_level
        * 1.02**temperature
        * (1000 / base_level if day.weekday() >= 5 else 1)
    )


def predict_baseline(
    train_df: pd.DataFrame, test_df: pd.DataFrame, group_cols: list[str]
) -> pd.Series:
    """Predict the mean training total of each test row's group, falling back to its site mean."""
    group_means = (
        test_df[group_cols]
        .join(train_df.groupby(group_cols).total.mean(), on=group_cols)
        .total
    )
    return group_means.fillna(
        test_df.site_id.map(train_df.groupby("site_id").total.mean())
    )


def total_absolute_error(actual: pd.Series, estimate: pd.Series) -> float:
    return (actual - estimate).abs().sum()


def keys(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def split_for_imputation(input_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    daily_df = run_reference_sql("typed_days", input_dir).query("total > 0")
    is_holdout = (daily_df.date.dt.dayofyear + daily_df.site_id.str.len()) % 10 == 0
    return (
        daily_df[~is_holdout],
        daily_df[is_holdout & daily_df.site_id.isin(daily_df.site_id[~is_holdout])],
    )


def split_for_prediction(input_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    daily_df = run_reference_sql("daily_wide", input_dir).dropna(
        subset=["temp_max", "snow", "rain"]
    )
    daily_df = daily_df[(daily_df.total > 0) & (daily_df.rain >= 0)]
    train_df = daily_df[daily_df.year < 2013]
    return (
        train_df,
        daily_df[
            (daily_df.year == 2013)
            & (daily_df.site_id.map(train_df.site_id.value_counts()) >= 180)
        ],
    )


def load_forecast_series(input_dir) -> pd.DataFrame:
    monthly_df = run_reference_sql("monthly_counts", input_dir).query(
        "adt > 0 and year == 2012"
    )
    return (
        monthly_df.groupby(["site_id", "day_type"], as_index=False)
        .adt.agg(["mean", "size"])
        .query("size >= 6")
    )


def test_imputation_covers_holdout_days_and_outages(spark, input_dir):
    train_df, test_df = split_for_imputation(input_dir)
    calendar_dates = run_reference_sql("calendar_table", input_dir).date
    expected_gaps = [
        (outage.site_id, day)
        for outage in run_reference_sql("counter_outages", input_dir)
        .merge(train_df[["site_id"]].drop_duplicates())
        .itertuples()
        for day in calendar_dates[
            calendar_dates.between(outage.first_date, outage.last_date)
        ]
    ]
    result = to_pandas(estimates.impute_missing_days(spark, input_dir))
    holdout_df = result[result.kind == "holdout"]
    gap_df = result[result.kind != "holdout"]
    assert keys(holdout_df, "site_id", "date", "actual") == keys(
        test_df, "site_id", "date", "total"
    )
    assert (
        keys(gap_df, "site_id", "date") == sorted(expected_gaps)
        and gap_df.actual.isna().all()
        and set(gap_df.kind) == {"gap"}
    )
    assert np.isfinite(result.estimate).all() and (result.estimate >= 0).all()


def test_imputation_outperforms_group_mean_baseline(spark, sample_dir):
    train_df, test_df = split_for_imputation(sample_dir)
    result = to_pandas(estimates.impute_missing_days(spark, sample_dir))
    baseline = predict_baseline(
        train_df, test_df, ["site_id", "year", "month", "day_type"]
    )
    assert total_absolute_error(
        result.actual, result.estimate
    ) <= 0.9 * total_absolute_error(test_df.total, baseline)


def test_imputation_does_not_leak_holdout_totals(spark, hostile_dir):
    network = Network(spark, hostile_dir)
    perturbed_df = network.daily_counts.withColumn(
        "total",
        F.expr("if((dayofyear(date) + length(site_id)) % 10 = 0, total * 7, total)"),
    )
    expected_df, actual_df = (
        impute_missing_days(daily_df, network.weather, network.calendar).drop("actual")
        for daily_df in (network.daily_counts, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_complete_daily_counts_preserves_observed_counts_and_has_no_gaps(
    spark, sample_dir
):
    result = to_pandas(estimates.complete_daily_counts(spark, sample_dir))
    columns = ("site_id", "date", "total")
    observed_df = run_reference_sql("daily_counts", sample_dir).query("total > 0")
    assert (
        keys(result[~result.estimated], *columns) == keys(observed_df, *columns)
        and (result.total >= 0).all()
    )
    date_stats = result.groupby("site_id").date.agg(["min", "max", "size", "nunique"])
    assert (
        (date_stats["max"] - date_stats["min"]).dt.days + 1 == date_stats["size"]
    ).all() and date_stats["size"].equals(date_stats["nunique"])


def test_prediction_covers_valid_days_of_sites_with_enough_training_data(
    spark, input_dir
):
    _, test_df = split_for_prediction(input_dir)
    result = to_pandas(estimates.predict_daily_counts(spark, input_dir))
    assert keys(result, "site_id", "date", "actual") == keys(
        test_df, "site_id", "date", "total"
    )
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()


def test_prediction_outperforms_day_type_mean_baseline(spark, sample_dir):
    train_df, test_df = split_for_prediction(sample_dir)
    result = to_pandas(estimates.predict_daily_counts(spark, sample_dir))
    baseline = predict_baseline(train_df, test_df, ["site_id", "day_type"])
    assert total_absolute_error(
        result.actual, result.predicted
    ) <= 0.7 * total_absolute_error(test_df.total, baseline)


def test_prediction_does_not_leak_target_year_totals(spark, hostile_dir):
    network = Network(spark, hostile_dir)
    perturbed_df = network.daily_counts.withColumn(
        "total", F.expr("if(year(date) >= 2013, total * 7, total)")
    )
    expected_df, actual_df = (
        predict_daily_counts(daily_df, network.weather, network.calendar, 2013).drop(
            "actual"
        )
        for daily_df in (network.daily_counts, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_forecast_covers_twelve_months_of_each_series(spark, input_dir):
    published_df = run_reference_sql("monthly_counts", input_dir).query(
        "adt > 0 and year == 2013"
    )
    expected = (
        load_forecast_series(input_dir)
        .merge(pd.DataFrame({"year": 2013, "month": range(1, 13)}), how="cross")
        .merge(published_df, how="left")
    )
    result = to_pandas(estimates.forecast_monthly_adt(spark, input_dir))
    key_cols = ("site_id", "day_type", "year", "month")
    assert keys(result.fillna({"actual": 0}), *key_cols, "actual") == keys(
        expected.fillna({"adt": 0}), *key_cols, "adt"
    )
    assert np.isfinite(result.forecast).all() and (result.forecast > 0).all()


def test_forecast_outperforms_previous_year_mean_baseline(spark, sample_dir):
    result = to_pandas(estimates.forecast_monthly_adt(spark, sample_dir)).merge(
        load_forecast_series(sample_dir)
    )
    assert total_absolute_error(
        result.actual, result.forecast
    ) <= 0.6 * total_absolute_error(result.actual, result["mean"])


def test_forecast_does_not_leak_target_year_counts(spark, hostile_dir):
    counts_df = Network(spark, hostile_dir).monthly_counts
    expected_df, actual_df = (
        forecast_monthly_adt(df, 2013).drop("actual")
        for df in (counts_df, counts_df.where("year < 2013"))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.fixture(scope="module")
def regular_dir(tmp_path_factory) -> str:
    """Write noise-free synthetic data for three sites, with one outage and a few invalid or outlier rows."""
    rng = np.random.default_rng(11)
    daily_rows = [
        daily_record(
            0,
            site,
            day,
            synthetic_total(base_level, day, temperature),
            weather=(0, 0, 0, temperature, 0, 0),
        )
        for day, temperature in zip(
            consecutive_dates("2011-06-01", 800), rng.integers(-5, 30, 800).tolist()
        )
        for site, base_level in SITE_BASE_LEVELS.items()
        if site != "b" or (day.year, day.month) != (2012, 5)
    ]
    daily_rows += [
        daily_record(1, "a", date(2012, 3, day), total)
        for day, total in ((1, -1), (2, None), (3, 10**9))
    ]
    monthly_rows = [
        monthly_record(
            0,
            site,
            year,
            month,
            2,
            base_level * 1.05 ** (year - 2008) * (1 + month % 7 / 5),
        )
        for site, base_level in SITE_BASE_LEVELS.items()
        for year in range(2008, 2014)
        for month in range(1, 13)
    ]
    monthly_rows += [
        monthly_record(1, "a", 2012, month, 2, adt)
        for month, adt in ((5, -3), (6, None), (13, 5))
    ]
    return write_inputs(
        tmp_path_factory.mktemp("regular"),
        daily_records=daily_rows,
        monthly_records=monthly_rows,
    )


def test_models_recover_noise_free_series_within_tolerance(spark, regular_dir):
    imputed_df = to_pandas(estimates.impute_missing_days(spark, regular_dir)).merge(
        run_reference_sql("weather_table", regular_dir)
    )
    expected_totals = [
        synthetic_total(SITE_BASE_LEVELS[row.site_id], row.date, float(row.temp_max))
        for row in imputed_df.itertuples()
    ]
    assert (
        list(imputed_df.estimate) == pytest.approx(expected_totals, rel=0.02)
        and (imputed_df.kind == "gap").sum() == 32
    )

    predicted_df = to_pandas(estimates.predict_daily_counts(spark, regular_dir))
    assert len(predicted_df) and list(predicted_df.predicted) == pytest.approx(
        list(predicted_df.actual), rel=0.02
    )

    forecast_df = to_pandas(estimates.forecast_monthly_adt(spark, regular_dir))
    assert len(forecast_df) == 36 and list(forecast_df.forecast) == pytest.approx(
        list(forecast_df.actual), rel=0.02
    )
