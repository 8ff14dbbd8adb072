"""Tests comparing the least-squares fits with dense, brute-force reference solutions."""

import numpy as np
import pandas as pd
import pytest

from tallyway.models.network_index import fit_network_index
from tallyway.plans import estimates
from tests.support import (
    MONTHLY_COUNTS_SCHEMA,
    assert_same_rows,
    daily_record,
    consecutive_dates,
    run_reference_sql,
    write_inputs,
)

FEATURES = ["temp", "wet", "snowy", "sat", "sun"]


def load_usable_days(input_dir) -> pd.DataFrame:
    daily_df = run_reference_sql("daily_wide", input_dir).astype(
        {"temp_max": float, "rain": float, "snow": float}
    )
    daily_df = daily_df[(daily_df.total > 0) & (daily_df.rain >= 0)].dropna(
        subset=["temp_max", "snow"]
    )
    return daily_df.assign(
        temp=daily_df.temp_max,
        wet=np.log1p(daily_df.rain),
        snowy=daily_df.snow > 0,
        sat=daily_df.day_type == "sat",
        sun=daily_df.day_type == "sun_holiday",
    )


def fit_ridge(unpenalised, penalised, target) -> np.ndarray:
    """Fit ridge regression by augmenting the design matrix with one row per penalised column."""
    design = np.column_stack([unpenalised, penalised]).astype(float)
    penalty_rows = np.sqrt(0.001) * np.eye(design.shape[1])[unpenalised.shape[1] :]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]), np.r_[target, np.zeros(len(penalty_rows))]
    )[0]


def test_weather_sensitivity_matches_per_site_ridge_fit(spark, input_dir):
    expected = []
    for site_id, site_df in load_usable_days(input_dir).groupby("site_id"):
        if len(site_df) >= 60:
            coefs = fit_ridge(
                np.ones((len(site_df), 1)), site_df[FEATURES], np.log(site_df.total)
            )
            residuals = (
                np.log(site_df.total)
                - coefs[0]
                - site_df[FEATURES].to_numpy(float) @ coefs[1:]
            )
            expected.append(
                (
                    site_id,
                    len(site_df),
                    *coefs.tolist(),
                    float(np.sqrt(np.mean(residuals**2))),
                )
            )
    assert_same_rows(
        estimates.fit_weather_sensitivity(spark, input_dir), expected, 1e-8
    )


def test_constant_feature_has_zero_coefficient(spark, tmp_path):
    constant_weather = (0.7, 3.0, 0.0, 999.99, 0.0, 0.0)
    records = [
        daily_record(response_id, "zirbelkai", day, 70, weather=constant_weather)
        for response_id, day in enumerate(consecutive_dates("2012-01-01", 900))
    ]
    result = estimates.fit_weather_sensitivity(
        spark, write_inputs(tmp_path, daily_records=records)
    )
    assert_same_rows(
        result, [("zirbelkai", 900, float(np.log(70)), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    )


def test_weather_adjusted_growth_matches_site_fixed_effects_fit(spark, input_dir):
    daily_df = load_usable_days(input_dir)
    year_dummies = pd.get_dummies(daily_df.year).drop(columns=2011)
    # Centring within each site is equivalent to an unpenalised per-site intercept and keeps the matrix small.
    model_df = pd.concat(
        [year_dummies, daily_df[FEATURES], np.log(daily_df.total)], axis=1
    ).astype(float)
    centred_df = model_df - model_df.groupby(daily_df.site_id).transform("mean")

    def fit_annual_index(features) -> dict:
        effects = fit_ridge(
            np.empty((len(daily_df), 0)),
            centred_df[[*year_dummies, *features]],
            centred_df.total,
        )
        return {2011: 100.0} | {
            year: float(100 * np.exp(effect))
            for year, effect in zip(year_dummies, effects)
        }

    raw_index = fit_annual_index(["sat", "sun"])
    adjusted_index = fit_annual_index(FEATURES)
    expected = [
        (year, n, raw_index[year], adjusted_index[year])
        for year, n in daily_df.year.value_counts().items()
    ]
    assert_same_rows(
        estimates.weather_adjusted_growth(spark, input_dir), expected, 1e-7
    )


def fit_period_effects(df: pd.DataFrame) -> pd.Series:
    """Estimate period effects by alternately fitting site and period effects until convergence."""
    site_idx, (period_idx, periods) = pd.factorize(df.site_id)[0], pd.factorize(
        df.year * 100 + df.month
    )
    log_adt = np.log(df.adt.to_numpy())
    period_effects = np.zeros(len(periods))
    while True:
        site_effects = np.bincount(
            site_idx, log_adt - period_effects[period_idx]
        ) / np.bincount(site_idx)
        previous_effects = period_effects
        period_effects = np.bincount(
            period_idx, log_adt - site_effects[site_idx]
        ) / np.bincount(period_idx)
        if np.ptp(period_effects - previous_effects) < 1e-13:
            return pd.Series(period_effects, periods)


def test_network_index_matches_least_squares_fit(spark, input_dir):
    expected = []
    for day_type, group_df in (
        run_reference_sql("monthly_counts", input_dir)
        .query("adt > 0")
        .groupby("day_type")
    ):
        effects = fit_period_effects(group_df)
        index = 100 * np.exp(effects - effects[effects.index // 100 == 2011].mean())
        for (year, month), n_sites in (
            group_df.groupby(["year", "month"]).size().items()
        ):
            expected.append(
                (day_type, year, month, n_sites, float(index[year * 100 + month]))
            )
    assert_same_rows(estimates.fit_network_index(spark, input_dir), expected, 1e-7)


@pytest.mark.parametrize("scale", [1, 1000])
def test_network_index_includes_only_periods_connected_by_shared_sites(spark, scale):
    rows = [
        *((2011, 1, "a", "sat", 10), (2011, 2, "a", "sat", 40)),
        *((2011, 2, "b", "sat", 7 * scale), (2012, 5, "b", "sat", 14 * scale)),
        *(
            (2012, 5, "c", "sat", 8),
            (2003, 1, "c", "sat", 2),
            (2004, 1, "c", "sat", -2),
        ),
        *((2011, 9, "island", "sat", 5), (2013, 1, "island", "sat", 6)),
        (2012, 1, "a", "workday", 3),
        (2011, 6, "a", "mon_fri", 3),
    ]
    assert_same_rows(
        fit_network_index(spark.createDataFrame(rows, MONTHLY_COUNTS_SCHEMA), 2011),
        [
            ("sat", 2011, 1, 1, 50.0),
            ("sat", 2011, 2, 2, 200.0),
            ("sat", 2012, 5, 2, 400.0),
            ("sat", 2003, 1, 1, 100.0),
            ("mon_fri", 2011, 6, 1, 100.0),
        ],
    )
