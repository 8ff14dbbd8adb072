"""Tests for the regression model fitted to a single site's daily series."""

import numpy as np
import pytest

from tallyway.models.site_fit import ChangePoint, fit_site


def test_estimates_step_change_date_and_size_despite_outliers():
    rng = np.random.default_rng(9)
    day = np.arange(600)
    features = rng.normal(size=(600, 3))
    true_values = 5 + features @ [0.3, -0.2, 0] - 0.5 * (day >= 250)
    observed = true_values + rng.normal(0, 0.05, 600) + 3 * (day % 50 == 7)
    observed[550:] = np.nan
    fit = fit_site(day, features, observed)
    assert fit.changes == [ChangePoint(250, gradual=False)]
    assert fit.expected == pytest.approx(
        true_values, abs=0.03
    ) and fit.noise == pytest.approx(0.05, abs=0.01)


@pytest.mark.filterwarnings("error")
def test_fit_is_finite_for_random_series():
    rng = np.random.default_rng(10)
    for size in [1, 2, *range(55, 60), *range(95, 100), *rng.integers(1, 700, 300)]:
        day = np.cumsum(rng.choice([1, 1, 1, 2, 90], size))
        features = rng.normal(size=(size, 4)) * rng.choice([0, 1, 999], 4)
        level_shifts = np.cumsum(rng.normal(0, 3, size) * (rng.random(size) < 0.02))
        observed = (
            level_shifts
            + rng.choice([0, 0.01]) * day
            + rng.choice([0, 0.1]) * rng.standard_cauchy(size)
        )
        observed[1:][rng.random(size - 1) < rng.choice([0, 0.5, 1])] = np.nan
        assert np.isfinite(fit_site(day, features, observed).expected).all()
