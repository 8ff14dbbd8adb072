"""Ridge regressions of log traffic on weather and day type, per site and for the whole network.

Both aggregate the daily rows to sums of products inside the JVM, so only those sums reach the solver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.day_types import SAT, SUN_HOLIDAY
from tallyway.models.arrays import as_matrix, as_vectors
from tallyway.session import checkpoint

WEATHER_FEATURES = {
    "temp": "double(temp_max)",
    "rain": "log1p(rain)",
    "snow": "double(snow > 0)",
}
DAY_TYPE_FEATURES = {
    "sat": f"double(day_type = '{SAT}')",
    "sun": f"double(day_type = '{SUN_HOLIDAY}')",
}
FEATURES = WEATHER_FEATURES | DAY_TYPE_FEATURES
HAS_WEATHER = "temp_max IS NOT NULL AND snow IS NOT NULL AND rain >= 0"

RIDGE_PENALTY = 0.001


def fit_weather_sensitivity(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame, min_days: int = 60
) -> DataFrame:
    """Fit one model per site and return `n_days`, `intercept`, a coefficient `b_NAME` per feature, and `rmse`."""
    variables = [*FEATURES, "log_total"]
    output_cols = ["intercept", *(f"b_{name}" for name in FEATURES), "rmse"]
    solve_udf = F.arrow_udf(_solve_site_regressions, "array<double>")
    return (
        _usable_days(daily, _date_features(weather, calendar))
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.array(*(F.sum(name) for name in variables)).alias("sums"),
            _product_sums(variables).alias("products"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("fit", solve_udf("n_days", "sums", "products"))
        .selectExpr(
            "site_id",
            "n_days",
            *(f"fit[{i}] AS {name}" for i, name in enumerate(output_cols)),
        )
    )


def weather_adjusted_growth(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame, base_year: int
) -> DataFrame:
    """Return the annual traffic index (100 in `base_year`) before and after adjusting for weather.

    The model has site and year fixed effects, with feature coefficients shared across sites.
    """
    dates = checkpoint(_date_features(weather, calendar))
    years = sorted(row[0] for row in dates.select(F.year("date")).distinct().collect())
    dates = dates.selectExpr(
        "*", *(f"double(year(date) = {year}) AS in_{year}" for year in years)
    )
    year_terms = [f"in_{year}" for year in years if year != base_year]
    variables = [*year_terms, *FEATURES, "log_total"]
    scatter, n_site_days = _within_site_scatter(
        _usable_days(daily, dates), variables, years
    )

    def compute_year_index(features: Iterable[str]) -> pa.Array:
        terms = [*year_terms, *features]
        indices = [variables.index(term) for term in terms]
        normal_matrix = scatter[np.ix_(indices, indices)] + RIDGE_PENALTY * np.eye(
            len(indices)
        )
        effects = dict(zip(terms, np.linalg.solve(normal_matrix, scatter[indices, -1])))
        return pa.array(
            [100 * np.exp(effects.get(f"in_{year}", 0.0)) for year in n_site_days],
            pa.float64(),
        )

    result = {
        "year": pa.array(list(n_site_days), pa.int32()),
        "n_site_days": pa.array(list(n_site_days.values()), pa.int64()),
        "raw_index": compute_year_index(DAY_TYPE_FEATURES),
        "adjusted_index": compute_year_index(FEATURES),
    }
    return daily.sparkSession.createDataFrame(pa.table(result))


def _within_site_scatter(
    site_days: DataFrame, variables: Sequence[str], years: Sequence[int]
) -> tuple[np.ndarray, dict[int, int]]:
    """Return the scatter matrix of the features and target, centred per site, and the site-day count per year.

    Centring absorbs the site intercepts. The centred sums of products are those over all rows minus those
    of the site totals. Because the features depend only on the date, the former can be computed from the
    date totals, so a single aggregation with grouping sets by site and by date is enough.
    """
    totals = (
        site_days.groupingSets([["site_id"], ["date"]], "site_id", "date")
        .agg(
            F.count("*").alias("n_days"),
            *(F.sum(name).alias(name) for name in variables),
        )
        .withColumn("weight", F.expr("if(date IS NULL, -1, 1) / n_days"))
    )
    yearly_counts = (
        F.expr(f"sum(if(year(date) = {year}, n_days, 0))") for year in years
    )
    products, *n_days = totals.agg(
        _product_sums(variables, "weight"), *yearly_counts
    ).first()
    scatter = np.array([product or 0.0 for product in products]).reshape(
        len(variables), -1
    )
    return scatter, {year: n for year, n in zip(years, n_days) if n}


def _date_features(weather: DataFrame, calendar: DataFrame) -> DataFrame:
    features = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return calendar.join(weather.filter(HAS_WEATHER), "date").selectExpr(
        "date", *features
    )


def _usable_days(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Join positive counts to their date features, which are bounded by the calendar and so safe to broadcast."""
    return (
        daily.filter("total > 0")
        .withColumn("log_total", F.ln("total"))
        .join(F.broadcast(dates), "date")
    )


def _product_sums(variables: Sequence[str], weight: str = "1") -> Column:
    """Aggregate the weighted sums of all pairwise products in row-major order. Symmetric entries are computed once."""
    sums = (
        f"sum({weight} * {min(a, b)} * {max(a, b)})"
        for a in variables
        for b in variables
    )
    return F.expr(f"array({', '.join(sums)})")


def _solve_site_regressions(
    n_days: pa.Array, sums: pa.Array, products: pa.Array
) -> pa.Array:
    """Solve the regressions for a batch of sites at once. The last variable is the target."""
    n = np.asarray(n_days)
    means = as_matrix(sums) / n[:, None]
    uncentred = as_matrix(products).reshape(*means.shape, -1)
    scatter = uncentred - n[:, None, None] * means[:, :, None] * means[:, None, :]
    # Centring a constant variable leaves only floating-point error, so zero it out.
    has_variance = scatter.diagonal(axis1=1, axis2=2) > 1e-13 * uncentred.diagonal(
        axis1=1, axis2=2
    )
    scatter *= has_variance[:, :, None] & has_variance[:, None, :]

    xx = scatter[:, :-1, :-1]
    xy = scatter[:, :-1, -1]
    yy = scatter[:, -1, -1]
    coefs = np.linalg.solve(xx + RIDGE_PENALTY * np.eye(len(FEATURES)), xy[:, :, None])[
        :, :, 0
    ]
    intercept = means[:, -1] - (coefs * means[:, :-1]).sum(axis=1)
    squared_error = yy - (coefs * (xy + RIDGE_PENALTY * coefs)).sum(axis=1)
    return as_vectors(
        np.column_stack([intercept, coefs, np.sqrt(squared_error.clip(min=0) / n)])
    )
