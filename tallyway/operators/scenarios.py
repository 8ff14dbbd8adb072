"""Sensitivity analysis: growth figures computed under several scenarios at once.

Each scenario is a value of one extra key column, so all scenarios share the same scans and shuffles.
`n_tasks` is the number of tasks needed for a single scenario's data.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.cleaning import drop_zero_months, monthly_values
from tallyway.operators.comparison import (
    compare_both_bases,
    merge_split_sites,
    monthly_comparison,
)
from tallyway.operators.placement import by_site, collect_skew_stats
from tallyway.operators.repairs import apply_shifts, monthly_counts
from tallyway.operators.trends import (
    ANNUAL_TREND_KEY,
    MONTHLY_TREND_KEY,
    annual_change,
    monthly_change,
)
from tallyway.operators.versions import deduplicate_skewed_sites
from tallyway.settings import Settings
from tallyway.sources.schemas import NATURAL_KEYS


def correction_impact(
    values: DataFrame,
    day_counts: DataFrame,
    splits: DataFrame,
    shifts: DataFrame,
    settings: Settings,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the annual trend with no corrections, with split sites merged, and with month shifts also applied."""
    by = ["variant"]
    total_tasks = n_tasks and 2 * n_tasks
    unshifted = values.withColumn("variant", F.lit("splits"))
    shifted = apply_shifts(values, shifts, n_tasks).withColumn(
        "variant", F.lit("splits_and_shifts")
    )
    counts = monthly_counts(
        unshifted.unionByName(shifted),
        day_counts,
        settings.legacy_until,
        by,
        total_tasks,
    )
    unmerged = compare_both_bases(counts, settings.base_year, by).withColumn(
        "unmerged", F.col("change")
    )
    # The uncorrected variant reuses the pre-merge change of the 'splits' rows.
    variants = (
        merge_split_sites(unmerged, counts, splits, settings.base_year, by, total_tasks)
        .withColumn(
            "variant",
            F.expr(
                "explode(if(variant = 'splits', array('none', variant), array(variant)))"
            ),
        )
        .withColumn("change", F.expr("if(variant = 'none', unmerged, change)"))
    )
    return _annual_trend(variants, by)


def trend_as_of(
    records: DataFrame,
    day_counts: DataFrame,
    splits: DataFrame,
    cutoffs: Sequence[datetime.date],
    settings: Settings,
) -> DataFrame:
    """Compute the point-in-time annual trend for each cut-off, using only records fetched before that date."""
    by = ["as_of"]
    date_literals = ", ".join(
        f"DATE '{cutoff:%Y-%m-%d}'" for cutoff in sorted(set(cutoffs))
    )
    snapshots = records.selectExpr(
        "*", f"explode(array({date_literals})) AS as_of"
    ).filter("fetched_at < cast(as_of AS timestamp_ntz)")
    skew_stats = collect_skew_stats(snapshots)
    snapshots = by_site(
        deduplicate_skewed_sites(
            snapshots, skew_stats, [*NATURAL_KEYS["monthly_records"], *by]
        ),
        skew_stats.n_tasks,
        by,
    )
    counts = monthly_counts(
        monthly_values(snapshots, by),
        day_counts,
        settings.legacy_until,
        by,
        skew_stats.n_tasks,
    )
    return _annual_trend(
        monthly_comparison(counts, splits, settings.base_year, by, skew_stats.n_tasks),
        by,
    )


def trend_from_daily_counts(
    computed: DataFrame,
    published: DataFrame,
    day_counts: DataFrame,
    splits: DataFrame,
    settings: Settings,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compare the monthly trend from the `monthly_adt` of the daily counts with the trend from published values."""
    by = ["counted"]
    total_tasks = n_tasks and 2 * n_tasks
    values = drop_zero_months(computed).withColumn("counted", F.lit(True))
    values = values.unionByName(published.withColumn("counted", F.lit(False)))
    counts = monthly_counts(values, day_counts, settings.legacy_until, by, total_tasks)
    published_change = F.expr("max(if(counted, NULL, change_pct))").over(
        Window.partitionBy(*MONTHLY_TREND_KEY)
    )
    return (
        monthly_comparison(counts, splits, settings.base_year, by, total_tasks)
        .groupBy(*by, *MONTHLY_TREND_KEY)
        .agg(F.count("*").alias("n_sites"), *monthly_change())
        .withColumn("published_change_pct", published_change)
        .filter("counted")
        .drop("counted")
    )


def _annual_trend(comparison: DataFrame, by: Sequence[str]) -> DataFrame:
    return comparison.groupBy(*by, *ANNUAL_TREND_KEY).agg(
        F.count("*").alias("n_pairs"), *annual_change()
    )
