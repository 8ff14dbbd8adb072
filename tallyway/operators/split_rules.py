"""Validate the manually maintained split rules against the traffic counts.

For a correct rule, the combined growth of the original site and its donors in the split year is close to
that of sites that never split, while the growth of the original site alone is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.day_types import WORKDAY
from tallyway.operators.order_statistics import exact_median
from tallyway.session import checkpoint

RULE_KEY = ("site_id", "donor_id", "split_year")
INVALID_VERDICTS = ("self", "wrong_start")

# The tolerance prevents floating-point error from confirming a rule whose donors add no traffic.
_VERDICT_SQL = """
    CASE WHEN site_id = donor_id THEN 'self'
         WHEN donor_first_year != split_year THEN 'wrong_start'
         WHEN own_ratio IS NULL OR control_ratio IS NULL OR donor_first_year IS NULL THEN 'untested'
         WHEN abs(own_ratio - control_ratio) - abs(merged_ratio - control_ratio) > 1e-9 THEN 'confirmed'
         ELSE 'doubtful' END AS verdict"""


def audit_split_rules(splits: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with its supporting metrics and a `verdict`.

    Each ratio is a year's workday traffic divided by the previous year's, over the months for which the site
    has data in both. `own_ratio` covers the original site, `merged_ratio` adds all its donors for that year,
    and `control_ratio` is the median over sites that appear in no rule. The verdict is the first match of:

    - 'self': the site is its own donor;
    - 'wrong_start': the donor's first year with data, `donor_first_year`, is not the split year;
    - 'untested': a required metric is missing;
    - 'confirmed': merging moves the site's ratio closer to `control_ratio`;
    - 'doubtful': merging does not move it closer.

    Counts are pre-aggregated to one row per site and year, so joins with the rules do not fan out. Donor
    traffic is summed before it is joined to the site, which avoids skew for sites with many donors.
    """
    rules = splits.select(*RULE_KEY).distinct()
    join_keys = ["site_id", "split_year"]
    site_years = checkpoint(_aggregate_site_years(counts)).withColumnRenamed(
        "year", "split_year"
    )
    donor_years = site_years.withColumnRenamed("site_id", "donor_id")
    donor_totals = (
        rules.filter("site_id != donor_id")
        .join(donor_years, ["donor_id", "split_year"])
        .groupBy(*join_keys)
        .agg(
            F.array(*(F.expr(f"sum(months[{idx}])") for idx in range(12))).alias(
                "donated"
            )
        )
    )
    rule_sites = splits.selectExpr(
        "explode(array(site_id, donor_id)) AS site_id"
    ).distinct()
    unsplit = site_years.filter("own_ratio IS NOT NULL").join(
        rule_sites, "site_id", "left_anti"
    )
    controls = exact_median(unsplit, ["split_year"], "own_ratio").selectExpr(
        "split_year", "median AS control_ratio"
    )
    site_ratios = site_years.join(donor_totals, join_keys, "left").selectExpr(
        *join_keys,
        "own_ratio",
        f"(traffic + zeroifnull({_paired_sum_sql('donated')})) / base_traffic AS merged_ratio",
    )
    return (
        rules.join(site_ratios, join_keys, "left")
        .join(
            donor_years.groupBy("donor_id").agg(
                F.min("split_year").alias("donor_first_year")
            ),
            "donor_id",
            "left",
        )
        .join(F.broadcast(controls), "split_year", "left")
        .selectExpr(
            *RULE_KEY,
            "own_ratio",
            "merged_ratio",
            "control_ratio",
            "donor_first_year",
            _VERDICT_SQL,
        )
    )


def _aggregate_site_years(counts: DataFrame) -> DataFrame:
    """Aggregate workday counts to one row per site and year.

    `months` holds the twelve monthly values, and `paired` flags those with data in both this year and the
    previous one. The traffic totals include only paired months.
    """
    site_window = Window.partitionBy("site_id").orderBy("year")
    prev_months = F.when(
        F.lag("year").over(site_window) == F.col("year") - 1,
        F.lag("months").over(site_window),
    )
    return (
        counts.filter(f"day_type = '{WORKDAY}' AND adt > 0")
        .groupBy("site_id", "year")
        .agg(
            F.array(
                *(
                    F.expr(f"max(adt) FILTER (WHERE month = {month})")
                    for month in range(1, 13)
                )
            ).alias("months")
        )
        .withColumn("previous", prev_months)
        .withColumn(
            "paired",
            F.expr(
                "zip_with(months, previous, (now, before) -> now + before IS NOT NULL)"
            ),
        )
        .selectExpr(
            "site_id",
            "year",
            "months",
            "paired",
            f"{_paired_sum_sql('months')} AS traffic",
            f"nullifzero({_paired_sum_sql('previous')}) AS base_traffic",
            "traffic / base_traffic AS own_ratio",
        )
    )


def _paired_sum_sql(array_col: str) -> str:
    return f"aggregate(filter({array_col}, (adt, place) -> paired[place]), 0L, (sum, adt) -> sum + zeroifnull(adt))"
