"""Compare each monthly value with the same month of the previous year or a fixed base year.

All comparisons have the columns `basis, year, month, site_id, day_type, adt, base_adt, change`. `basis`
is 'prev_year' or the base year as a string, and `change` is a fraction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyway.functions.dates import epoch_month
from tallyway.functions.day_types import DAY_TYPES, day_type_order
from tallyway.functions.stats import relative_change
from tallyway.operators.cleaning import MONTHLY_COLUMNS
from tallyway.operators.placement import by_site

PREV_YEAR = "prev_year"
COMPARISON_KEY = ("basis", "year", "month", "site_id", "day_type")

_N_DONOR_SALTS = 256


def base_year_of_row() -> Column:
    """Return the base year of a comparison row, derived from its `basis`."""
    return F.expr(f"if(basis = '{PREV_YEAR}', year - 1, try_cast(basis AS int))")


def compare_previous_year(counts: DataFrame) -> DataFrame:
    """Compare each value with the one exactly a year earlier. There is no fallback to older years."""
    return _pair_with_bases(counts, {PREV_YEAR: _previous_adt()})


def compare_base_year(counts: DataFrame, base_year: int) -> DataFrame:
    """Compare each value with the one in `base_year`. Earlier years and the base year itself are included."""
    return _pair_with_bases(counts, {str(base_year): _adt_in_year(base_year)})


def merge_split_sites(
    comparison: DataFrame,
    counts: DataFrame,
    splits: DataFrame,
    base_year: int,
    by: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Add traffic from split-off counters (donors) back to the original site where the base predates the split.

    Otherwise traffic that moved to a new counter would appear as a decline. Donors keep their own
    rows, and splits are not resolved transitively.

    Donor traffic is summed per site, month and day type, then collected into one map per site whose size
    is bounded by the calendar, regardless of the number of donors. Joining on site alone preserves the
    partitioning and sort order of `comparison`. If its partition count was set explicitly, pass it as `n_tasks`.
    """
    map_key = epoch_month() * len(DAY_TYPES) + day_type_order()
    donor_totals = (
        _join_donor_values(counts, splits)
        .filter("split_year <= year")
        .groupBy("site_id", *by, map_key.alias("slot"))
        .agg(
            F.expr("sum(adt) FILTER (WHERE split_year = year) AS since_previous"),
            F.expr(f"sum(adt) FILTER (WHERE split_year > {base_year}) AS since_base"),
        )
    )
    donor_maps = (
        (by_site(donor_totals, n_tasks, by) if n_tasks else donor_totals)
        .groupBy("site_id", *by)
        .agg(
            F.expr(
                "map_from_entries(collect_list((slot, (since_previous, since_base)))) AS donations"
            )
        )
    )
    donor_adt = (
        f"if(basis = '{PREV_YEAR}', donation.since_previous, donation.since_base)"
    )
    return (
        comparison.join(donor_maps.hint("merge"), ["site_id", *by], "left")
        .withColumn("donation", F.try_element_at("donations", map_key))
        .withColumn("adt", F.expr(f"adt + coalesce({donor_adt}, 0)"))
        .withColumn("change", relative_change("adt", "base_adt"))
        .select(*comparison.columns)
    )


def compare_both_bases(
    counts: DataFrame, base_year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the union of `compare_previous_year` and `compare_base_year` in a single window pass."""
    return _pair_with_bases(
        counts,
        {PREV_YEAR: _previous_adt(by), str(base_year): _adt_in_year(base_year, by)},
        by,
    )


def monthly_comparison(
    counts: DataFrame,
    splits: DataFrame,
    base_year: int,
    by: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute both comparisons with split sites merged. This is the source table for all growth metrics."""
    return merge_split_sites(
        compare_both_bases(counts, base_year, by),
        counts,
        splits,
        base_year,
        by,
        n_tasks,
    )


def split_links(splits: DataFrame) -> DataFrame:
    """Deduplicate site-donor pairs, keeping the earliest `split_year` and dropping self-references."""
    return (
        splits.filter("site_id != donor_id")
        .groupBy("site_id", "donor_id")
        .agg(F.expr("min(split_year) AS split_year"))
    )


def with_recipients(sites: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the input rows plus a copy with the `site_id` of each original site that the row's site is a donor to."""
    return _with_linked_sites(
        sites, splits.selectExpr("donor_id AS site_id", "site_id AS linked_id")
    )


def with_donors(sites: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the input rows plus a copy with the `site_id` of each donor to the row's site."""
    return _with_linked_sites(
        sites, splits.selectExpr("site_id", "donor_id AS linked_id")
    )


def _with_linked_sites(sites: DataFrame, links: DataFrame) -> DataFrame:
    linked_sites = sites.join(links, "site_id").withColumn(
        "site_id", F.col("linked_id")
    )
    return sites.union(linked_sites.select(*sites.columns)).distinct()


def _join_donor_values(counts: DataFrame, splits: DataFrame) -> DataFrame:
    """Join each split link to its donor's monthly values.

    The join is salted to avoid skew when a donor is linked to many sites. A donor's values are
    replicated only for the salts that its links use, which is usually just one.
    """
    salt = F.expr(f"pmod(xxhash64(site_id), {_N_DONOR_SALTS}) AS salt")
    return (
        counts.withColumnRenamed("site_id", "donor_id")
        .join(splits.select("donor_id", salt).distinct(), "donor_id")
        .join(split_links(splits).select("*", salt), ["donor_id", "salt"])
    )


def _same_month_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("site_id", "month", "day_type", *by).orderBy("year")


def _previous_adt(by: Sequence[str] = ()) -> Column:
    window = _same_month_window(by)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag("adt").over(window)
    )


def _adt_in_year(year: int, by: Sequence[str] = ()) -> Column:
    window = _same_month_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.expr(f"max(if(year = {year}, adt, NULL))").over(window)


def _pair_with_bases(
    counts: DataFrame, bases: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(f"'{basis}', adt_{basis}" for basis in bases)
    return (
        counts.withColumns(
            {f"adt_{basis}": base_adt for basis, base_adt in bases.items()}
        )
        .selectExpr("*", f"stack({len(bases)}, {stack_args}) AS (basis, base_adt)")
        .filter("base_adt IS NOT NULL")
        .select(
            *by,
            "basis",
            *MONTHLY_COLUMNS,
            "base_adt",
            relative_change("adt", "base_adt").alias("change"),
        )
    )
