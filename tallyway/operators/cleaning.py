"""Clean and deduplicate raw records to one measured value per key.

Deduplication runs before value filtering, so a retraction removes the value it supersedes.
Afterwards a site has at most one row per date, or per month and day type, so every downstream
per-site window or group is bounded by the calendar size, however often the site was fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.dates import is_valid_month, try_make_date
from tallyway.functions.day_types import CALENDAR_TYPES, day_code_to_day_type
from tallyway.operators.placement import by_site, shuffle_packed
from tallyway.operators.versions import keep_latest
from tallyway.sources.schemas import COUNT_COLUMNS, WEATHER_COLUMNS

DAILY_KEY = ("site_id", "date")
MONTHLY_KEY = ("site_id", "year", "month", "day_type")
MONTHLY_COLUMNS = ("year", "month", "site_id", "day_type", "adt")


def type_daily(records: DataFrame) -> DataFrame:
    """Replace year, month and day with `date`, dropping records with an invalid date or null `site_id`."""
    return (
        records.withColumn("date", try_make_date())
        .filter("site_id IS NOT NULL AND date IS NOT NULL")
        .drop("year", "month", "day")
    )


def filter_records_by_date(records: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Filter daily records to the given dates. Apply this before cleaning to avoid shuffling other records."""
    return records.join(
        F.broadcast(calendar_dates.select("date")),
        try_make_date() == F.col("date"),
        "left_semi",
    )


def newest_days(records: DataFrame) -> DataFrame:
    """Return the latest record per site and date, including unmeasured days."""
    return keep_latest(type_daily(records), DAILY_KEY)


def drop_zero_days(daily: DataFrame) -> DataFrame:
    """Return the counts for measured days. A total of 0 or null means that nothing was measured."""
    return daily.filter("total != 0").select("date", "site_id", *COUNT_COLUMNS)


def daily_counts(records: DataFrame) -> DataFrame:
    """Return one measured count per site and date: `date, site_id, dir1, dir2, total`."""
    return drop_zero_days(newest_days(records))


def weather_readings() -> list[Column]:
    """Cast the weather columns to two decimal places. NaN and sentinel values such as 9999.9 become null."""
    return [
        F.expr(f"try_cast({name} AS decimal(5, 2)) AS {name}")
        for name in WEATHER_COLUMNS
    ]


def weather_table(daily: DataFrame, weather_site: str) -> DataFrame:
    """Select one site's readings from `newest_days` output as network-wide weather, regardless of its counts."""
    return daily.filter(F.col("site_id") == weather_site).select(
        "date", *weather_readings()
    )


def type_monthly(records: DataFrame) -> DataFrame:
    """Replace `day_code` with `day_type` and truncate `adt`, dropping records with invalid keys.

    An `adt` outside the 32-bit integer range becomes null and is therefore treated as a retraction.
    """
    is_valid_code = F.col("day_code").between(0, len(CALENDAR_TYPES) - 1)
    adt = F.expr(f"if(adt BETWEEN {-(2**31)} AND {2**31 - 1}, bigint(adt), NULL)")
    return (
        records.filter(F.col("site_id").isNotNull() & is_valid_month() & is_valid_code)
        .withColumns({"day_type": day_code_to_day_type(), "adt": adt})
        .drop("day_code")
    )


def drop_zero_months(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep only measured values. An `adt` of 0 or null means that nothing was measured."""
    return monthly.filter("adt != 0").select(*by, *MONTHLY_COLUMNS)


def clean_months_by_site(
    monthly: DataFrame, n_tasks: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Clean monthly rows, partitioned by site."""
    # Cleaned rows always pass this filter. Without it, joins would infer it on only one branch, preventing
    # exchange reuse and running the shuffle twice.
    return by_site(
        monthly.filter("site_id IS NOT NULL AND year IS NOT NULL"), n_tasks, by
    )


def clean_months_by_site_packed(
    monthly: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Run `clean_months_by_site` with a smaller, bit-packed shuffle. For full scans: month filters do not push down."""
    return shuffle_packed(
        monthly,
        {"month": 4, "adt": 20},
        lambda packed: clean_months_by_site(packed, n_tasks),
    )


def monthly_values(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one published value per site, month and day type: `year, month, site_id, day_type, adt`.

    Here and in downstream steps, `by` lists additional key columns that distinguish scenarios.
    """
    return drop_zero_months(keep_latest(type_monthly(records), [*MONTHLY_KEY, *by]), by)
