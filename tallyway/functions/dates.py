"""Date arithmetic on the integer columns `year`, `month` and `day`."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAYS_IN_MONTH_SQL = "day(last_day(make_date(year, month, 1)))"


class QuarterScheme(Enum):
    """Schemes for assigning months to quarters."""

    # Used by existing reports: January to March, April to July, August to November, and December.
    UNEVEN = "uneven"
    CALENDAR = "calendar"

    def column(self) -> Column:
        """Return the quarter of `month`, from 1 to 4."""
        quarter_sql = (
            "month div 4 + 1" if self is QuarterScheme.UNEVEN else "(month + 2) div 3"
        )
        return F.expr(f"int({quarter_sql}) AS quarter")


def is_valid_month() -> Column:
    """Check that `year` is between 1 and 9999 and `month` is between 1 and 12."""
    return F.expr("year >= 1 AND year <= 9999 AND month >= 1 AND month <= 12")


def days_in_month() -> Column:
    """Return the number of days in the row's month, or 0 if the month is invalid."""
    return F.when(is_valid_month(), F.expr(_DAYS_IN_MONTH_SQL)).otherwise(0)


def try_make_date() -> Column:
    """Build the row's date. Unlike `make_date`, return null instead of raising on dates such as 30 February."""
    valid_day_sql = f"day >= 1 AND (day <= 28 OR day <= {_DAYS_IN_MONTH_SQL})"
    return F.when(
        is_valid_month(),
        F.expr(f"if({valid_day_sql}, make_date(year, month, day), NULL)"),
    )


def year_and_month() -> list[Column]:
    """Extract `year` and `month` columns from `date`."""
    return [F.expr("year(date) AS year"), F.expr("month(date) AS month")]


def epoch_month() -> Column:
    """Return the number of months since January of year 0, for arithmetic across year boundaries."""
    return F.expr("year * 12L + month - 1")


def split_epoch_month(month_index: Column) -> dict[str, Column]:
    """Split an `epoch_month` value into `year` and `month` columns."""
    return {
        "year": F.floor(month_index / 12).cast("int"),
        "month": (F.pmod(month_index, 12) + 1).cast("int"),
    }


def month_label() -> Column:
    """Format `year` and `month` as a string such as '2012-04'."""
    return F.expr(
        "concat(lpad(string(year), 4, '0'), '-', lpad(string(month), 2, '0'))"
    )


def period_label() -> Column:
    """Return the label for a row in a year and month rollup: '2012-04', '2012' or 'all'."""
    return F.coalesce(month_label(), F.expr("lpad(string(year), 4, '0')"), F.lit("all"))


def easter_sunday() -> Column:
    """Compute Gregorian Easter Sunday for `year` using the Meeus/Jones/Butcher algorithm."""
    metonic_year = "(year % 19)"
    century = "(year div 100)"
    moon_offset = f"((19 * {metonic_year} + {century} - {century} div 4 - (8 * {century} + 13) div 25 + 15) % 30)"
    sunday_offset = f"((32 + 2 * ({century} % 4) + 2 * (year % 100 div 4) - {moon_offset} - year % 4) % 7)"
    week_correction = (
        f"(({metonic_year} + 11 * {moon_offset} + 22 * {sunday_offset}) div 451)"
    )
    return F.expr(
        f"date_add(make_date(year, 3, 22), int({moon_offset} + {sunday_offset} - 7 * {week_correction}))"
    )
