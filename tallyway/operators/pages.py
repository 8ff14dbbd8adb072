"""Parse stored chart responses into records.

A response is JSON containing a JavaScript call, which wraps JSON containing a script. The script's `chart_data`
line holds the data matrix. Responses go through three steps, none of which shuffles or leaves the JVM:

    unwrap_pages -> screen_*_pages -> extract_* (accepted) or rejected_pages

All steps support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.dates import days_in_month
from tallyway.functions.day_types import request_code_to_day_code
from tallyway.functions.text import (
    is_json_number,
    extract_last_prefixed_line,
    parse_json,
    label_to_index,
    strip_wrapper,
)
from tallyway.sources.schemas import COUNT_COLUMNS, WEATHER_COLUMNS

OK = "ok"
BAD_JSON = "bad_json"
NO_MATRIX = "no_matrix"
BAD_ROW = "bad_row"
REJECT_REASONS = (BAD_JSON, NO_MATRIX, BAD_ROW)

# The publisher's page format: delimiters around each JSON payload, script variable names, the cells
# of a daily row, and the labels of monthly rows.
CALL_DELIMITERS = ("((", ").val)")
MATRIX_DELIMITERS = ("[[", ";")
SNOW_DELIMITERS = ("(", ").val;")
MATRIX_VARIABLE = "chart_data"
SNOW_VARIABLE = "days_with_snow_val"
DAILY_CELLS = (
    "label",
    "dir1",
    "dir2",
    "total",
    "temp_min",
    "temp_7",
    "temp_19",
    "temp_max",
    "rain",
)
MONTH_NAMES = (
    "Jänner",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
YEAR_ROW = "JAHR"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`, since a response may be delivered more than once."""
    return responses.dropDuplicates(["response_id"])


def unwrap_pages(responses: DataFrame) -> DataFrame:
    """Add `status`, plus `matrix_json`, the parsed `matrix` and `snow_json`, which are null unless it is 'ok'."""
    call = F.get(
        parse_json(F.col("body"), "struct<jscall: array<string>>")["jscall"], 0
    )
    script = parse_json(
        strip_wrapper(F.col("call"), *CALL_DELIMITERS), "struct<val: variant>"
    )["val"]
    lines = F.expr(r"""
        CASE WHEN schema_of_variant(script) = 'STRING'
             THEN concat('\n', replace(replace(string(script), '\r'), '\t')) END""")
    matrix_json = F.concat(
        F.lit(MATRIX_DELIMITERS[0]),
        strip_wrapper(F.col("matrix_line"), *MATRIX_DELIMITERS),
    )
    status = F.expr(f"""
        CASE WHEN lines IS NULL THEN '{BAD_JSON}'
             WHEN forall(matrix, row -> row IS NOT NULL) THEN '{OK}'
             ELSE '{NO_MATRIX}' END""")
    is_ok = F.col("status") == OK
    return (
        responses.withColumn("call", call)
        .withColumn("script", script)
        .withColumn("lines", lines)
        .withColumns(
            {
                "matrix_line": extract_last_prefixed_line(
                    F.col("lines"), MATRIX_VARIABLE
                ),
                "snow_line": extract_last_prefixed_line(F.col("lines"), SNOW_VARIABLE),
            }
        )
        .withColumn("matrix_json", matrix_json)
        .withColumn("matrix", parse_json(F.col("matrix_json"), "array<array<string>>"))
        .withColumn("status", _pushdown_barrier(status))
        .select(
            *responses.columns,
            "status",
            F.when(is_ok, F.col("matrix_json")).alias("matrix_json"),
            F.when(is_ok, F.col("matrix")).alias("matrix"),
            F.when(is_ok, strip_wrapper(F.col("snow_line"), *SNOW_DELIMITERS)).alias(
                "snow_json"
            ),
        )
    )


def screen_daily_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate daily responses, adding a rejection `reason` that is null for accepted pages.

    A page is rejected if any row has the wrong number of cells, a non-numeric value, or counts for
    a day past the end of the month. All-zero padding rows after the end of the month are allowed.
    """
    day_rows = _drop_first(F.col("matrix"))
    malformed = F.exists(
        day_rows,
        lambda row: (F.size(row) != len(DAILY_CELLS))
        | _has_non_numeric(_drop_first(row)),
    )
    padding_rows = F.slice(day_rows, days_in_month() + 1, F.size("matrix"))
    has_extra_days = F.exists(padding_rows, lambda row: ~_is_empty_day(row))
    return _validate_pages(responses, malformed | has_extra_days)


def screen_monthly_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate monthly responses, adding a rejection `reason` that is null for accepted pages.

    A page is rejected if its request code, a year or a row label is invalid, a year or month is duplicated,
    or a month row has a non-numeric value in a year column. Rows may be shorter or longer than the header.
    """
    header = _drop_first(F.get("matrix", 0))
    years = F.transform(header, lambda cell: cell.try_cast("double"))
    month_rows = _month_rows()
    labels = F.transform(month_rows, lambda row: F.get(row, 0))
    is_invalid = (
        request_code_to_day_code().isNull()
        | _has_non_numeric(header)
        | F.exists(
            years,
            lambda year: year.isNull() | ~year.between(1000, 9999) | (year % 1 != 0),
        )
        | (F.size(F.array_except(labels, F.lit(list(MONTH_NAMES)))) > 0)
        | _has_duplicates(years)
        | _has_duplicates(labels)
        | F.exists(
            month_rows, lambda row: _has_non_numeric(F.slice(row, 2, F.size(header)))
        )
    )
    return _validate_pages(responses, is_invalid)


def rejected_pages(screened: DataFrame) -> DataFrame:
    """Return the rejected responses with their original columns and rejection `reason`."""
    return screened.filter("reason IS NOT NULL").drop("matrix", "snow_json")


def extract_daily(screened: DataFrame) -> DataFrame:
    """Extract one record per non-empty day of each accepted page. `day` is the row's position, not its label."""
    days = (
        screened.filter("reason IS NULL")
        .withColumn(
            "snow_by_day",
            parse_json(F.col("snow_json"), "struct<val: map<string, string>>")["val"],
        )
        .selectExpr("*", "posexplode(matrix) AS (day, cells)")
        .filter("day > 0")
    )
    exprs = {
        name: f"cells[{position}]" for position, name in enumerate(DAILY_CELLS)
    } | {"snow": "snow"}
    return attach_snow(drop_empty_days(days)).selectExpr(
        "response_id",
        "year",
        "month",
        "day",
        "site_id",
        # Cast integers directly to preserve precision; only fractional values are truncated via double.
        *(
            f"coalesce(try_cast({exprs[name]} AS bigint), try_cast(double({exprs[name]}) AS bigint)) AS {name}"
            for name in COUNT_COLUMNS
        ),
        *(f"double({exprs[name]}) AS {name}" for name in WEATHER_COLUMNS),
        "fetched_at",
    )


def drop_empty_days(days: DataFrame) -> DataFrame:
    """Drop rows whose `cells` contain 0 for both directions and the total."""
    return days.filter(~_is_empty_day(F.col("cells")))


def attach_snow(days: DataFrame) -> DataFrame:
    """Add `snow` from the `snow_by_day` map: 0 if the day has no entry, null if the entry is not numeric."""
    entry = F.expr("try_element_at(snow_by_day, string(day))")
    has_entry = F.expr("map_contains_key(snow_by_day, string(day))")
    depth = F.when(is_json_number(entry), entry.cast("double"))
    return days.withColumn("snow", F.when(has_entry, depth).otherwise(0.0))


def extract_monthly(screened: DataFrame) -> DataFrame:
    """Unpivot each accepted page into one record per month row and year column, keeping zeros and nulls."""
    return (
        screened.filter("reason IS NULL")
        .withColumns(
            {"header": F.get("matrix", 0), "day_code": request_code_to_day_code()}
        )
        .withColumn("cells", F.explode(_month_rows()))
        .withColumn("month", label_to_index("cells[0]", MONTH_NAMES) + 1)
        .selectExpr("*", "posexplode(cells) AS (position, cell)")
        .filter("position > 0 AND position < size(header)")
        .selectExpr(
            "response_id",
            "int(double(header[position])) AS year",
            "month",
            "site_id",
            "day_code",
            "double(cell) AS adt",
            "fetched_at",
        )
    )


@dataclass(frozen=True)
class PageKind:
    """A page type (daily or monthly), with its two input tables and its validation and extraction functions."""

    name: str
    responses: str
    records: str
    screen: Callable[[DataFrame], DataFrame]
    extract: Callable[[DataFrame], DataFrame]


DAILY_PAGES = PageKind(
    "daily", "raw_daily", "daily_records", screen_daily_pages, extract_daily
)
MONTHLY_PAGES = PageKind(
    "monthly", "raw_monthly", "monthly_records", screen_monthly_pages, extract_monthly
)
PAGE_KINDS = (DAILY_PAGES, MONTHLY_PAGES)


def _validate_pages(responses: DataFrame, has_bad_row: Column) -> DataFrame:
    reason = F.when(F.col("status") != OK, F.col("status")).when(has_bad_row, BAD_ROW)
    return unwrap_pages(responses).select(
        *responses.columns,
        "matrix",
        "snow_json",
        _pushdown_barrier(reason).alias("reason"),
    )


def _pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through this column, since pushed-down filters would repeat all the parsing."""
    return F.explode(F.array(column))


def _drop_first(cells: Column) -> Column:
    return F.slice(cells, 2, F.size(cells))


def _has_non_numeric(cells: Column) -> Column:
    return F.exists(cells, lambda cell: cell.isNotNull() & ~is_json_number(cell))


def _has_duplicates(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def _is_empty_day(cells: Column) -> Column:
    dir1, dir2, total = (
        F.get(cells, DAILY_CELLS.index(name)).try_cast("double")
        for name in COUNT_COLUMNS
    )
    return dir1.eqNullSafe(0) & dir2.eqNullSafe(0) & total.eqNullSafe(0)


def _month_rows() -> Column:
    return F.filter(
        _drop_first(F.col("matrix")), lambda row: ~F.get(row, 0).eqNullSafe(YEAR_ROW)
    )
