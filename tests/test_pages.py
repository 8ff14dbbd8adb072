"""Tests for page parsing, validation and extraction. All responses, including corrupted ones, are synthetic."""

import json

import pytest

from tallyway.operators import pages
from tests.support import BASE_FETCH_TIME, assert_same_rows, chart_body, response_body

HEADER = ["Tag", "R1", "R2", "Summe", "Min", "7h", "19h", "Max", "Regen"]
VALID_DAY = ["Mo", 1, 2, 3, 0, 0, 0, 0, 0]
EMPTY_DAY = ["", 0, "0", 0.0, None, None, None, None, None]
VALID_BODY = response_body("chart_data = [[1]];")


def make_jscall_body(wrapper: str) -> str:
    return json.dumps({"jscall": [f"eval(({wrapper}).val)"]})


UNWRAP_CASES = {
    "null body": (None, "bad_json", None, None),
    "empty body": ("", "bad_json", None, None),
    "html": ("<html>", "bad_json", None, None),
    "cut off": (VALID_BODY[:-1], "bad_json", None, None),
    "text after the body": (VALID_BODY + " x", "bad_json", None, None),
    "two bodies": (VALID_BODY + "," + VALID_BODY, "bad_json", None, None),
    "body in a list": (f"[{VALID_BODY}]", "bad_json", None, None),
    "single quotes": (
        VALID_BODY.replace('"jscall"', "'jscall'"),
        "bad_json",
        None,
        None,
    ),
    "wrong case": (VALID_BODY.replace("jscall", "JSCALL"), "bad_json", None, None),
    "no call": ('{"jscall": []}', "bad_json", None, None),
    "call is no list": (
        json.dumps({"jscall": json.loads(VALID_BODY)["jscall"][0]}),
        "bad_json",
        None,
        None,
    ),
    "call is a number": ('{"jscall": [5]}', "bad_json", None, None),
    "no brackets": (VALID_BODY.replace("eval((", ""), "bad_json", None, None),
    "script is a number": (make_jscall_body('{"val": 5}'), "bad_json", None, None),
    "script is null": (make_jscall_body('{"val": null}'), "bad_json", None, None),
    "text after the wrapper": (
        make_jscall_body('{"val": ""}}'),
        "bad_json",
        None,
        None,
    ),
    "empty script": (make_jscall_body('{"val": ""}'), "no_matrix", None, None),
    "indented matrix": (response_body(" chart_data = [[1]];"), "no_matrix", None, None),
    "no semicolon": (response_body("chart_data = [[1]]"), "no_matrix", None, None),
    "blank after semicolon": (
        response_body("chart_data = [[1]]; "),
        "no_matrix",
        None,
        None,
    ),
    "bracket too many": (
        response_body("chart_data = [[1]]];"),
        "no_matrix",
        None,
        None,
    ),
    "row is a number": (
        response_body("chart_data = [[1],2];"),
        "no_matrix",
        None,
        None,
    ),
    "row is null": (response_body("chart_data = [[1],null];"), "no_matrix", None, None),
    "last line broken": (
        response_body("chart_data = [[1]];", "chart_data_x = 1;"),
        "no_matrix",
        None,
        None,
    ),
    "snow without matrix": (
        response_body("days_with_snow_val = ({}).val;"),
        "no_matrix",
        None,
        None,
    ),
    "blanks around the body": (f" {VALID_BODY}\n", "ok", "[[1]]", None),
    "first line, no line end": (
        make_jscall_body('{"val": "chart_data=[[]]!"}'),
        "ok",
        "[[]]",
        None,
    ),
    "last line wins": (
        response_body(
            "chart_data = [[1]];",
            "chart_\tdata = [[2], [3]] ;",
            "// chart_data = [[4]];",
        ),
        *("ok", "[[2], [3]] ", None),
    ),
    "long script": (
        response_body(*["x = 1;"] * 50_000, "chart_data = [[1]];"),
        "ok",
        "[[1]]",
        None,
    ),
    "snow is unchecked": (
        response_body("chart_data = [[1]];", "days_with_snow_val(ä?).val;"),
        "ok",
        "[[1]]",
        "ä?",
    ),
    "snow too short": (
        response_body("chart_data = [[1]];", "days_with_snow_val = (1);"),
        "ok",
        "[[1]]",
        "",
    ),
    "snow without bracket": (
        response_body("chart_data = [[1]];", "days_with_snow_val = 1;"),
        "ok",
        "[[1]]",
        None,
    ),
}

FEBRUARY_ROW_CASES = {
    "header alone": ([], None),
    "leap day": ([VALID_DAY] * 29, None),
    "padding": ([VALID_DAY] * 29 + [EMPTY_DAY] * 3, None),
    "any label": ([[{"a": 1}, *VALID_DAY[1:]]], None),
    "quoted numbers": ([["Mo", "1", "-0.5", "1E+2", None, 0, 0, 0, 0]], None),
    "a day too many": ([VALID_DAY] * 30, "bad_row"),
    "null is not zero": (
        [VALID_DAY] * 29 + [["", 0, None, 0, 0, 0, 0, 0, 0]],
        "bad_row",
    ),
    "short padding": ([VALID_DAY] * 29 + [EMPTY_DAY[:4]], "bad_row"),
    "short row": ([VALID_DAY[:8]], "bad_row"),
    "long row": ([VALID_DAY + [1]], "bad_row"),
    "empty row": ([[]], "bad_row"),
    **{
        f"cell {cell!r}": ([VALID_DAY[:8] + [cell]], "bad_row")
        for cell in (
            "",
            " 1",
            "1\n",
            "1,5",
            "+1",
            "01",
            "1.",
            ".5",
            "NaN",
            "1d",
            "null",
            "٣",
            True,
            [1],
            {},
        )
    },
}

MONTHLY_MATRIX_CASES = {
    "no years": ([[], ["Mai", "text"]], None),
    "ragged rows": (
        [["M", 2011, "2012"], ["Mai"], ["Juni", 1, 2, "surplus text"]],
        None,
    ),
    "yearly rows hold anything": ([["M", 2011], ["JAHR", "text"], ["JAHR", 1]], None),
    **{
        f"year {year!r}": ([["M", year]], "bad_row")
        for year in (None, 999, 10000, "2012*", " 2012", 2012.5, "1e999")
    },
    "year twice": ([["M", 2012, "2012"]], "bad_row"),
    "month twice": ([["M", 2012], ["Mai", 1], ["Mai"]], "bad_row"),
    **{
        f"label {label!r}": ([["M", 2012], [label, 1]], "bad_row")
        for label in ("Januar", "mai", "Mai ", "März", "Jahr", None, 5)
    },
    "empty row": ([["M", 2012], []], "bad_row"),
    "text under a year": ([["M", 2012], ["Mai", "k. A."]], "bad_row"),
}


def test_unwrap_pages_returns_status_and_json_payloads(table):
    responses_df = table(
        "raw_daily",
        [
            (0, case, 2012, 1, row[0], BASE_FETCH_TIME)
            for case, row in UNWRAP_CASES.items()
        ],
    )
    actual_rows = (
        pages.unwrap_pages(responses_df)
        .select("site_id", "status", "matrix_json", "snow_json")
        .collect()
    )
    assert {row[0]: row[1:] for row in actual_rows} == {
        case: row[1:] for case, row in UNWRAP_CASES.items()
    }


def test_daily_page_validation_assigns_reject_reasons(table):
    responses = [
        (0, case, 2012, 2, chart_body([[], *rows]), BASE_FETCH_TIME)
        for case, (rows, _) in FEBRUARY_ROW_CASES.items()
    ]
    actual_df = pages.screen_daily_pages(table("raw_daily", responses)).select(
        "site_id", "reason"
    )
    assert dict(actual_df.collect()) == {
        case: reason for case, (_, reason) in FEBRUARY_ROW_CASES.items()
    }


@pytest.mark.parametrize("year, month", [(2012, 13), (0, 1), (2**31 - 1, 1)])
def test_invalid_month_accepts_only_empty_days(table, year, month):
    responses = [
        (i, "a", year, month, chart_body([HEADER, row]), BASE_FETCH_TIME)
        for i, row in enumerate([EMPTY_DAY, VALID_DAY])
    ]
    actual_df = pages.screen_daily_pages(table("raw_daily", responses)).select(
        "response_id", "reason"
    )
    assert_same_rows(actual_df, [(0, None), (1, "bad_row")])


def test_monthly_page_validation_assigns_reject_reasons(table):
    responses = [
        (0, case, "wt", chart_body(matrix), BASE_FETCH_TIME)
        for case, (matrix, _) in MONTHLY_MATRIX_CASES.items()
    ]
    responses += [
        (0, "unknown code", "WT", chart_body([["M"]]), BASE_FETCH_TIME),
        (0, "both wrong", "x", "", BASE_FETCH_TIME),
    ]
    expected = {case: reason for case, (_, reason) in MONTHLY_MATRIX_CASES.items()}
    actual_df = pages.screen_monthly_pages(table("raw_monthly", responses)).select(
        "site_id", "reason"
    )
    assert dict(actual_df.collect()) == expected | {
        "unknown code": "bad_row",
        "both wrong": "bad_json",
    }


def test_extract_daily_numbers_days_by_position_and_drops_only_empty_days(table):
    rows = [
        ["So", 100, 120, 220, -2.5, -1.0, 1.5, 3.0, 0.4],
        EMPTY_DAY,
        ["Di", "80", -70.9, 2**53 + 1, -6, -5, -2, -1, None],
        ["Mi", 0.4, 0, 0, 1, 2, 3, 4, 0],
        ["Do", None, 0, "1e2", 1, 2, 3, 4, 0],
    ]
    body = chart_body([HEADER, *rows], snow={"3": 4.5, "01": 9, "4": None, "5": "deep"})
    assert_same_rows(
        pages.extract_daily(
            pages.screen_daily_pages(
                table("raw_daily", [(7, "a", 2012, 1, body, BASE_FETCH_TIME)])
            )
        ),
        [
            (
                7,
                2012,
                1,
                1,
                "a",
                100,
                120,
                220,
                0.4,
                0.0,
                -2.5,
                3.0,
                -1.0,
                1.5,
                BASE_FETCH_TIME,
            ),
            (
                7,
                2012,
                1,
                3,
                "a",
                80,
                -70,
                2**53 + 1,
                None,
                4.5,
                -6.0,
                -1.0,
                -5.0,
                -2.0,
                BASE_FETCH_TIME,
            ),
            (
                7,
                2012,
                1,
                4,
                "a",
                0,
                0,
                0,
                0.0,
                None,
                1.0,
                4.0,
                2.0,
                3.0,
                BASE_FETCH_TIME,
            ),
            (
                7,
                2012,
                1,
                5,
                "a",
                None,
                0,
                100,
                0.0,
                None,
                1.0,
                4.0,
                2.0,
                3.0,
                BASE_FETCH_TIME,
            ),
        ],
    )


def test_snow_defaults_to_zero_when_lookup_is_missing_or_malformed(table):
    matrix_line = f"chart_data = {json.dumps([HEADER, VALID_DAY])};"
    invalid_lookups = (
        '{"val": []}',
        '{"val": [1, 2]}',
        '{"val": {"1": 5}',
        '{"val": {"1": 5}} x',
        '{"other": {"1": 5}}',
    )
    bodies = [
        response_body(matrix_line),
        *(
            response_body(matrix_line, f"days_with_snow_val = ({x}).val;")
            for x in invalid_lookups
        ),
    ]
    validated_df = pages.screen_daily_pages(
        table(
            "raw_daily", [(0, "a", 2012, 1, body, BASE_FETCH_TIME) for body in bodies]
        )
    )
    assert_same_rows(
        pages.extract_daily(validated_df).select("snow"), [(0.0,)] * len(bodies)
    )


def test_extract_monthly_unpivots_matrix(table):
    matrix = [
        ["Monat", "2011", 2012],
        ["JAHR", 5, 4],
        ["Jänner", "403.5", None],
        ["Dezember", 0, 3, 9],
        ["März", 7],
    ]
    validated_df = pages.screen_monthly_pages(
        table("raw_monthly", [(1, "a", "sa", chart_body(matrix), BASE_FETCH_TIME)])
    )
    cells = [
        (2011, 1, 403.5),
        (2012, 1, None),
        (2011, 12, 0.0),
        (2012, 12, 3.0),
        (2011, 3, 7.0),
    ]
    expected = [
        (1, year, month, "a", 1, adt, BASE_FETCH_TIME) for year, month, adt in cells
    ]
    assert_same_rows(pages.extract_monthly(validated_df), expected)
