"""Fuzz tests comparing the Spark parser with Python's JSON parser on randomly corrupted responses."""

import json
import random

from tallyway.operators import pages
from tests.support import BASE_FETCH_TIME

SCRIPT = (
    '\tchart_data = [["old"]];\r\n'
    '\tchart_data = [["Tag"],["Mo",1,"2",3.5,-1e2,null,0,4,5],["Dü",0,0,0,1,1,1,1,1]];\r\n'
    '\tdays_with_snow_val = ({"val":{"1":4.5,"2":"x"},"n":[1]}).val;\n'
)
NOISE_TOKENS = [*"[]{}(),:;\"\\' \t\n-.0e", "null", "NaN", "]]", "[[", "\U0001f6b2"]


def corrupt(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2])):
        pos = rng.choice(
            [rng.randrange(len(text)), rng.randrange(16), len(text) - rng.randrange(12)]
        )
        text = (
            text[:pos]
            + rng.choice(["", *rng.sample(NOISE_TOKENS, 2)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def generate_corrupted_body(rng: random.Random) -> str:
    """Build a valid response and corrupt one of its three layers: script, wrapper or body."""
    layer = rng.choice(["script", "script", "wrapper", "body"])
    wrapper = json.dumps(
        {"val": corrupt(SCRIPT, rng) if layer == "script" else SCRIPT},
        ensure_ascii=False,
    )
    call = f"eval(({corrupt(wrapper, rng) if layer == 'wrapper' else wrapper}).val)"
    body = json.dumps({"jscall": [call, "x"]}, ensure_ascii=False)
    return corrupt(body, rng) if layer == "body" else body


def read_json(text: str | None, *path):
    """Parse `text` as strict JSON and return the value at `path`, or None if parsing or lookup fails."""
    try:
        value = json.loads(text, parse_constant=int)
        for key in path:
            value = value[key]
    except (ValueError, LookupError, TypeError):
        return None
    return value


def reference_unwrap(body: str) -> tuple:
    call = str(read_json(body, "jscall", 0))
    script = read_json(call.partition("((")[2][:-6], "val")
    if not isinstance(script, str):
        return "bad_json", None, None
    lines = script.translate({ord("\r"): None, ord("\t"): None}).split("\n")[::-1]
    matrix_line, snow_line = (
        next((line for line in lines if line.startswith(name)), "")
        for name in (pages.MATRIX_VARIABLE, pages.SNOW_VARIABLE)
    )
    matrix_json = "".join(matrix_line.partition("[[")[1:])[:-1]
    if not all(isinstance(row, list) for row in read_json(matrix_json) or [None]):
        return "no_matrix", None, None
    return (
        "ok",
        matrix_json,
        snow_line.partition("(")[2][:-6] if "(" in snow_line else None,
    )


def reference_snow_lookup(day: int, snow_json: str | None) -> float | None:
    lookup = read_json(snow_json, "val")
    entry = lookup.get(str(day), 0) if isinstance(lookup, dict) else 0
    return entry if isinstance(entry, (int, float)) else None


def test_parsing_corrupted_responses_matches_strict_reference_parser(table):
    rng = random.Random(8)
    bodies = [generate_corrupted_body(rng) for _ in range(20_000)]
    responses_df = table(
        "raw_daily",
        [
            (response_id, "a", 2012, 1, body, BASE_FETCH_TIME)
            for response_id, body in enumerate(bodies)
        ],
    )

    for row in pages.unwrap_pages(responses_df).collect():
        assert (row.status, row.matrix_json, row.snow_json) == reference_unwrap(
            row.body
        ), row.body
    for record in pages.extract_daily(pages.screen_daily_pages(responses_df)).collect():
        snow_json = reference_unwrap(bodies[record.response_id])[2]
        assert record.snow == reference_snow_lookup(record.day, snow_json), snow_json
