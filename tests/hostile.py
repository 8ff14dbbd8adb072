"""A small synthetic network covering the edge cases the schemas allow, including malformed responses."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from pathlib import Path

from tallyway.operators.pages import MONTH_NAMES
from tests.support import (
    BASE_FETCH_TIME,
    chart_body,
    daily_record,
    monthly_record,
    response_body,
    write_inputs,
)

EDGE_CASE_SITE_IDS = (
    "zirbelkai",
    "Zirbelkai",
    "zirbelkai ",
    "",
    "NULL",
    'Straße, "alt"',
    "line\nbreak",
    "\U0001f6b2",
    "ｚ",
)

_EDGE_CASE_READINGS = (
    None,
    math.nan,
    math.inf,
    9999.9,
    -999.995,
    999.994,
    1.005,
    -0.125,
    -0.001,
    -5.0,
)
_EDGE_CASE_VALUES = (
    None,
    math.nan,
    -math.inf,
    0,
    0.6,
    -0.9,
    -7.5,
    2**31 - 0.5,
    2**31,
    -(2**31) - 0.5,
    -(2**31) - 1,
)
_EDGE_CASE_DATES = (
    *(
        (2012, 2, 29),
        (2011, 2, 29),
        (2012, 4, 31),
        (2012, 13, 1),
        (2012, 0, 1),
        (2012, 1, 0),
        (2012, 1, -1),
    ),
    *(
        (0, 1, 1),
        (1, 1, 1),
        (1582, 10, 10),
        (9999, 12, 31),
        (10000, 1, 1),
        (-5, 1, 1),
        (2**31 - 1, 1, 1),
    ),
    *((2001, 12, 25), (2002, 1, 1), (2002, 1, 8), (2015, 12, 31), (2016, 1, 7)),
)
_MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    '{"jscall": []}',
    response_body("x = 1;"),
    response_body("chart_data = [[1],"),
)


def write_edge_case_inputs(directory: Path) -> str:
    """Write all input tables to `directory`."""
    rng = random.Random(7)
    a, b, c, d, e, f, *_ = EDGE_CASE_SITE_IDS
    return write_inputs(
        directory,
        daily_records=_add_duplicates(rng, _generate_daily_records(rng)),
        monthly_records=_add_duplicates(rng, _generate_monthly_records(rng)),
        raw_daily=_add_duplicates(rng, _generate_daily_responses(rng)),
        raw_monthly=_add_duplicates(rng, _generate_monthly_responses(rng)),
        sites=[
            (a, "Same", "in", "out"),
            (b, "Same", None, ""),
            (d, None, "", None),
            ("no data", "x ", "a", "b"),
        ],
        site_splits=[
            *(
                (a, b, 2012),
                (a, b, 2012),
                (a, b, 2013),
                (a, c, 2012),
                (b, a, 2013),
                (c, d, 2010),
            ),
            *(
                (d, e, 2011),
                (e, e, 2012),
                (e, f, 2016),
                (f, "nobody", 2012),
                (f, c, -1),
            ),
        ],
        site_shifts=[
            *(
                (a, 2011, 2011, 5),
                (a, 2011, 2011, 5),
                (a, 2011, 2012, 2),
                (a, 2010, None, -1),
            ),
            *(
                (b, 2012, 2011, 3),
                (c, 2012, 2013, -14),
                (d, 2010, 2010, 7),
                ("nobody", 2011, None, 1),
            ),
        ],
        holiday_rules=[
            *(
                (9, "New year", 1, 1, None),
                (3, "Also new year", 1, 1, None),
                (4, "Week after", 1, 8, None),
            ),
            *(
                (5, "Leap", 2, 29, None),
                (6, "Never", 2, 30, None),
                (7, "Blank", None, None, None),
            ),
            *(
                (8, "Both", 6, 1, -2),
                (-1, "Half", 5, None, None),
                (10, "Far", None, None, 280),
                (11, "", 12, 31, None),
            ),
        ],
    )


def _add_duplicates(rng: random.Random, rows) -> list:
    rows = list(rows)
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_daily_records(rng: random.Random):
    record_ids = itertools.count(-100)
    regular_dates = [
        datetime.date(2011, 3, 1) + datetime.timedelta(offset) for offset in range(700)
    ]
    for site_index, site_id in enumerate(EDGE_CASE_SITE_IDS):
        days = [
            day
            for day in regular_dates[site_index * 20 :]
            if rng.random() < 0.98 - site_index / 10
        ]
        for day in days + list(_EDGE_CASE_DATES if site_index in (0, 3) else ()):
            for _ in range(rng.choice([1] * 12 + [2, 3, 9])):
                base_total = (
                    rng.choice([100, 101, 130, 5000])
                    if rng.random() < 0.3
                    else rng.randint(80, 120)
                )
                total = (
                    base_total
                    if rng.random() < 0.95
                    else rng.choice([None, 0, -1, -40])
                )
                directions = rng.choice(
                    [(base_total - 50, 50)] * 6
                    + [(None, 3), (0, base_total), (0, 0), (-1, 9)]
                )
                weather = [
                    rng.choice([0.0, 0.0, 2.5, 11.0] * 20 + list(_EDGE_CASE_READINGS))
                    for _ in range(6)
                ]
                offset_hours = rng.choice([0, 0, 0.25, 0.5, 1, 1.5, 30])
                yield daily_record(
                    next(record_ids),
                    site_id,
                    day,
                    total,
                    directions,
                    weather,
                    offset_hours,
                )


def _generate_monthly_records(rng: random.Random):
    record_ids = itertools.count()
    years = (
        0,
        2,
        2001,
        2002,
        2003,
        2009,
        2010,
        2011,
        2012,
        2013,
        2015,
        2016,
        2017,
        9999,
        10000,
    )
    for site_id, year, month, day_type_code in itertools.product(
        EDGE_CASE_SITE_IDS[:6], years, range(14), range(-1, 4)
    ):
        if rng.random() < (
            0.92 if 1 <= month <= 12 and 0 <= day_type_code <= 2 else 0.1
        ):
            for _ in range(rng.choice([1, 1, 1, 2])):
                adt = (
                    rng.uniform(50, 150)
                    if rng.random() < 0.97
                    else rng.choice(_EDGE_CASE_VALUES[:7])
                )
                offset_hours = rng.choice(
                    [-12, -12.01, -365 * 24 - 12, -184 * 24 - 12, -9000, -9000, 5]
                )
                yield monthly_record(
                    next(record_ids),
                    site_id,
                    year,
                    month,
                    day_type_code,
                    adt,
                    offset_hours,
                )
    for month, adt in enumerate(_EDGE_CASE_VALUES, start=1):
        yield monthly_record(next(record_ids), "limits", 2005, month, 2, adt)
    # July 2011 has 21 weekdays and 5 Saturdays, so its workday value, later used as a divisor, is 0.
    for year, day_type_code, adt in ((2011, 0, 5), (2011, 1, -21), (2012, 0, 10)):
        yield monthly_record(next(record_ids), "cancels", year, 7, day_type_code, adt)


def _random_fetch_time(rng: random.Random) -> datetime.datetime:
    return BASE_FETCH_TIME + datetime.timedelta(
        hours=rng.choice([-9000, -12, 0, 0, 0.99, 1, 5, 30])
    )


def _generate_daily_responses(rng: random.Random):
    for response_id in range(120):
        rows = [
            [
                "Mo",
                *rng.choice(
                    [
                        (4, 5, 9),
                        (0, 0, 0),
                        (5, 0, 0),
                        (None, "7", "7.9"),
                        (0.4, 0, 0),
                        (50, 50, 100),
                    ]
                ),
            ]
            + [-2.5, None, "1e1", 3, 0]
            for _ in range(rng.choice([0, 3, 28, 28, 30, 31]))
        ]
        if rows and rng.random() < 0.15:
            rows[-1] = rng.choice(
                [[], rows[-1][:8], rows[-1] + [1], rows[-1][:8] + ["k. A."]]
            )
        body = chart_body(
            [["Tag"], *rows], rng.choice([None, [], {"3": 4.5, "02": 1, "1": None}])
        )
        body = body if rng.random() < 0.85 else rng.choice(_MALFORMED_BODIES)
        year, month = rng.choice(
            [(2012, 1), (2012, 2), (2012, 3), (2013, 12), (2012, 13), (0, 1), (2020, 5)]
        )
        yield response_id, rng.choice(
            EDGE_CASE_SITE_IDS[:4]
        ), year, month, body, _random_fetch_time(rng)


def _generate_monthly_responses(rng: random.Random):
    for response_id in range(60):
        header = [
            "Monat",
            *rng.choice(
                [["2011", "2012", 2013]] * 8 + [[], [2012, "2012"], ["2012*"], [None]]
            ),
        ]
        labels = rng.sample([*MONTH_NAMES, "JAHR", "JAHR"], 9) + rng.choice(
            [[]] * 8 + [["Januar"], ["Mai"]]
        )
        rows = [
            [
                label,
                *rng.choices(
                    [100, 120.5, "90", 0, None, 0.5, -3],
                    k=rng.choice([0, 2, 3, 3, 3, 4]),
                ),
            ]
            for label in labels
        ]
        body = (
            chart_body([header, *rows])
            if rng.random() < 0.9
            else rng.choice(_MALFORMED_BODIES)
        )
        day_type_code = rng.choice(["wt", "sa", "sof"] * 5 + ["WT"])
        yield response_id, rng.choice(
            EDGE_CASE_SITE_IDS[1:3] + EDGE_CASE_SITE_IDS[6:]
        ), day_type_code, body, _random_fetch_time(rng)
