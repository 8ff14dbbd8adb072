"""Day types and their mappings to the publisher's codes.

`workday` covers Monday to Saturday and overlaps `mon_fri` and `sat`, so never sum across day types.
"""

from __future__ import annotations

from pyspark.sql import Column

from tallyway.functions.text import index_to_label, label_to_index

MON_FRI = "mon_fri"
SAT = "sat"
SUN_HOLIDAY = "sun_holiday"
WORKDAY = "workday"

# Calendar day types and the codes used to request their pages, both indexed by day code.
CALENDAR_TYPES = (MON_FRI, SAT, SUN_HOLIDAY)
REQUEST_CODES = ("wt", "sa", "sof")

# Sort order used in reports.
DAY_TYPES = (*CALENDAR_TYPES, WORKDAY)


def day_code_to_day_type() -> Column:
    """Map `day_code` to its day type, or null if the code is unknown."""
    return index_to_label("day_code", CALENDAR_TYPES)


def day_code_to_request_code() -> Column:
    """Map `day_code` to its request code, or null if the code is unknown."""
    return index_to_label("day_code", REQUEST_CODES)


def request_code_to_day_code() -> Column:
    """Map `request_code` to its day code, or null if the code is unknown."""
    return label_to_index("request_code", REQUEST_CODES)


def day_type_order() -> Column:
    """Return the zero-based sort key of `day_type` for reports."""
    return label_to_index("day_type", DAY_TYPES)
