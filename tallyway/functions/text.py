"""Column expressions for untrusted text: strict JSON parsing, extraction from scripts and label encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number grammar of RFC 8259.
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# Accept only standard JSON and lift the string length limit.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` as exactly one JSON value matching `schema`, returning null otherwise.

    `from_json` ignores trailing content after the first value. Parsing `[text,null]` instead forces
    it to consume the entire input.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed),
        lambda values: (F.size(values) == 2) & F.get(values, 1).isNull(),
    )
    return F.get(F.get(validated, 0), 0)


def is_json_number(text: Column) -> Column:
    """Check whether all of `text` is a JSON number. Null input returns null."""
    return text.rlike(_JSON_NUMBER_PATTERN)


def strip_wrapper(text: Column, prefix: str, suffix: str) -> Column:
    """Return the text after the first `prefix`, minus the last `len(suffix)` characters; null without `prefix`."""
    prefix_pos = F.instr(text, prefix)
    content_length = F.length(text) - prefix_pos - (len(prefix) + len(suffix) - 1)
    return F.when(
        prefix_pos > 0, F.substring(text, prefix_pos + len(prefix), content_length)
    )


def extract_last_prefixed_line(lines: Column, prefix: str) -> Column:
    """Return the last line starting with `prefix`, without the prefix, or null if no line matches.

    Every line in `lines`, including the first, must be preceded by a newline.
    """
    delimiter = "\n" + prefix
    return F.when(
        lines.contains(delimiter),
        F.substring_index(F.substring_index(lines, delimiter, -1), "\n", 1),
    )


def label_to_index(label_sql: str, labels: Sequence[str]) -> Column:
    """Map the SQL expression `label_sql` to its zero-based index in `labels`, or null if not found."""
    cases = " ".join(
        f"WHEN '{label}' THEN {index}" for index, label in enumerate(labels)
    )
    return F.expr(f"CASE {label_sql} {cases} END")


def index_to_label(index_sql: str, labels: Sequence[str]) -> Column:
    """Look up the label at the zero-based index given by the SQL expression `index_sql`; null if out of range."""
    cases = " ".join(
        f"WHEN {index} THEN '{label}'" for index, label in enumerate(labels)
    )
    return F.expr(f"CASE {index_sql} {cases} END")
