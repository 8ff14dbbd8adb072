"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame

from tallyway.llm.definitions import sql_definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de ki lo mu ran sel tor vin zu ña ük éa".split()
# The operators' intermediate and output column names, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row document number cell ahead salt count size offset group vector place key range rest part block
    score slot shard fingerprint removed n_tokens variant kept copy flood ticket a.b c`d
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate multiline text with sentences of synthetic words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        word = word.capitalize() if position % 9 == 0 else word
        words.append(
            word
            + (".\n" if position % 36 == 35 else ". " if position % 9 == 8 else " ")
        )
    return "".join(words).rstrip()


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows, filling in the other columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    lengths = [None if row[1] is None else len(row[1]) for row in padded_rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_SCHEMA.names, (*row, n)))
            for row, n in zip(padded_rows, lengths)
        ],
        DOCUMENTS_SCHEMA,
    )


def write_corpus(
    directory: Path, rows: Iterable[Sequence], labels=(), embeddings=()
) -> str:
    """Write the input tables as Parquet. `labels` are (doc_id, toxic) and `embeddings` are (vec_id, embedding)."""
    pq.write_table(make_documents_table(rows), directory / "documents.parquet")
    for name, table_rows, fields in (
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        (
            "embeddings",
            embeddings,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in table_rows], pa.schema(fields)
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_input_rows(
    input_dir: str, name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of an input table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql_definition(name)))


def spark_xxhash64(*values: str | np.integer) -> int:
    """Compute the same hash as Spark's `xxhash64` for strings and NumPy integers."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), state
        )
    return state - (state >> 63 << 64)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


SHARED_PASSAGE = generate_text(900, 60)
# Covers nulls in every column; empty, blank and very long texts; and duplicate texts, IDs and rows.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (2, generate_text(1), "en", "web"),
    (3, None, "en", "web"),
    (4, "", None, None),
    (5, " \t\n\x0b\x0c\r ", "de", None),
    (6, "One", None, "web"),
    (7, "  TWO Wörter\n", "de", "books"),
    (
        8,
        "no\u00a0break\u2003here \x1c \x00 ÄÖ ▁ 日本語。 😀  <s> \n\n<|endoftext|> it's  ",
        "ja",
        "books",
    ),
    (9, generate_text(9, 30_000) + " " + SHARED_PASSAGE, "en", "books"),
    (10, f"{generate_text(10)} {SHARED_PASSAGE}\t{generate_text(11)}", "en", "web"),
    (11, "again " * 300, "en", "é"),
    (12, "x" * 20_000, "en", "Web"),
    (13, generate_text(13), "en", "web"),
    (13, generate_text(13), "en", "web"),
    (14, generate_text(14), "en", "web"),
    (14, generate_text(15), "fr", "web"),
    (None, generate_text(16), "en", "web"),
    (None, generate_text(1), "en", None),
    (None, None, None, None),
    (-(2**63), generate_text(17), "en", "web"),
    (2**63 - 1, f"{SHARED_PASSAGE} {SHARED_PASSAGE}", "en", "web"),
]
