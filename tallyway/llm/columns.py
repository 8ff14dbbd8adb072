"""Column expressions over a corpus, from built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """The column `text`, with the empty string for null."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text. To the JVM, `\\s` means the six ASCII white-space characters and no others."""
    return F.array_remove(F.split(text, r"\s"), "")


def document_identity(*labels: str) -> Column:
    """What tells documents apart even where ids are null or shared. Repeated rows have the same identity.

    It is a struct, so that joins and groupings take its null fields as equal.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *labels)


def in_fold(folds: int, remainder: int) -> Column:
    """Whether the CRC-32 of `doc_id`, written out, leaves this remainder. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(remainder)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `rows` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def total_text_bytes(documents: DataFrame) -> int:
    """The UTF-8 bytes of all texts, from which operators size their shuffles."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
