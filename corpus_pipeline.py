"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes a session, the previous stage's output and the input directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.

All stages process texts of any length in full and return an empty result for an empty corpus. All
but the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.mixing import cycled_weights, plan_source_mix, build_mixed_documents
from tallyway.llm.packing import pack_sequences
from tallyway.llm.quality import drop_low_quality
from tallyway.llm.queries import (
    END_TOKEN_ID,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    tokenizer_path,
)
from tallyway.llm.simhash import drop_near_duplicates
from tallyway.llm.substrings import drop_repeated_substrings
from tallyway.session import build_session, new_scratch_path
from tallyway.sources.tables import table_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts are dropped. A null id, language or source is treated as a regular value, and
    duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest id in each group.

    Null ids sort last, and duplicate rows collapse to one. All texts without words, including nulls,
    form a single group. Different texts that share an id are treated as separate documents.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 20 or more words, dropping documents that lose all words.

    Null ids sort last. Null, empty and shorter texts are unchanged. Duplicate rows count as one
    document and are not deduplicated against each other.
    """
    return _refresh_n_chars(drop_repeated_substrings(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights.

    A document may be dropped, truncated, or emitted up to three times with the same id. Texts without
    words are dropped. The null source is assigned its weight last, and duplicate rows count as separate documents.
    """
    return _refresh_n_chars(
        build_mixed_documents(
            docs, plan_source_mix(docs, cycled_weights(*SOURCE_WEIGHTS))
        )
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 token ids.

    Documents are ordered by a pseudorandom `position`, which spreads out the copies created by upsampling.
    Every row is packed regardless of its id, and a null or empty text yields only the end token.
    """
    return pack_sequences(
        docs, tokenizer_path(PACKING_TOKENIZER), END_TOKEN_ID, shuffled=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage writes `NAME.parquet` to `output_dir`, which defaults to a new directory on shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(output_dir, name))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the result of each stage is stored")
    given = parser.parse_args()
    run(build_session(), given.input_dir, given.output_dir)
