"""Tests that hot keys and high-cardinality sources are distributed across tasks without losing data."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyway.llm import skew
from tallyway.llm.columns import document_identity
from tallyway.llm.mixing import cycled_weights, plan_source_mix, build_mixed_documents
from tallyway.llm.packing import pack_sequences
from tallyway.llm.queries import END_TOKEN_ID, PACKING_TOKENIZER, tokenizer_path
from tallyway.llm.sharding import Topology, assign_shards
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_text
from tests.llm.test_mixing import compute_target_sizes
from tests.support import assert_same_rows

ROWS = (
    [(i, generate_text(i, 20)) for i in range(100)]
    + [(500, generate_text(500, 20))] * 300
    + [(None, None)] * 60
    + [(7, "few")] * 3
)


@pytest.fixture(autouse=True)
def small_floods(monkeypatch):
    monkeypatch.setattr(skew, "FLOOD_ROWS", 50)


def test_only_hot_key_rows_are_numbered(corpus):
    documents = corpus(ROWS).select(
        "*", *(F.lit("other").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )
    numbered = skew.with_hot_key_row_numbers(documents, "nth", document_identity())
    row_numbers = defaultdict(list)
    assert numbered.dtypes == [*documents.dtypes, ("nth", "bigint")]
    for row in numbered.collect():
        row_numbers[row.doc_id].append(row.nth)
    assert sorted(row_numbers.pop(500)) == list(range(300))
    assert sorted(row_numbers.pop(None)) == list(range(60))
    assert sum(row_numbers.values(), []) == [None] * 103


def test_hot_key_rows_spread_across_shard_without_slot_gaps(corpus):
    assignments = assign_shards(corpus(ROWS), Topology.regular(1)).collect()
    assert sorted(row.slot for row in assignments) == list(range(len(ROWS)))
    hot_key_slots = [row.slot for row in assignments if row.doc_id == 500]
    assert max(hot_key_slots) - min(hot_key_slots) > 0.9 * len(ROWS)
    assert_same_rows(
        assign_shards(corpus(ROWS[::-1]).repartition(5), Topology.regular(1)),
        assignments,
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_all_hot_key_rows_are_packed_across_multiple_ranges(corpus, shuffled):
    path = tokenizer_path(PACKING_TOKENIZER)
    sequences = pack_sequences(
        corpus(ROWS), path, END_TOKEN_ID, 128, run_bytes=4096, shuffled=shuffled
    )
    pieces = sequences.select(
        F.shiftright("sequence_id", 48).alias("range"), F.inline("pieces")
    )
    first_pieces = pieces.filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in ROWS
    )
    assert (
        max(
            Counter(
                piece.range for piece in first_pieces if piece.doc_id == 500
            ).values()
        )
        < 60
    )


def test_hot_key_rows_are_mixed_as_separate_documents(corpus):
    documents = corpus(ROWS)
    mix = plan_source_mix(documents, F.lit(1.0), block_words=16)
    assert_same_rows(
        build_mixed_documents(documents, mix), documents.filter("text IS NOT NULL")
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = session.range(1000).selectExpr("nullif(id * 7 % 1000, 999) AS value")
    numbered = skew.with_row_numbers(values, "number", F.asc_nulls_last("value"))
    assert_same_rows(numbered, [*((value, value) for value in range(999)), (None, 999)])


def test_targets_for_many_skewed_sources_match_iterative_redistribution(corpus):
    sizes = Counter({f"host-{i}": 2000 // (i + 1) for i in range(500)})
    documents = corpus(
        [
            (i, "word " * size, "en", source)
            for i, (source, size) in enumerate(sizes.items())
        ]
    )
    allocations = plan_source_mix(documents, cycled_weights(5, 2, 1)).ledger
    assert dict(
        allocations.select("document.source", "target").collect()
    ) == pytest.approx(compute_target_sizes(sizes))
