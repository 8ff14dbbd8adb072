"""Tests for source mixing: target sizes against iterative redistribution, and sampled blocks against the input texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyway.llm.mixing import (
    plan_source_mix,
    build_mixed_documents,
    build_mixed_shards,
    named_weights,
    permute_index,
)
from tallyway.llm.queries import source_mix
from tests.llm.support import spark_xxhash64, read_input_rows, split_words
from tests.support import assert_same_rows

WEIGHTS = {"large": 1, "medium": 1, "tiny": 5}
# Each word encodes its source, document ID and position.
ROWS = [
    (
        doc_id,
        "\n".join(f"{source}:{doc_id}:{position}" for position in range(doc_id % 40)),
        "en",
        source,
    )
    for doc_id, source in enumerate(
        ["large"] * 400 + ["medium"] * 150 + ["tiny"] * 5 + ["unwanted"] * 20
    )
]


def compute_target_sizes(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining, total_weight = sizes.total() - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_source_mix(
        corpus(ROWS), named_weights(WEIGHTS), block_words=16, shard_blocks=50
    )


def test_each_source_meets_its_target_word_count(spark, corpus_dir):
    rows = [
        (i, len(split_words(text)), s)
        for i, text, s in read_input_rows(
            corpus_dir, columns=("doc_id", "text", "source")
        )
    ]
    sizes = Counter()
    actual_totals = Counter()
    expected_totals = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = compute_target_sizes(sizes)
    report = source_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:4] for row in report],
        [(i, size, sizes[s], targets[s]) for i, size, s in rows],
        1e-6,
    )
    for row in report:
        actual_totals[row.source_size] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    for source in sizes:
        expected_totals[sizes[source]] += targets[source]
    assert dict(actual_totals) == pytest.approx(dict(expected_totals), abs=1)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_is_a_key_dependent_permutation(spark, size):
    permuted = (
        spark.range(size)
        .select(
            *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
        )
        .collect()
    )
    first, second = np.array(permuted).T
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.triu(np.corrcoef([first, second, range(size)]), 1)).max() < 0.1
    )


def test_shards_contain_full_blocks_from_mixed_sources(corpus, mix):
    blocks = build_mixed_shards(corpus(ROWS), mix).collect()
    partial_block_counts = Counter(
        block.source
        for block in blocks
        if len(split_words(" ".join(block.texts))) != 16
    )
    assert all(count <= 3 for count in partial_block_counts.values())
    for shard in {block.shard for block in blocks}:
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.slot for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert 0.2 < np.mean([block.source == "large" for block in shard_blocks]) < 0.8


def test_documents_shards_and_usage_agree_on_sampled_words(corpus, mix):
    documents = build_mixed_documents(corpus(ROWS), mix).collect()
    word_counts = Counter(word for row in documents for word in split_words(row.text))
    blocks = build_mixed_shards(corpus(ROWS), mix).collect()
    assert word_counts == Counter(
        word for block in blocks for word in split_words(" ".join(block.texts))
    )
    counts_by_document = Counter(
        int(word.split(":")[1]) for word in word_counts.elements()
    )
    assert counts_by_document == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )

    repeat_counts = {
        (source, word_counts[word])
        for _, text, _, source in ROWS
        for word in split_words(text)
    }
    assert repeat_counts == {
        ("large", 0),
        ("large", 1),
        ("medium", 1),
        ("medium", 2),
        ("tiny", 3),
        ("unwanted", 0),
    }
    assert {row.text for row in documents if row.source == "tiny"} == {
        row[1] for row in ROWS if row[3] == "tiny"
    }


def test_sampling_is_deterministic_and_depends_on_seed(corpus, mix):
    def compute_usage(seed):
        return plan_source_mix(
            corpus(ROWS[::-1]), named_weights(WEIGHTS), block_words=16, seed=seed
        ).usage()

    assert_same_rows(compute_usage(0), mix.usage())
    assert sorted(compute_usage(1).collect()) != sorted(mix.usage().collect())


def test_duplicate_rows_do_not_fan_out(corpus):
    documents = corpus([(None, "a b c", None, None)] * 4)
    assert_same_rows(
        build_mixed_documents(
            documents, plan_source_mix(documents, F.lit(1.0), block_words=2)
        ),
        documents,
    )


def reference_permutation(size: int, key: np.int64) -> list[int]:
    indices = list(range(size))
    for round_number in np.arange(1, 25, dtype=np.int32):
        pairs = [
            (index, ((spark_xxhash64(key, round_number) % 2**64 >> 1) - index) % size)
            for index in indices
        ]
        indices = [
            pair[spark_xxhash64(key, round_number, np.int64(max(pair))) < 0]
            for pair in pairs
        ]
    return indices


def test_document_usage_matches_reference_block_sampling(mix):
    usage = {row.doc_id: row for row in mix.usage().collect()}
    expected_counts = Counter()
    for source_index, source in enumerate(sorted({row[3] for row in ROWS})):
        rows = [row for row in ROWS if row[3] == source]
        rows.sort(
            key=lambda row: spark_xxhash64(
                np.int32(0), np.int64(row[0]), np.int64(spark_xxhash64(row[1])), source
            )
        )
        word_doc_ids = [row[0] for row in rows for _ in split_words(row[1])]
        sampled_doc_ids = []
        for epoch in range(3):
            key = np.int64(
                spark_xxhash64(np.int32(0), np.int32(source_index), np.int64(epoch))
            )
            for block in [
                *reference_permutation(len(word_doc_ids) // 16, key),
                len(word_doc_ids) // 16,
            ]:
                sampled_doc_ids += word_doc_ids[16 * block : 16 * block + 16]
        expected_counts.update(sampled_doc_ids[: int(usage[rows[0][0]].target + 0.5)])
    assert {
        doc_id: row.taken for doc_id, row in usage.items() if row.taken
    } == expected_counts
