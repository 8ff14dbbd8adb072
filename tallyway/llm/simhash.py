"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints within Hamming distance `d` match in at least `8 - d` of their eight byte positions.
An inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and
pairs that reach this threshold are verified by computing their Hamming distance.

A single index over all fingerprints would have 2,048 posting lists, each covering 1/256 of the corpus.
It is therefore partitioned into blocks of fingerprints that match at certain anchor positions, chosen so
that every pair that can reach the threshold shares a block. Tasks emit only a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    chunk_by_size,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tallyway.llm.columns import document_identity, text_or_empty
from tallyway.llm.components import EDGE_SCHEMA, find_component_roots, contract_to_stars
from tallyway.llm.skew import deduplicate_by_key, salted_left_join
from tallyway.session import broadcast_if_small, checkpoint

FINGERPRINT_BYTES = 8
SHINGLE_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a non-null text as a signed long.

    After ASCII lowercasing, a bit is set if it is set in the XXH64 of more than half of the
    space-joined shingles, counting duplicates. A text with fewer than `shingle_words` words yields a single
    shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "long"
    )


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `keeper` for each input row.

    Connected components are formed by linking fingerprints within Hamming distance `max_distance`.
    `component_id` is the component's smallest id, or null if all its ids are null, and `keeper` is that
    document's identity. Null and empty texts are linked like any other. Sharing an id does not link two rows.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id", "keeper"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component: a single copy of the row with the smallest id.

    Only documents that are dropped or occur more than once are joined back to the texts.
    """
    counts = (
        _assign_groups(documents, shingle_words, max_distance)
        .groupBy("document", "keeper")
        .count()
    )
    duplicates = counts.selectExpr("document", "document = keeper AS stays").filter(
        "count > 1 OR NOT stays"
    )
    duplicates = broadcast_if_small(duplicates)
    keyed = documents.select(
        document_identity().alias("document"), F.struct("*").alias("row")
    )
    repeated = duplicates.filter("stays")
    deduped = keyed.join(duplicates, "document", "left_anti")
    if not repeated.isEmpty():
        deduped = deduped.union(
            deduplicate_by_key(
                keyed.join(repeated, "document", "left_semi").select("row.*"),
                document_identity(),
            )
        )
    return deduped.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_block_size: int = 1024
) -> DataFrame:
    """Return edges between distinct `fingerprint` values with the same connectivity as all near-duplicate pairs.

    A block with more than `max_block_size` fingerprints is split into cells, one for each set of byte
    positions at which a pair could reach the match threshold. No pair is missed, and a cell holds at most
    `256 ** max_distance` fingerprints, regardless of the number of near-duplicates.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    anchors = F.explode(F.array(*map(_byte_mask, _anchor_sets(max_distance)))).alias(
        "anchors"
    )
    entries = fingerprints.select("fingerprint", anchors).withColumn(
        "block", F.expr("fingerprint & anchors")
    )
    block_sizes = entries.groupBy("anchors", "block").count().filter("count > 1")

    match_masks = F.array(
        *map(
            _byte_mask,
            combinations(range(FINGERPRINT_BYTES), FINGERPRINT_BYTES - max_distance),
        )
    )
    split_masks = F.filter(
        match_masks, lambda mask: mask.bitwiseAND(F.col("anchors")) == F.col("anchors")
    )
    cells = (
        entries.join(block_sizes, ["anchors", "block"])
        .withColumn(
            "mask",
            F.explode(
                F.when(F.col("count") > max_block_size, split_masks).otherwise(
                    F.array("anchors")
                )
            ),
        )
        .groupBy("anchors", "mask", F.expr("fingerprint & mask"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_by_size(
                pc.list_value_length(batch["members"]).to_numpy(), 1 << 18
            ):
                yield from _search_cells(batch[start:stop], max_distance)

    return cells.select("anchors", "members").mapInArrow(search_partition, EDGE_SCHEMA)


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identity as `document`, with its `fingerprint` and the `keeper` of its component."""
    fingerprinted = checkpoint(
        documents.select(
            document_identity().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Deduplicate by fingerprint so that the search processes each one only once.
    first_doc = F.min(
        F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    ).alias("first")
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = members.groupBy("root").agg(
        F.min("first").document.alias("keeper"), F.sum("copies").alias("size")
    )
    canonical_docs = salted_left_join(
        members, groups.filter("size > 1"), "root", "fingerprint"
    ).filter("size > 1")
    grouped = salted_left_join(
        fingerprinted,
        canonical_docs.select("fingerprint", "keeper"),
        "fingerprint",
        "row",
    )
    return grouped.withColumn("keeper", F.coalesce("keeper", "document"))


def _anchor_sets(max_distance: int) -> list[list[int]]:
    """Return the byte positions of each pair of `max_distance + 2` bands; near-duplicates match in at least two bands."""
    bands = [
        range(start, FINGERPRINT_BYTES, max_distance + 2)
        for start in range(max_distance + 2)
    ]
    return [[*left, *right] for left, right in combinations(bands, 2)]


def _byte_mask(positions: Iterable[int]) -> Column:
    mask = sum(0xFF << 8 * position for position in positions)
    return F.lit(
        int.from_bytes(
            mask.to_bytes(FINGERPRINT_BYTES, "little"), "little", signed=True
        )
    ).cast("long")


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def _search_cells(cells: pa.RecordBatch, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Build an inverted index on non-anchor bytes, then count matches, filter and verify pairs in bounded chunks."""
    fingerprints = cells["members"].flatten().to_numpy()
    cell_idx = np.repeat(np.arange(len(cells)), pc.list_value_length(cells["members"]))
    is_indexed = _to_byte_matrix(cells["anchors"].to_numpy()[cell_idx]) == 0
    n_indexed = is_indexed.sum(axis=1)

    member_idx, position = np.nonzero(is_indexed)
    terms = (
        cell_idx[member_idx] * FINGERPRINT_BYTES + position
    ) * 256 + _to_byte_matrix(fingerprints)[member_idx, position]
    order = np.argsort(terms, kind="stable")
    postings = member_idx[order]
    list_start = np.searchsorted(terms[order], terms)
    n_earlier = np.argsort(order) - list_start

    entry_offsets = lengths_to_offsets(n_indexed)
    for start, stop in chunk_by_size(
        np.bincount(member_idx, n_earlier, len(fingerprints)).astype(np.int64), 1 << 21
    ):
        chunk = slice(entry_offsets[start], entry_offsets[stop])
        pair_keys = (
            np.repeat(member_idx[chunk], n_earlier[chunk]) * len(fingerprints)
            + postings[concat_ranges(list_start[chunk], n_earlier[chunk])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left_idx, right_idx = np.divmod(pairs, len(fingerprints))
        is_candidate = match_counts >= n_indexed[left_idx] - max_distance
        left = fingerprints[left_idx[is_candidate]]
        right = fingerprints[right_idx[is_candidate]]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield contract_to_stars(left[is_match], right[is_match])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    lengths = np.minimum(n_words, shingle_words)[text_idx]
    tokens = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], n_shingles), lengths)
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), tokens),
        pa.scalar(" ", tokens.type),
    )

    # Counting byte values first takes eight passes over the hashes instead of sixty-four.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for column in _to_byte_matrix(hash_strings(shingles, SHINGLE_SEED)).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )
