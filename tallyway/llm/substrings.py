"""Substring deduplication using Rabin-Karp hashes over a sliding window of words.

Each window gets two independent rolling hashes. One selects its shuffle bucket, and the other, a 64-bit
hash, distinguishes it from the roughly one million windows in that bucket. The false positive rate per
window is therefore about 1 in 10^13, regardless of corpus size.

Documents are ordered by `doc_id`, nulls last. Different texts with the same id are ordered by text hash.
Rows with the same id and text are treated as one document: they do not count as duplicates of each other
and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    chunk_by_size,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    texts_to_bytes,
    slice_text_batches,
    bytes_to_texts,
)
from tallyway.llm.columns import total_text_bytes, text_or_empty
from tallyway.llm.packets import PACKET_SCHEMA, ShuffleRoute
from tallyway.session import broadcast_if_small

# `settled` flags a window that was already identified as a duplicate on the map side.
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("order_id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("settled", "?"),
    ]
)
_DOCUMENT_KEY = ["order_id", "variant"]
_LAST_ID = 2**63 - 1
# One record per word is memory-intensive, so texts are processed in small slices.
_SLICE_BYTES = 2 << 20
# Bases of the two polynomial hashes. Both are odd, and therefore invertible modulo 2^64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def remove_repeats(
    documents: DataFrame, window: int = 20, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts at an earlier position in the corpus.

    Duplicates are detected on the original input, so the first occurrence of a passage is kept. Whitespace
    in the remaining text is preserved, and texts without duplicates, including nulls, are unchanged. Adds
    `removed`, the maximal intervals of word indices (`start` inclusive, `stop` exclusive), and `n_removed`,
    their total length.

    Each shuffle bucket receives the windows of about `bucket_bytes` of text.
    """
    removed = F.coalesce("removed", F.array())
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    row = row.withField("removed", removed).withField("n_removed", n_removed)
    return (
        _with_deduplicated_text(documents, window, bucket_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_substrings(
    documents: DataFrame, window: int = 20, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Deduplicate `text` like `remove_repeats`, without adding columns. Drop documents that lose all their words."""
    row = F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
    return (
        _with_deduplicated_text(documents, window, bucket_bytes)
        .filter("rest IS DISTINCT FROM ''")
        .select(row)
        .select("row.*")
    )


def _with_deduplicated_text(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return each input `row` with its `removed` intervals and remaining text `rest`, both null without duplicates."""
    if window < 1:
        raise ValueError("window must be at least 1")
    ordered = _with_document_order(documents)
    repeated_windows = _find_repeated_windows(
        ordered, window, total_text_bytes(documents) // bucket_bytes + 1
    )
    intervals = broadcast_if_small(
        _merge_windows(repeated_windows, window), weight=F.size("removed")
    )
    # Only texts with duplicates are sent to Python. Marking the UDF nondeterministic avoids re-evaluation in a later filter.
    remove_intervals_udf = F.arrow_udf(
        _remove_intervals_nullable, "string"
    ).asNondeterministic()
    remaining_text = remove_intervals_udf(
        F.when(F.isnotnull("removed"), F.col("row.text").cast("string")), "removed"
    )
    return ordered.join(intervals, _DOCUMENT_KEY, "left").withColumn(
        "rest", remaining_text
    )


def _with_document_order(documents: DataFrame) -> DataFrame:
    """Return each input `row` with its sort key: `order_id`, then the tie-breaker `variant`.

    The variant is 0 when the id is unique, so it adds no overhead to a compressed packet.
    """
    order_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias(
        "order_id"
    )
    duplicate_ids = broadcast_if_small(
        documents.groupBy(order_id).count().filter("count > 1")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("row.text"), 1)
    variant = (
        F.when(F.isnull("count"), 0)
        .when(F.isnull("row.doc_id"), text_hash)
        .otherwise(text_hash - _LAST_ID)
    )
    rows = documents.select(order_id, F.struct("*").alias("row")).join(
        duplicate_ids, "order_id", "left"
    )
    return rows.select("order_id", variant.alias("variant"), "row")


def _find_repeated_windows(
    ordered: DataFrame, window: int, n_buckets: int
) -> DataFrame:
    """Return the document key and `start` of every window that duplicates an earlier one."""
    route = ShuffleRoute.to(n_buckets, _WINDOW_DTYPE)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            windows, bucket_hashes = _hash_windows(
                _deduplicate_documents(batch), window
            )
            duplicate_indices = _find_duplicate_indices(windows)
            windows["settled"][duplicate_indices] = True
            # Known duplicates need not be co-located with their matches, so salt them to avoid skew from common passages.
            bucket_hashes[duplicate_indices] += duplicate_indices.astype(np.uint64)
            yield route.pack(windows, mix64(bucket_hashes) % n_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        windows = route.unpack(bucket)
        is_duplicate = windows["settled"].copy()
        is_duplicate[_find_duplicate_indices(windows)] = True
        return pa.table(
            {name: windows[name][is_duplicate] for name in (*_DOCUMENT_KEY, "start")}
        )

    packets = (
        ordered.select(*_DOCUMENT_KEY, "row.text")
        .withColumn("text", text_or_empty())
        .mapInArrow(partition_windows, PACKET_SCHEMA)
    )
    return route.deliver(packets).applyInArrow(
        find_bucket_duplicates, "order_id long, variant long, start int"
    )


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per document, so that heavily duplicated rows do not skew the window buckets."""
    _, first_indices = np.unique(
        np.column_stack([batch[name].to_numpy() for name in _DOCUMENT_KEY]),
        axis=0,
        return_index=True,
    )
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _hash_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per window in the batch, and the hashes used to assign the windows to buckets."""
    words = split_words(batch["text"])
    vocabulary, codes = words.distinct()
    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
    positions = concat_ranges(words.offsets[:-1], n_windows)
    window_hashes, bucket_hashes = (
        _rabin_karp(hash_strings(vocabulary, seed)[codes], positions, window, base)
        for seed, base in enumerate(_HASH_BASES)
    )
    windows = np.zeros(len(positions), _WINDOW_DTYPE)
    windows["hash"], windows["start"] = window_hashes, concat_ranges(0, n_windows)
    for name in _DOCUMENT_KEY:
        windows[name] = np.repeat(batch[name].to_numpy(), n_windows)
    return windows, bucket_hashes


def _rabin_karp(
    symbols: np.ndarray, positions: np.ndarray, window: int, base: int
) -> np.ndarray:
    """Compute the rolling hash at each position `p`: the sum of `symbols[p + i] * base**i` over a window, modulo 2^64."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(symbols), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers)])
    return (prefix_sums[positions + window] - prefix_sums[positions]) * inverse_powers[
        positions
    ]


def _find_duplicate_indices(windows: np.ndarray) -> np.ndarray:
    """Return the indices of the windows whose hash also occurs at an earlier position."""
    hashes, counts = np.unique(windows["hash"], return_counts=True)
    # Duplicate hashes are rare, so prefiltering on their top bits lets most windows skip the full sort.
    is_candidate = np.zeros(1 << 23, bool)
    is_candidate[hashes[counts > 1] >> 41] = True
    candidates = np.flatnonzero(is_candidate[windows["hash"] >> 41])

    keys = np.stack(
        [
            windows[name][candidates].astype(np.int64)
            for name in ("start", "variant", "order_id", "hash")
        ]
    )
    order = np.lexsort(keys)
    keys = keys[:, order]
    first_indices = np.searchsorted(keys[-1], keys[-1])
    return candidates[order[(keys != keys[:, first_indices]).any(axis=0)]]


def _merge_windows(repeated_windows: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeated windows into the interval array `removed`."""
    first_starts = f"filter(starts, (at, i) -> i = 0 OR at > starts[i - 1] + {window})"
    last_starts = f"filter(starts, (at, i) -> i = size(starts) - 1 OR starts[i + 1] > at + {window})"
    intervals = f"zip_with({first_starts}, {last_starts}, (low, high) -> named_struct('start', low, 'stop', high + {window}))"
    starts = repeated_windows.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return starts.select(*_DOCUMENT_KEY, F.expr(intervals).alias("removed"))


def _remove_intervals_nullable(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
    remaining_texts = pa.concat_arrays(
        [
            _remove_intervals(texts[start:stop], intervals[start:stop])
            for start, stop in chunks
        ]
    )
    return pc.if_else(intervals.is_valid(), remaining_texts.cast(pa.string()), None)


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    """Remove the words in each interval and their trailing whitespace, plus the leading whitespace at the end of a text."""
    data, offsets = texts_to_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    after_space = np.append(True, is_space)
    after_space[offsets] = True
    word_starts = np.append(
        np.flatnonzero(after_space[:-1] & ~is_space), len(byte_values)
    )

    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(intervals).fill_null(0)
    )
    first_word = np.searchsorted(word_starts, offsets[text_idx])
    text_ends = offsets[text_idx + 1]
    low, high = (
        np.minimum(word_starts[first_word + bound.to_numpy()], text_ends)
        for bound in intervals.flatten().flatten()
    )
    lengths = np.diff(
        np.column_stack([low, high]).ravel(), prepend=0, append=len(byte_values)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    remaining_texts = bytes_to_texts(
        byte_values[keep_mask].tobytes(),
        offsets - lengths_to_offsets(np.bincount(text_idx, high - low, len(texts))),
    )
    return pc.if_else(
        np.bincount(text_idx, high == text_ends, len(texts)) > 0,
        pc.ascii_rtrim_whitespace(remaining_texts),
        remaining_texts,
    )
