"""Pack documents into training sequences in order, trading off document splits against padding.

The documents' tokens are concatenated into one stream and cut into windows. A cut is free between
documents and penalized between sentences, and each window costs its padding. Dynamic programming finds
the minimum-cost cuts. The best start of a window is a sliding-window minimum, which a monotonic queue
provides in amortized constant time.

The stream is processed in runs of a few thousand windows, and each run ends on a document boundary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    chunk_by_size,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from tallyway.llm.columns import text_or_empty
from tallyway.llm.pretokens import CachingEncoder, broadcast_encoder
from tallyway.llm.skew import with_hot_key_row_numbers

ID_BYTES = 4
# Maximum number of range partitions. Their bounds are embedded in the query plan.
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 16
# Bit widths of the run and window fields in a sequence id, which is laid out as (range, run, window).
_RUN_BITS = _WINDOW_BITS = 24
# Tokenize each run in small slices because the worker also holds the tokenizer and its cache in memory.
_SLICE_BYTES = 1 << 20
_PRETOKEN_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens.

    Attributes:
        sentence: Penalty for a cut after a period, question mark or exclamation mark, or before a newline.
        truncation: Penalty for a mid-sentence cut. These cuts are needed to pack sentences longer than a window.
        stride: Number of tokens between candidate mid-sentence cuts.
    """

    sentence: int = 16
    truncation: int = 256
    stride: int = 64


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    key_cols: Sequence[str] = ("doc_id",),
    penalties: CutPenalties = CutPenalties(),
    run_bytes: int = 6 << 20,
    shuffled: bool = False,
) -> DataFrame:
    """Return one row per packed sequence of at most `window` tokens, with `sequence_id`, `ids` and `pieces`.

    Each document is encoded as its token ids followed by `end_id`. `ids` holds little-endian uint32 values
    without padding. Each piece has its document's `key_cols`, its `start` within the document, its
    `length`, the document's `doc_tokens`, and its `offset` within the sequence.

    Ordering by `sequence_id` gives the documents sorted by `key_cols`, with nulls first and ties broken
    by text hash. A null or empty text is encoded as just `end_id`, and duplicate rows are each packed.
    If `shuffled` is set, a pseudorandom `position` is prepended to the key, which also separates duplicate rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, _PRETOKEN_CACHE_SIZE
    )

    def pack_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("before")
        ids, document_offsets, sentence_ends = _tokenise(
            get_encoder(), run["text"].combine_chunks(), end_id
        )
        cuts = choose_cuts(
            *_find_candidate_cuts(document_offsets, sentence_ends, window, penalties),
            window,
        )
        first_id = (
            run["range"][0].as_py() << _RUN_BITS | run["run"][0].as_py()
        ) << _WINDOW_BITS
        return pa.table(
            {
                "sequence_id": first_id + np.arange(len(cuts) - 1),
                "ids": [
                    part.tobytes() for part in np.split(ids.astype("<u4"), cuts[1:-1])
                ],
                "pieces": _build_window_pieces(
                    run["key"].combine_chunks(), document_offsets, cuts
                ),
            }
        )

    def pack_and_release(run: pa.Table) -> pa.Table:
        sequences = pack_run(run)
        release_memory()
        return sequences

    keyed_docs = _with_sort_key(documents, key_cols, shuffled)
    key_fields_ddl = keyed_docs.select("place.key.*").schema.toNullable().toDDL()
    piece_type = f"struct<{key_fields_ddl}, start long, length long, doc_tokens long, offset long>"
    runs = _partition_into_runs(keyed_docs, run_bytes).groupBy("range", "run")
    return runs.applyInArrow(
        pack_and_release, f"sequence_id long, ids binary, pieces array<{piece_type}>"
    )


def choose_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum-cost subset of sorted `positions` that includes both ends and has no gap above `window`.

    Let cost(j) be the minimum cost up to position j. A window from i to j gives
    cost(j) + position(j) = cost(i) + position(i) + window + penalty(j), so the queue is ordered by that sum.
    """
    queue = deque([(0, int(positions[0]), None)])
    for position, penalty in zip(positions[1:].tolist(), penalties[1:].tolist()):
        while queue[0][1] < position - window:
            queue.popleft()
        best = queue[0]
        total = best[0] + window + penalty
        while queue[-1][0] >= total:
            queue.pop()
        queue.append((total, position, best))

    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return np.array(cuts[::-1])


def _with_sort_key(
    documents: DataFrame, key_cols: Sequence[str], shuffled: bool
) -> DataFrame:
    """Return each `text` with its `size` and its sort key, `place`.

    The hash and size are computed first so that passes needing only those do not shuffle the text. Copies
    of a heavily duplicated row get distinct sort keys so that they can be split across range partitions.
    """
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    df = documents.select(
        F.struct(*key_cols).alias("key"),
        F.xxhash64("text").alias("text_hash"),
        size,
        "text",
    )
    df = with_hot_key_row_numbers(df, "copy", F.struct("key", "text_hash"))
    sort_cols = ["key", "text_hash", "copy"]
    if shuffled:
        duplicate_number = F.row_number().over(
            Window.partitionBy(*sort_cols).orderBy("size")
        )
        df = df.withColumn(
            "key",
            F.struct(
                F.xxhash64(*sort_cols, duplicate_number).alias("position"), "key.*"
            ),
        )
    return df.select(
        F.struct(*sort_cols).alias("place"), text_or_empty().alias("text"), "size"
    )


def _partition_into_runs(df: DataFrame, run_bytes: int) -> DataFrame:
    """Range-partition the texts by sort key in a single shuffle, then split each range into runs of bounded size."""
    total_bytes = df.agg(F.sum("size")).first()[0] or 0
    bounds, n_bounds = _compute_range_bounds(
        df, max(run_bytes // 2, total_bytes // _MAX_RANGES)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("place"), index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in range(n_bounds.bit_length(), -1, -1)])
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("range", F.aggregate(steps, F.lit(0), binary_search_step))
        .repartitionById(n_bounds + 1, "range")
        .withColumn("before", F.sum("size").over(cumulative_window) - F.col("size"))
        .selectExpr(
            "range", f"before div {run_bytes} AS run", "before", "place.key", "text"
        )
    )


def _compute_range_bounds(df: DataFrame, range_bytes: int) -> tuple[Column, int]:
    """Return a constant array of sort keys that split the rows into ranges of about `range_bytes`, and its length.

    Spark's built-in range partitioning resamples on every execution. Sampling here depends only on each
    row's hash and size, so packing is deterministic across reruns.
    """
    is_sampled = F.pmod(
        F.xxhash64("place"), F.lit(range_bytes // _SAMPLES_PER_RANGE + 1)
    ) < F.col("size")
    samples = (
        df.filter(is_sampled)
        .select("place")
        .distinct()
        .orderBy("place")
        .select(F.to_json("place"))
        .toArrow()[0]
    )
    stride = max(_SAMPLES_PER_RANGE, len(samples) // _MAX_RANGES + 1)
    bounds = samples.to_pylist()[stride::stride]
    array_type = f"array<{df.schema['place'].dataType.simpleString()}>"
    return F.from_json(F.lit(f"[{','.join(bounds)}]"), array_type), len(bounds)


def _tokenise(
    encoder: CachingEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token id stream, the document offsets (ending with the stream length) and the sentence end positions."""
    slices = chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
    streams, starts, ends = zip(
        *(_tokenise_slice(encoder, texts[start:stop], end_id) for start, stop in slices)
    )
    slice_offsets = lengths_to_offsets([len(stream) for stream in streams])
    sentence_ends = np.concatenate(
        [positions + offset for positions, offset in zip(ends, slice_offsets)]
    )
    return (
        np.concatenate(streams),
        lengths_to_offsets(np.concatenate([np.diff(offsets) for offsets in starts])),
        sentence_ends,
    )


def _tokenise_slice(
    encoder: CachingEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pretokens = encoder.vocabulary.split(texts)
    unique_pretokens, codes = pretokens.distinct()
    ids = encoder.encode(unique_pretokens, hash_strings(unique_pretokens, 0)).take(
        codes
    )
    offsets = ids.offsets.to_numpy()
    stream = np.insert(ids.flatten().to_numpy(), offsets[pretokens.offsets[1:]], end_id)

    ends_sentence = pc.is_in(
        pc.binary_slice(unique_pretokens, -1), pa.array([b".", b"?", b"!"])
    ).to_numpy(zero_copy_only=False)
    starts_with_newline = pc.starts_with(unique_pretokens, "\n").to_numpy(
        zero_copy_only=False
    )
    doc_indices = pretokens.owners
    is_sentence_end = (ends_sentence[codes[:-1]] | starts_with_newline[codes[1:]]) & (
        doc_indices[:-1] == doc_indices[1:]
    )
    return (
        stream,
        offsets[pretokens.offsets] + np.arange(len(texts) + 1),
        (offsets[1:-1] + doc_indices[:-1])[is_sentence_end],
    )


def _find_candidate_cuts(
    document_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate cut positions in the stream and their penalties."""
    cost = np.full(document_offsets[-1] + 1, -1, np.int32)
    cost[sentence_ends], cost[document_offsets] = penalties.sentence, 0
    boundaries = np.flatnonzero(cost >= 0)
    stride = min(penalties.stride, window)
    n_inner_cuts = (np.diff(boundaries) - 1) // stride
    cost[
        np.repeat(boundaries[:-1], n_inner_cuts)
        + stride * concat_ranges(1, n_inner_cuts)
    ] = penalties.truncation
    positions = np.flatnonzero(cost >= 0)
    return positions, cost[positions]


def _build_window_pieces(
    keys: pa.StructArray, document_offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    """Return the list of document pieces contained in each window."""
    boundaries = np.union1d(document_offsets, cuts)
    doc_indices, sequence_indices = (
        np.searchsorted(starts, boundaries[:-1], side="right") - 1
        for starts in (document_offsets, cuts)
    )
    fields = {
        **dict(zip(keys.type.names, keys.take(doc_indices).flatten())),
        "start": boundaries[:-1] - document_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(document_offsets)[doc_indices],
        "offset": boundaries[:-1] - cuts[sequence_indices],
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, cuts), pieces)
