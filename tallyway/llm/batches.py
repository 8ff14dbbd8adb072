"""Executor-side text utilities: size-bounded slicing of Arrow batches, word splitting and hashing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bounds worker memory, since NumPy needs tens of bytes per byte of text.
SLICE_BYTES = 4 << 20


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return WordBatch(
        tokens.values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def texts_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def bytes_to_texts(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from concatenated UTF-8 `data` and its offsets. Inverse of `texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return `(start, stop)` bounds of consecutive chunks. A chunk exceeds `target_size` by at most its last item."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` that each hold about `target_bytes` of the non-null `text` column."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:stop]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a non-null text column as an Arrow UDF, in slices of about `target_bytes`."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in chunks])

    return F.arrow_udf(apply, result_type)(text)


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast `args` and return a getter for `factory(*args)`, which is lazily built once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Any:
        # A Python worker caches a broadcast value across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
            del cache["arguments"]
        return cache["built"]

    return get_instance


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and their allocators retain freed memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
