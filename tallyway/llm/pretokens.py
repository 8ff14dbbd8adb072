"""Cached tokenisation using pre-tokens: substrings that a tokenizer encodes independently of context.

A few pre-tokens make up most of a corpus, so each is encoded once and then served from a cache. The
cache key is a 64-bit hash; with a few million entries, about one lookup in 10^12 hits a collision.

Text is split before each space or line feed that follows a non-whitespace character. In common
vocabularies, no token spans such a boundary. `Vocabulary.load` checks this on sample texts and rejects
tokenizers that fail the check.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tallyway.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    broadcast_worker_singleton,
)
from tallyway.llm.byte_pairs import Encoder, build_fast_encoder, parse_merge_ranks
from tallyway.llm.hash_table import HashTable

_PROBE_TEXTS = [
    "of the in the, it's  a\n\nb \n c\r\nd\te ",
    " (x) 1 2.\n",
    "  ",
    "é ü  日本　 ▁ a <s> <|endoftext|> b",
]
# The tokenizer's output takes about a kilobyte per pre-token, so encode in batches to bound memory use.
_ENCODE_BATCH_SIZE = 10_000
_CACHE_CAPACITY = 2_500_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """The `content` of a tokenizer file. It is broadcast, so workers do not need a local copy of the file.

    `ranks` is the same vocabulary in tiktoken's format, or empty if it cannot be converted.
    """

    content: bytes
    is_sentencepiece: bool
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""
        vocabulary = cls(
            Path(path).read_bytes(), Path(path).suffix == ".model", ranks={}
        )
        encode = vocabulary.encoder()
        pretoken_ids = _encode_pretokens(
            encode, vocabulary.guard, vocabulary.split(pa.array(_PROBE_TEXTS)).values
        )
        if pretoken_ids.flatten() != encode(_PROBE_TEXTS).flatten():
            raise ValueError(f"the tokens of {path} reach across white space")
        return (
            vocabulary
            if vocabulary.is_sentencepiece
            else replace(vocabulary, ranks=parse_merge_ranks(vocabulary.content))
        )

    @property
    def guard(self) -> str:
        """The prefix that stops SentencePiece from treating a pre-token as the start of a text."""
        return "a" if self.is_sentencepiece else ""

    def encoder(self) -> Encoder:
        """Build an encoder for whole texts, without added special tokens, truncation or padding."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: pa.array(
                processor.encode(texts, num_threads=1), _TOKEN_IDS_TYPE
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> pa.ListArray:
            return pa.array(
                [
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        texts, add_special_tokens=False
                    )
                ],
                _TOKEN_IDS_TYPE,
            )

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            build_fast_encoder(self.ranks, added_tokens, encode)
            if self.ranks
            else encode
        )

    def split(self, texts: pa.Array) -> WordBatch:
        """Split non-null texts into binary pre-tokens. For SentencePiece, the first includes the dummy prefix space."""
        texts = texts.cast(pa.large_binary())
        if self.is_sentencepiece:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        content = np.frombuffer(
            b"".join(texts.to_numpy(zero_copy_only=False)), np.uint8
        )

        candidates = np.flatnonzero((content == 0x20) | (content == 0x0A))
        last, second_last, third_last = (
            content.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, all non-ASCII whitespace and SentencePiece's space marker start with C2, E1, E2 or E3.
        may_follow_space = (
            (last <= 0x20)
            | (second_last == 0xC2)
            | ((third_last >= 0xE1) & (third_last <= 0xE3))
        )
        boundaries = np.sort(
            np.concatenate([candidates[~may_follow_space], text_offsets]), kind="stable"
        )
        boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return WordBatch(pretokens, np.searchsorted(boundaries, text_offsets))


class CachingEncoder:
    """Per-worker tokenizer that caches the token ids of each pre-token. The cache is cleared when full."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        capacity: int = _CACHE_CAPACITY,
        max_ids: int = 16_000_000,
    ) -> None:
        self.vocabulary = vocabulary
        self.capacity = capacity
        self.max_ids = max_ids
        self._encode = vocabulary.encoder()
        self._forget(0, 0)

    def encode(self, pretokens: pa.Array, keys: np.ndarray) -> pa.LargeListArray:
        """Return the token ids of distinct `pretokens`, using their hashes `keys` for cache lookups."""
        indices = self._places.get(keys)
        is_miss = indices < 0
        new_ids = _encode_pretokens(
            self._encode, self.vocabulary.guard, pretokens.filter(is_miss)
        )
        offsets = self._offsets[self._size] + new_ids.offsets.to_numpy()
        if self._size + len(new_ids) >= len(self._offsets) or offsets[-1] > len(
            self._ids
        ):
            self._forget(len(keys), len(new_ids.values))
            return self.encode(pretokens, keys)
        indices[is_miss] = self._size + np.arange(len(new_ids))
        self._places.put(keys[is_miss], indices[is_miss])
        self._offsets[indices[is_miss] + 1], self._ids[offsets[0] : offsets[-1]] = (
            offsets[1:],
            new_ids.values.to_numpy(),
        )
        self._size += len(new_ids)
        return pa.LargeListArray.from_arrays(
            self._offsets[: self._size + 1], self._ids
        ).take(indices)

    def _forget(self, n_pretokens: int, n_ids: int) -> None:
        """Reset the cache, sized for at least `n_pretokens` entries and `n_ids` ids. Memory is committed lazily."""
        capacity = max(self.capacity, n_pretokens)
        self._places, self._size = HashTable.empty(capacity), 0
        self._offsets, self._ids = np.zeros(capacity + 1, np.int64), np.zeros(
            max(self.max_ids, n_ids), np.uint32
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, capacity: int = _CACHE_CAPACITY
) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer and return a getter for the per-worker encoder, whose cache persists across tasks."""
    vocabulary = Vocabulary.load(tokenizer_path)
    return broadcast_worker_singleton(
        spark,
        lambda *fields: CachingEncoder(Vocabulary(*fields), capacity),
        *vars(vocabulary).values(),
    )


def _encode_pretokens(
    encode: Encoder, prefix: str, pretokens: pa.Array
) -> pa.ListArray:
    texts = [
        prefix + pretoken.decode(errors="replace")
        for pretoken in pretokens.to_numpy(zero_copy_only=False)
    ]
    batch_starts = range(0, len(texts) + 1, _ENCODE_BATCH_SIZE)
    ids = pa.concat_arrays(
        [encode(texts[start : start + _ENCODE_BATCH_SIZE]) for start in batch_starts]
    )
    return pc.list_slice(ids, len(encode([prefix])[0])) if prefix else ids
