"""Exact counts of frequent phrases (word n-grams) per language.

ASCII letters are lowercased. Each text is split into segments at `.,;:!?` and line breaks, and a phrase
is a sequence of consecutive words within a segment.

A phrase can be frequent only if its prefix and suffix, each one word shorter, are frequent (the Apriori
property). The frequent phrases of one length are therefore ranked by count, a pass over the texts maps
each to its rank, and the next length is counted as pairs of adjacent ranks, in tiles. The frequent
pairs are then ranked for the next iteration.

Only a bounded number of ranks is broadcast. The remaining frequent phrases (the tail) go into a
bounded-size Bloom filter and use their 63-bit hash as their rank. These ranks fall in the sparse
tiles, so the same pass counts them, and the counts do not depend on the head/tail cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    WordBatch,
    hash_strings,
    broadcast_worker_singleton,
    mix64,
    split_words,
    texts_to_bytes,
    slice_text_batches,
    bytes_to_texts,
)
from tallyway.llm.columns import text_or_empty
from tallyway.llm.hash_table import HashTable
from tallyway.llm.packets import PACKET_SCHEMA, ShuffleRoute
from tallyway.llm.pair_tiles import CELL_DTYPE, MAX_ADDRESSABLE_RANK, count_pairs
from tallyway.session import checkpoint

UNKNOWN_LANGUAGE = "und"

_COUNTS_SCHEMA = "lang string, phrase string, count long"
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Lowercases ASCII letters and maps every phrase delimiter to a line feed.
_NORMALISATION_TABLE = bytes(
    ord("\n") if code in _PHRASE_DELIMITERS else code for code in range(256)
).lower()
_SLICE_BYTES = 2 << 20
_PAIR_BATCH_SIZE = 1 << 20
_WORDS_PER_BUCKET = 2 << 20
_MAX_FILTER_WORDS = 2 << 20


@dataclass(frozen=True)
class PhraseCounts:
    """`totals` holds the word count `n` per `lang`; `phrases` holds each frequent `phrase`, its `n_words` and `count`."""

    totals: DataFrame
    phrases: DataFrame


class _TextSegments(NamedTuple):
    """The `words` of each segment in a batch of texts, and each segment's `language` as an index into `languages`."""

    words: WordBatch
    languages: pa.Array
    language: np.ndarray

    @classmethod
    def of(cls, languages: pa.Array, texts: pa.Array) -> _TextSegments:
        data, text_offsets = texts_to_bytes(texts)
        data = data.translate(_NORMALISATION_TABLE)
        offsets = np.sort(
            np.append(
                text_offsets, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
            )
        )
        text_indices = np.searchsorted(text_offsets[1:-1], offsets[:-1], side="right")
        encoded = pc.dictionary_encode(languages)
        return cls(
            split_words(bytes_to_texts(data, offsets)),
            encoded.dictionary,
            encoded.indices.to_numpy()[text_indices],
        )

    def keys(self, n_words: int) -> np.ndarray:
        """Hash the language and the `n_words` words starting at each position, ignoring segment boundaries.

        Each key is a positive long greater than any head rank.
        """
        vocabulary, codes = self.words.distinct()
        word_hashes = hash_strings(vocabulary, 0)[codes]
        keys = np.repeat(
            hash_strings(self.languages, 1)[self.language], np.diff(self.words.offsets)
        )
        for shift in range(n_words):
            keys = mix64(keys + np.roll(word_hashes, -shift))
        return np.maximum(keys >> 1, MAX_ADDRESSABLE_RANK)

    def starts(self, n_words: int) -> np.ndarray:
        """Return the start positions of all phrases of `n_words` words. Requires `n_words >= 2`."""
        segment_ids = self.words.owners
        return np.flatnonzero(segment_ids[n_words - 1 :] == segment_ids[: 1 - n_words])

    def tally(self, starts: np.ndarray | slice, phrases: pa.Array) -> pa.RecordBatch:
        """Count the phrases beginning at `starts` per language, as `_COUNTS_SCHEMA` rows."""
        encoded = pc.dictionary_encode(phrases)
        n_languages = len(self.languages)
        group_ids = (
            encoded.indices.to_numpy().astype(np.int64) * n_languages
            + self.language[self.words.owners[starts]]
        )
        group_ids, counts = np.unique(group_ids, return_counts=True)
        phrases = encoded.dictionary.cast(pa.string()).take(group_ids // n_languages)
        return pa.record_batch(
            {
                "lang": self.languages.take(group_ids % n_languages),
                "phrase": phrases,
                "count": counts,
            }
        )


class _PhraseRankIndex(NamedTuple):
    """Per-worker index of frequent phrases: exact ranks for the `head` and a Bloom filter for the `tail`."""

    head: HashTable
    tail: np.ndarray

    @classmethod
    def of(cls, head_keys: np.ndarray, tail_filter: np.ndarray) -> _PhraseRankIndex:
        # Most lookups are misses, which terminate sooner at a low load factor.
        head = HashTable.empty(2 * len(head_keys))
        head.put(head_keys.view(np.uint64), np.arange(len(head_keys), dtype=np.int32))
        return cls(head, tail_filter)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank, or -1 if infrequent. A Bloom filter false positive only counts an extra phrase."""
        ranks = self.head.get(keys)
        keys = keys.view(np.int64)
        in_tail = self.tail[(keys >> 6) % len(self.tail)] >> (keys & 63) & 1 > 0
        return np.where((ranks < 0) & in_tail, keys, ranks)


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    max_ranked: int = 2_000_000,
) -> PhraseCounts:
    """Count all phrases of 1 to `max_words` words that occur at least `min_count` times in their language.

    Overlapping occurrences and duplicate rows are all counted. A null text is treated as empty, and a null
    `lang` as `UNKNOWN_LANGUAGE`. At most `max_ranked` phrases are broadcast at a time.
    """
    lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_or_empty().alias("text"))
    word_counts = _sum_counts(texts.mapInArrow(_count_words, _COUNTS_SCHEMA))
    word_counts = checkpoint(
        _with_phrase_keys(
            word_counts.filter((F.col("count") >= min_count) | (F.col("phrase") == "")),
            1,
        )
    )
    totals = word_counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    levels = [word_counts.filter("phrase != ''")]
    for n_words in range(2, max_words + 1):
        longer_phrases = _extend_phrases(
            texts, levels[-1], n_words, min_count, max_ranked
        )
        levels.append(checkpoint(_with_phrase_keys(longer_phrases, n_words)))
    return PhraseCounts(totals, reduce(DataFrame.union, levels).drop("key"))


def _extend_phrases(
    texts: DataFrame,
    subphrases: DataFrame,
    n_words: int,
    min_count: int,
    max_ranked: int,
) -> DataFrame:
    """Return the frequent phrases of `n_words` words, given the frequent `subphrases` of `n_words - 1` words."""
    count_bin = F.floor(8 * F.log2("count"))
    histogram = subphrases.groupBy(count_bin.alias("step")).agg(
        F.count("*").alias("n_phrases"), F.sum("count").alias("n_uses")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    if not histogram:
        return subphrases.select("lang", "phrase", "count")
    n_head_bins = sum(
        n <= max_ranked for n in accumulate(row.n_phrases for row in histogram)
    )
    in_head = count_bin.isin([row.step for row in histogram[:n_head_bins]])
    head_keys = _collect_keys_by_rank(subphrases.filter(in_head))
    tail_filter = _build_bloom_filter(
        subphrases.filter(~in_head),
        sum(row.n_phrases for row in histogram[n_head_bins:]),
    )
    route = ShuffleRoute.to(
        sum(row.n_uses for row in histogram) // _WORDS_PER_BUCKET + 1, CELL_DTYPE
    )
    return (
        _count_frequent_pairs(texts, head_keys, tail_filter, route, n_words, min_count)
        .join(subphrases.selectExpr("key AS left", "lang", "phrase"), "left")
        .join(
            subphrases.selectExpr(
                "key AS right", "substring_index(phrase, ' ', -1) AS last_word"
            ),
            "right",
        )
        .selectExpr("lang", "concat(phrase, ' ', last_word) AS phrase", "count")
    )


def _count_frequent_pairs(
    texts: DataFrame,
    head_keys: np.ndarray,
    tail_filter: np.ndarray,
    route: ShuffleRoute,
    n_words: int,
    min_count: int,
) -> DataFrame:
    """Return the `count` of each frequent phrase, keyed by its prefix (`left`) and suffix (`right`)."""
    spark = texts.sparkSession
    get_rank_index = broadcast_worker_singleton(
        spark, _PhraseRankIndex.of, head_keys, tail_filter
    )
    head_keys_bc = spark.sparkContext.broadcast(head_keys)

    def pack_pair_counts(buffered_pairs: list[np.ndarray]) -> pa.RecordBatch:
        cells = count_pairs(*np.hstack(buffered_pairs))
        # The first tile holds a large share of all cells, so hash-partition by cell rather than by tile to avoid skew.
        left = cells["left"].view(np.uint64)
        right = cells["right"].view(np.uint64)
        return route.pack(
            cells, mix64(left * (MAX_ADDRESSABLE_RANK + 1) + right) % route.n_buckets
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_pairs = []
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            segments = _TextSegments.of(batch["lang"], batch["text"])
            ranks = get_rank_index().get(segments.keys(n_words - 1))
            starts = segments.starts(n_words)
            starts = starts[(ranks[starts] | ranks[starts + 1]) >= 0]
            buffered_pairs.append(np.stack([ranks[starts], ranks[starts + 1]]))
            if sum(pairs.shape[1] for pairs in buffered_pairs) >= _PAIR_BATCH_SIZE:
                yield pack_pair_counts(buffered_pairs)
                buffered_pairs = []
        if buffered_pairs:
            yield pack_pair_counts(buffered_pairs)

    def ranks_to_keys(ranks: np.ndarray) -> np.ndarray:
        keys = ranks.copy()
        in_head = ranks < MAX_ADDRESSABLE_RANK
        keys[in_head] = head_keys_bc.value[ranks[in_head]]
        return keys

    def merge_counts(bucket: pa.Table) -> pa.Table:
        cells = route.unpack(bucket)
        cells = count_pairs(cells["left"], cells["right"], cells["count"])
        cells = cells[cells["count"] >= min_count]
        return pa.table(
            {
                "left": ranks_to_keys(cells["left"]),
                "right": ranks_to_keys(cells["right"]),
                "count": cells["count"],
            }
        )

    return route.deliver(texts.mapInArrow(count_partition, PACKET_SCHEMA)).applyInArrow(
        merge_counts, "left long, right long, count long"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language, with each language's total stored under the empty phrase."""
    for batch in slice_text_batches(batches, 2 * _SLICE_BYTES):
        segments = _TextSegments.of(batch["lang"], batch["text"])
        yield segments.tally(slice(None), segments.words.values)
        totals = np.bincount(
            segments.language, np.diff(segments.words.offsets), len(segments.languages)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "lang": segments.languages,
                "phrase": pa.repeat("", len(totals)),
                "count": totals,
            }
        )


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _with_phrase_keys(counts: DataFrame, n_words: int) -> DataFrame:
    def hash_phrases(languages: pa.Array, phrases: pa.Array) -> pa.Array:
        segments = _TextSegments.of(languages, phrases)
        return pa.array(
            np.append(segments.keys(n_words).view(np.int64), 0)[
                segments.words.offsets[:-1]
            ]
        )

    return counts.withColumns(
        {
            "n_words": F.lit(n_words),
            "key": F.arrow_udf(hash_phrases, "long")("lang", "phrase"),
        }
    )


def _collect_keys_by_rank(phrases: DataFrame) -> np.ndarray:
    table = phrases.select("key", "count").toArrow()
    return table.sort_by([("count", "descending"), ("key", "ascending")])[
        "key"
    ].to_numpy()


def _build_bloom_filter(phrases: DataFrame, n_phrases: int) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words, setting one bit per phrase `key`."""
    bitmap = np.zeros(min(n_phrases // 4 + 1, _MAX_FILTER_WORDS), np.int64)
    if n_phrases:
        word_index = F.shiftright("key", 6) % len(bitmap)
        indices, masks = (
            phrases.groupBy(word_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
            .toArrow()
            .columns
        )
        bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap
