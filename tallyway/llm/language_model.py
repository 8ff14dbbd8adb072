"""An n-gram language model whose counts live in a log-frequency Bloom filter.

Tokens are the words with A to Z lower-cased, and then one end token, which also serves as the context
of a text's first word. Every n-gram of the training texts is counted; none is pruned.

Probabilities are interpolated in the manner of Jelinek and Mercer. From add-one unigrams upwards,

    P(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P(word | shorter context)

where the weight grows with the context's count. That also keeps the filter's false positives from
mattering after rare contexts. An n-gram is never taken to be more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.llm.batches import (
    SLICE_BYTES,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    slice_text_batches,
)
from tallyway.llm.bloom import (
    CountCodebook,
    build_shard,
    lookup_levels,
    lookup_shard_levels,
    get_shard_ids,
    get_key_tags,
)
from tallyway.llm.columns import total_text_bytes, text_or_empty
from tallyway.llm.packets import PACKET_SCHEMA, ShuffleRoute
from tallyway.session import checkpoint

END_TOKEN_KEY = 1

# Every Python worker holds its own copy of a broadcast filter.
MAX_BROADCAST_BYTES = 128 << 20

_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u4"), ("is_unigram", "?")])
_PROBE_DTYPE = np.dtype([("tag", "u4"), ("block", "u4"), ("place", "u4")])
_PROBE_RESULT_DTYPE = np.dtype([("place", "u4"), ("level", "u2")])
# Score texts in small slices because each worker also holds the filter in memory.
_SCORE_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting quantized n-gram counts (levels) to probabilities.

    Attributes:
        order: Maximum n-gram length.
        codebook: Mapping between counts and quantization levels.
        n_tokens: Sum of the unigram counts, decoded from their levels.
        n_types: Number of distinct tokens.
        max_weight: Upper limit of the interpolation weight, approached by very frequent contexts.
        half_weight_count: Context count at which the weight is half of `max_weight`.
    """

    order: int
    codebook: CountCodebook
    n_tokens: float
    n_types: int
    max_weight: float = 0.7
    half_weight_count: float = 50.0

    def log10_probabilities(
        self, texts: pa.Array, lookup_fn: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return the log10 probability of each text. `lookup_fn` maps sorted, unique keys to their levels."""
        keys, positions = _ngram_keys(texts, self.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = self.codebook.counts(lookup_fn(unique_keys))[inverse].reshape(
            keys.shape
        )

        capped_counts = np.minimum(counts[0], self.n_tokens)
        probability = (capped_counts + 1) / (self.n_tokens + self.n_types + 1)
        for context_len in range(1, self.order):
            context_counts = np.where(
                positions >= context_len, np.roll(capped_counts, 1), 0
            )
            capped_counts = np.minimum(
                counts[context_len], np.minimum(capped_counts, context_counts)
            )
            probability += (
                self.max_weight
                * (capped_counts - context_counts * probability)
                / (context_counts + self.half_weight_count)
            )
        text_indices = np.cumsum(positions == 0) - 1
        return pa.array(
            np.bincount(
                text_indices, np.log10(probability) * (positions > 0), len(texts)
            ),
            pa.float64(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A Bloom filter of `n_bytes` split into `n_shards`. `shards` holds the non-empty ones as `bucket` and `words`."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def fit_language_model(
    documents: DataFrame,
    order: int = 2,
    codebook: CountCodebook = CountCodebook(),
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Count all n-grams up to length `order` and store the counts in a sharded Bloom filter.

    A null text is treated as empty and contributes one end token. Duplicate rows are each counted.
    Each shard holds the n-grams of about `shard_bytes` of text. Counts are pre-aggregated before the
    shuffle, so frequent n-grams do not skew their shards.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    n_shards = total_text_bytes(documents) // shard_bytes + 1
    route = ShuffleRoute.to(n_shards, _COUNT_DTYPE)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES // 2):
            keys, positions = _ngram_keys(batch["text"], order)
            for context_len in range(order):
                unique_keys, counts = np.unique(
                    keys[context_len][positions >= max(context_len, 1)],
                    return_counts=True,
                )
                records = _records(
                    _COUNT_DTYPE,
                    get_key_tags(unique_keys, n_shards),
                    counts,
                    context_len == 0,
                )
                yield route.pack(records, get_shard_ids(unique_keys, n_shards))

    def build_shard_row(packets: pa.Table) -> pa.Table:
        records = route.unpack(packets)
        tags, inverse = np.unique(records["tag"], return_inverse=True)
        levels = codebook.levels(np.bincount(inverse, records["count"]))
        unigram_levels = levels[np.bincount(inverse, records["is_unigram"]) > 0]
        shard = {
            "bucket": packets["bucket"][0],
            "words": build_shard(tags, levels).tobytes(),
            "n_tokens": codebook.counts(unigram_levels).sum().round(),
            "n_types": len(unigram_levels),
        }
        return pa.Table.from_pylist([shard])

    partial_counts = route.deliver(
        documents.select(text_or_empty().alias("text")).mapInArrow(
            count_ngrams, PACKET_SCHEMA
        )
    )
    shards = checkpoint(
        partial_counts.applyInArrow(
            build_shard_row, "bucket int, words binary, n_tokens double, n_types long"
        )
    )
    totals = shards.selectExpr(
        "sum(length(words))", "sum(n_tokens)", "sum(n_types)"
    ).first()
    n_bytes, n_tokens, n_types = (total or 0 for total in totals)
    smoothing = Smoothing(order, codebook, n_tokens, n_types)
    return LanguageModel(shards.select("bucket", "words"), n_shards, n_bytes, smoothing)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `score`, the log10 probability of the full text and its end token. Null texts are scored as empty.

    The filter is broadcast and probed locally. If it exceeds `max_broadcast_bytes`, the probes are
    shuffled to its shards instead, with the same result. A model fitted on no texts scores every row as 0.
    """
    if model.n_bytes > max_broadcast_bytes:
        return _score_with_shuffle(documents, model)
    smoothing = model.smoothing
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        _collect_shards(model)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return smoothing.log10_probabilities(
            texts, lambda keys: lookup_levels(keys, *broadcast_filter.value)
        )

    return documents.withColumn(
        "score", map_texts(score_batch, text_or_empty(), "double", _SCORE_SLICE_BYTES)
    )


def _collect_shards(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect all shards to the driver and return their concatenated 64-bit words and the shard offsets."""
    shards = model.shards.toArrow()
    sizes = np.zeros(model.n_shards, np.int64)
    sizes[shards["bucket"].to_numpy()] = (
        pc.binary_length(shards["words"]).to_numpy() // 8
    )
    offsets = lengths_to_offsets(sizes)
    words = np.empty(offsets[-1], np.uint64)
    for shard_id, shard_data in zip(shards["bucket"].to_pylist(), shards["words"]):
        words[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
            shard_data.as_buffer(), np.uint64
        )
    return words, offsets


def _score_with_shuffle(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each block of texts by shuffling its unique keys to their shards and the resulting levels back.

    Probe generation and scoring reuse the same shuffle output, so the texts are shuffled only once.
    """
    smoothing = model.smoothing
    n_shards = model.n_shards
    n_blocks = total_text_bytes(documents) // SLICE_BYTES + 1
    probe_route = ShuffleRoute.to(n_shards, _PROBE_DTYPE)
    result_route = ShuffleRoute.to(n_blocks, _PROBE_RESULT_DTYPE)

    def get_texts(block: pa.Table) -> pa.Array:
        return (
            pc.struct_field(block["row"], "text")
            .cast(pa.string())
            .fill_null("")
            .combine_chunks()
        )

    def build_probes(block: pa.Table) -> pa.Table:
        keys, _ = np.unique(
            _ngram_keys(get_texts(block), smoothing.order)[0], return_counts=True
        )
        probes = _records(
            _PROBE_DTYPE,
            get_key_tags(keys, n_shards),
            block["bucket"][0].as_py(),
            np.arange(len(keys)),
        )
        return pa.table(probe_route.pack(probes, get_shard_ids(keys, n_shards)))

    def probe_shard(probe_packets: pa.Table, shard: pa.Table) -> pa.Table:
        probes = probe_route.unpack(probe_packets)
        words = np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint64)
        results = _records(
            _PROBE_RESULT_DTYPE,
            probes["place"],
            lookup_shard_levels(probes["tag"], words),
        )
        return pa.table(result_route.pack(results, probes["block"]))

    def score_block(block: pa.Table, result_packets: pa.Table) -> pa.Table:
        results = result_route.unpack(result_packets)
        levels = np.empty(len(results), np.uint16)
        levels[results["place"]] = results["level"]
        scores = smoothing.log10_probabilities(get_texts(block), lambda _: levels)
        return pa.table({"row": block["row"], "score": scores})

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = result_route.by_bucket(
        documents.select(block_id.alias("bucket"), F.struct("*").alias("row"))
    )
    probes_with_shards = probe_route.deliver(
        blocks.applyInArrow(build_probes, PACKET_SCHEMA)
    ).cogroup(probe_route.by_bucket(model.shards))
    blocks_with_results = blocks.cogroup(
        result_route.deliver(
            probes_with_shards.applyInArrow(probe_shard, PACKET_SCHEMA)
        )
    )
    scored = blocks_with_results.applyInArrow(
        score_block, StructType().add("row", documents.schema).add("score", "double")
    )
    return scored.select(
        F.col("row").withField("score", F.col("score")).alias("row")
    ).select("row.*")


def _records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, and each token's position within its text.

    Each text is padded with an end token on both sides. Row `i` of the keys holds the n-grams with `i`
    context tokens, which are valid only where the zero-based position is at least `i`.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary, codes = words.distinct()
    tokens = np.insert(
        hash_strings(vocabulary, 0)[codes],
        np.repeat(words.offsets, 2)[1:-1],
        END_TOKEN_KEY,
    )
    keys = [tokens]
    for _ in range(1, order):
        keys.append(mix64(np.roll(keys[-1], 1)) + tokens)
    return np.stack(keys), concat_ranges(0, np.diff(words.offsets) + 2)
