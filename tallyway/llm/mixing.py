"""Mix sources to target weights by sampling fixed-length blocks, using only built-in Spark functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks of words.
2. A source's target determines how many blocks it contributes. Each is assigned to a random output shard,
   so the per-shard counts are multinomial while the total word counts match the targets exactly.
3. A source's slots are numbered across shards and mapped to its blocks by one pseudorandom permutation
   per epoch, so blocks are sampled without replacement within an epoch.
4. The slots are joined to the blocks on the block index.

These steps use only sizes and offsets. The texts are joined once, by `build_mixed_documents` or
`build_mixed_shards`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.llm.columns import document_identity, text_or_empty, words
from tallyway.llm.skew import (
    has_hot_keys,
    deduplicate_by_key,
    salted_left_join,
    get_shuffle_partitions,
    with_hot_key_row_numbers,
    with_row_numbers,
    with_running_total,
)
from tallyway.session import broadcast_if_small, checkpoint

_DRAWS_PER_ROW = 1 << 16
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan describing which parts of a corpus are included in a mix.

    Attributes:
        ledger: One row per input row, with its `document` (identity key), `size` in words, `source_number`,
            word `offset` within that source, and the source's `source_size` and `target`.
        pieces: One row per document span in a sampled block, with `shard`, `slot` within the shard, `epoch`,
            the ledger's `document`, `size`, `source_number` and `offset`, and the span's `first_word` and `n_words`.
    """

    ledger: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and `taken` (words sampled, including repeats) per input row."""
        sampled_words = self.pieces.groupBy("source_number", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        non_empty_docs = self.ledger.filter("size > 0").join(
            sampled_words, ["source_number", "offset"], "left"
        )
        all_docs = non_empty_docs.unionByName(
            self.ledger.filter("size = 0"), allowMissingColumns=True
        )
        return all_docs.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up each source's weight by name. Unlisted and null sources get `default_weight`."""
    weight_map = F.create_map(
        *map(
            F.lit,
            chain.from_iterable(
                (name, float(weight)) for name, weight in weights.items()
            ),
        )
    )
    return F.coalesce(weight_map[F.col("source")], F.lit(float(default_weight)))


def cycled_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by name in code point order with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_number") % len(weights)
    ]


def plan_source_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated across `source` values by `weight`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. Each source then contributes its target, rounded to the nearest word. Shards
    hold about `shard_blocks` blocks.

    Null is treated as a regular source. Texts with no words are never sampled, and duplicate rows are
    treated as separate documents. Null or negative weights are treated as 0.
    """
    word_count = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = checkpoint(
        documents.select(document_identity("source").alias("document"), word_count)
    )
    sources = broadcast_if_small(
        _compute_source_targets(doc_sizes, weight, budget, max_epochs)
    )
    numbered_docs = with_hot_key_row_numbers(doc_sizes, "copy", F.col("document"))
    numbered_docs = numbered_docs.join(
        sources, F.col("document.source").eqNullSafe(F.col("source"))
    ).drop("source")
    order_key = F.struct(F.lit(seed), "document", "copy")
    doc_offsets = checkpoint(
        with_running_total(
            numbered_docs, "offset", F.col("size"), "source_number", order_key
        ).drop("copy")
    )

    block_range_sql = (
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    blocks = doc_offsets.filter("size > 0").selectExpr(
        "document",
        "source_number",
        "offset",
        "size",
        f"explode({block_range_sql}) AS block",
    )
    pieces = (
        _sample_slots(sources, block_words, shard_blocks, seed)
        .join(blocks, ["source_number", "block"])
        .withColumn(
            "first_word", F.expr(f"greatest(block * {block_words} - offset, 0)")
        )
        .withColumn(
            "n_words",
            F.expr(f"least(block * {block_words} + room - offset, size) - first_word"),
        )
        .filter("n_words > 0")
    )
    return MixPlan(doc_offsets, pieces.drop("block", "room"))


def build_mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the input columns of each sampled document, once per epoch in which it is sampled.

    `text` is reduced to the words sampled in that epoch, and is unchanged if all of its words are sampled.
    """
    spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
        "spans"
    )
    doc_spans = plan.pieces.groupBy("document", "offset", "size", "epoch").agg(spans)
    return _join_text_spans(doc_spans, documents, plan).select("row.*")


def build_mixed_shards(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per training block, with `shard`, `slot`, `source`, and the `doc_ids` and `texts` of its spans."""
    spans = F.collect_list(F.struct("first_word", "n_words", "shard", "slot")).alias(
        "spans"
    )
    doc_spans = plan.pieces.groupBy("document", "offset", "size").agg(spans)
    parts = _join_text_spans(doc_spans, documents, plan).selectExpr(
        "document", "offset", "inline(arrays_zip(spans, parts))"
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "document.doc_id", "parts"))
    ).alias("held")
    blocks = parts.groupBy("spans.shard", "spans.slot", "document.source").agg(
        sorted_parts
    )
    return blocks.selectExpr(
        "shard", "slot", "source", "held.doc_id AS doc_ids", "held.parts AS texts"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size - 1`, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_number), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Return `source_number`, `source_size` and `target` for each `source`.

    Each target is the source's weight times a common water-filling level, limited to the source's cap.
    """
    source_sizes = checkpoint(
        doc_sizes.groupBy("document.source").agg(F.sum("size").alias("source_size"))
    )
    sources = (
        with_row_numbers(source_sizes, "source_number", F.asc_nulls_last("source"))
        .withColumn("source_number", F.col("source_number").cast("int"))
        .withColumns(
            {
                "weight": F.greatest(weight, F.lit(0.0)),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )
    target = F.least("cap", F.col("weight") * _solve_water_level(sources, budget))
    return sources.select(
        "source", "source_number", "source_size", target.alias("target")
    )


def _solve_water_level(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of `weight` after redistributing the excess to sources below their `cap`.

    Each iteration caps the sources that have reached their limit and reallocates the remaining budget,
    so the level never decreases.
    """
    # Decimal sums are order-independent, so reruns give bit-identical results.
    decimal_weight = F.col("weight").cast("decimal(38, 20)")
    level = 0.0
    while True:
        is_below_cap = F.col("weight") * level < F.col("cap")
        sums = (
            F.sum("source_size"),
            F.sum(F.when(~is_below_cap, F.col("cap"))),
            F.sum(F.when(is_below_cap, decimal_weight)),
        )
        total_words, capped_words, uncapped_weight = (
            float(value or 0) for value in sources.agg(*sums).first()
        )
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the `source_number`, `epoch`, `block` and `room` (capacity in words) for each `shard` and `slot`."""
    n_draws_sql = f"(quota - 1) div source_size * n_blocks + (quota - 1) % source_size div {block_words} + 1"
    quotas = (
        sources.selectExpr(
            "source_number", "source_size", "bigint(round(target)) AS quota"
        )
        .filter("quota > 0")
        .withColumn("n_blocks", F.expr(f"(source_size - 1) div {block_words} + 1"))
        .withColumn("n_draws", F.expr(n_draws_sql))
    )
    n_shards = (quotas.agg(F.sum("n_draws")).first()[0] or 0) // shard_blocks + 1

    # Explode in two stages so that a large source's draws are distributed across the cluster.
    counts = (
        quotas.selectExpr(
            "source_number",
            "n_draws",
            f"explode(sequence(0, n_draws - 1, {_DRAWS_PER_ROW})) AS first",
        )
        .repartition(get_shuffle_partitions(sources))
        .selectExpr(
            "source_number",
            f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, n_draws) - 1)) AS draw",
        )
        .groupBy(
            "source_number",
            F.expr(f"pmod(xxhash64({seed}, source_number, draw), {n_shards}) AS shard"),
        )
        .count()
    )
    counts = with_running_total(
        counts, "drawn", F.col("count"), "source_number", F.col("shard")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("turn", "source_number"), "source_number", "turn"
    )
    slots = (
        counts.repartition(get_shuffle_partitions(sources), "shard")
        .selectExpr(
            "source_number",
            "shard",
            "explode(sequence(drawn, drawn + count - 1)) AS turn",
        )
        .withColumn("slot", F.row_number().over(shard_window) - 1)
        .join(quotas, "source_number")
        .withColumns(
            {"epoch": F.expr("turn div n_blocks"), "index": F.expr("turn % n_blocks")}
        )
    )
    # Exclude a source's trailing partial block from the permutation so that all blocks before the final slot are full.
    n_full_blocks = F.expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        F.col("index"), n_full_blocks, F.xxhash64(F.lit(seed), "source_number", "epoch")
    )
    return slots.select(
        "shard",
        "slot",
        "source_number",
        "epoch",
        F.when(F.col("index") < n_full_blocks, permuted_index)
        .otherwise(F.col("index"))
        .alias("block"),
        F.expr(
            f"least({block_words}, quota - epoch * source_size - index * {block_words}) AS room"
        ),
    )


def _join_text_spans(
    doc_spans: DataFrame, documents: DataFrame, plan: MixPlan
) -> DataFrame:
    """Add `parts`, the text of each span in `spans`, and the input `row` with its text replaced by those parts."""
    # Wrapping in a single-element array makes Spark split the text once instead of once per span.
    parts_sql = r"""transform(
        array(regexp_extract_all(row.text, r'\S+\s*', 0)),
        units -> transform(spans, span -> array_join(slice(units, int(span.first_word) + 1, int(span.n_words)), ''))
    )[0]"""
    is_fully_sampled = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.n_words) = size"
    )
    text = F.when(is_fully_sampled, F.col("row.text")).otherwise(
        F.array_join(F.expr(parts_sql), "")
    )
    unique_docs = deduplicate_by_key(documents, document_identity("source"))
    if has_hot_keys(plan.ledger, F.col("document")):
        joined = salted_left_join(doc_spans, unique_docs, "document", "offset")
    else:
        joined = doc_spans.join(unique_docs, "document")
    return joined.withColumns(
        {"parts": F.expr(parts_sql), "row": F.col("row").withField("text", text)}
    )
