"""Vocabulary divergence between the sources of a corpus, and each source's most distinctive terms.

Terms are runs of letters, with A to Z lowercased; every non-ASCII character counts as a letter. Within a
language, each source assigns each vocabulary term a share in parts per billion, with add-one smoothing:

    share = 1 + floor(10^9 * (count + 1) / (total count + vocabulary size))

The divergence from share `p` to share `q` is the chi-squared term `floor((p - q)^2 / q)`.
All arithmetic uses integers, so results do not depend on summation order.

The source-term matrix is sparse, so the divergence between two sources is not summed term by term. It is
decomposed into a baseline that treats every term as unseen in both, an adjustment for each source's own
terms, and a correction for shared terms. The first two need only a histogram of each source's counts. The
corrections come from pattern trees over the per-term rows, in which terms with equal counts in their
leading sources share a prefix and are corrected together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    chunk_by_size,
    lengths_to_offsets,
    split_words,
    texts_to_bytes,
    slice_text_batches,
    bytes_to_texts,
)
from tallyway.llm.pattern_tree import PatternTree
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.session import broadcast_if_small, checkpoint

SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
# Lowercases ASCII letters and replaces all other ASCII characters with spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
_SLICE_BYTES = 8 << 20
_ENTRIES_PER_TREE = 1 << 19
# Sources per self-join bucket: a task pairs this many of a language's sources with all the others.
_SOURCES_PER_LANE = 64


@dataclass(frozen=True)
class SourceVocabularies:
    """Smoothed per-source shares of each language's vocabulary terms.

    Attributes:
        groups: One row per `lang` and `source`, with its surrogate key `number`, the language's `n_sources` and
            `n_terms`, and `unseen`, the share assigned to terms absent from the source.
        shares: One row per group and observed `term`, with its `share` in the group and its language-wide `lang_share`.
    """

    groups: DataFrame
    shares: DataFrame


def audit_sources(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return the source divergence report as `lang, source, part, item, value, rank`.

    `part` is 'pair' for rows from `rank_source_pairs` and 'term' for rows from `top_distinctive_terms`.
    """
    vocabularies = count_vocabularies(documents, min_documents)
    pairs_df = rank_source_pairs(vocabularies).selectExpr(
        *_GROUP_COLUMNS, "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs_df.union(
        top_distinctive_terms(vocabularies, top_terms).selectExpr(
            *_GROUP_COLUMNS, "'term'", "term", "value", "rank"
        )
    )


def count_vocabularies(
    documents: DataFrame, min_documents: int = 3
) -> SourceVocabularies:
    """Count terms per source, keeping those with a document frequency of at least `min_documents` in their language.

    A null text, language or source is treated as the empty string, and duplicate rows are counted each time.
    Groups without any vocabulary terms are retained.
    """
    texts_df = documents.select(
        *(
            F.coalesce(F.col(name), F.lit("")).alias(name)
            for name in (*_GROUP_COLUMNS, "text")
        )
    )
    term_window = Window.partitionBy("lang", "term")
    counts_df = checkpoint(
        texts_df.mapInArrow(
            _count_terms,
            "lang string, source string, term string, count long, n_documents long",
        )
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("n_documents").alias("n_documents"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("n_documents", F.sum("n_documents").over(term_window))
        .filter(F.col("n_documents") >= min_documents)
        .withColumn("is_first", F.row_number().over(term_window.orderBy("source")) == 1)
        .drop("n_documents")
    )
    lang_window = Window.partitionBy("lang").orderBy("source")
    lang_window = lang_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups_df = broadcast_if_small(
        counts_df.unionByName(
            texts_df.select(*_GROUP_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("count")).alias("total"),
            F.count_if("is_first").alias("n_first"),
        )
        .select(
            "*",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("n_first").over(lang_window).alias("n_terms"),
            F.count("*").over(lang_window).alias("n_sources"),
        )
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS number",
            f"{_smoothed_share_sql('0', 'total')} AS unseen",
        )
    )
    shares_df = counts_df.join(groups_df, _GROUP_COLUMNS).selectExpr(
        *_GROUP_COLUMNS,
        "number",
        "unseen",
        "term",
        f"{_smoothed_share_sql('count', 'total')} AS share",
        f"{_smoothed_share_sql('lang_count', 'lang_total')} AS lang_share",
    )
    return SourceVocabularies(
        groups_df.select(*_GROUP_COLUMNS, "number", "n_sources", "n_terms", "unseen"),
        shares_df,
    )


def rank_source_pairs(vocabularies: SourceVocabularies) -> DataFrame:
    """Return each source's divergence `value` to every `other` source of its language, with a descending `rank`.

    The value is 0 for a language with an empty vocabulary. Ties are broken by the other source's name.
    """
    histograms = (
        vocabularies.shares.groupBy("number", "share")
        .agg(F.count("*").alias("n"))
        .groupBy("number")
    )
    histograms = histograms.agg(F.collect_list(F.struct("share", "n")).alias("levels"))
    # A source's shares sum to about 10^9, so its histogram has fewer than 50,000 distinct values.
    groups_df = checkpoint(vocabularies.groups.join(histograms, "number", "left"))
    max_bucket_sql = f"n_sources div {_SOURCES_PER_LANE}"
    bucketed_df = groups_df.selectExpr("*", f"number % ({max_bucket_sql} + 1) AS lane")
    replicated_df = groups_df.selectExpr(
        "lang",
        f"explode(sequence(0, {max_bucket_sql})) AS lane",
        "source AS other",
        *(f"{name} AS other_{name}" for name in ("number", "unseen", "levels")),
    )

    def build_adjustment_sql(histogram_column: str, chi_squared_sql: str) -> str:
        return f"zeroifnull(aggregate({histogram_column}, 0L, (sum, level) -> sum + level.n * ({chi_squared_sql} - both_unseen)))"

    uncorrected_divergence_sql = (
        f"n_terms * both_unseen + {build_adjustment_sql('levels', _chi_squared_term_sql('level.share', 'other_unseen'))}"
        f" + {build_adjustment_sql('other_levels', _chi_squared_term_sql('unseen', 'level.share'))} AS apart"
    )
    return (
        bucketed_df.join(replicated_df, ["lang", "lane"])
        .filter("number != other_number")
        .withColumn(
            "both_unseen", F.expr(_chi_squared_term_sql("unseen", "other_unseen"))
        )
        .selectExpr(
            *_GROUP_COLUMNS,
            "other",
            "number",
            "other_number",
            uncorrected_divergence_sql,
        )
        .join(
            _compute_pair_corrections(vocabularies.shares),
            ["number", "other_number"],
            "left",
        )
        .selectExpr(*_GROUP_COLUMNS, "other", "apart + zeroifnull(correction) AS value")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "other")
            ),
        )
    )


def top_distinctive_terms(vocabularies: SourceVocabularies, k: int = 200) -> DataFrame:
    """Return each source's top `k` overrepresented terms relative to its language, ranked by chi-squared `value`.

    Ties are broken by term.
    """
    scored_df = vocabularies.shares.filter("share > lang_share")
    scored_df = scored_df.selectExpr(
        *_GROUP_COLUMNS,
        "term",
        f"{_chi_squared_term_sql('share', 'lang_share')} AS value",
    )
    return top_k_per_group(scored_df, k, _GROUP_COLUMNS, [F.desc("value"), "term"])


def _smoothed_share_sql(count_sql: str, total_sql: str) -> str:
    return f"1 + cast({count_sql} + 1 AS decimal(20, 0)) * {SCALE} div greatest({total_sql} + n_terms, 1)"


def _chi_squared_term_sql(observed: str, expected: str) -> str:
    return f"(({observed} - {expected}) * ({observed} - {expected}) div {expected})"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts and document frequencies per group for each batch slice."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        text_bytes, offsets = texts_to_bytes(batch["text"])
        terms = split_words(
            bytes_to_texts(text_bytes.translate(_LETTER_TRANSLATION_TABLE), offsets)
        )
        vocabulary, term_codes = terms.distinct()
        lang_codes, source_codes = (
            pc.dictionary_encode(batch[name]).indices.to_numpy().astype(np.int64)
            for name in _GROUP_COLUMNS
        )
        _, first_row_idx, group_idx = np.unique(
            lang_codes * len(batch) + source_codes,
            return_index=True,
            return_inverse=True,
        )

        row_idx = terms.owners
        packed_keys, counts = np.unique(
            (group_idx[row_idx] * len(vocabulary) + term_codes) * len(batch) + row_idx,
            return_counts=True,
        )
        run_starts = np.flatnonzero(np.diff(packed_keys // len(batch), prepend=-1))
        group_idx, term_idx = np.divmod(
            packed_keys[run_starts] // len(batch), len(vocabulary)
        )
        term_stats = {
            "term": vocabulary.cast(pa.string()).take(term_idx),
            "count": np.add.reduceat(counts, run_starts),
            "n_documents": np.diff(run_starts, append=len(packed_keys)),
        }
        yield pa.record_batch(
            {
                name: batch[name].take(first_row_idx[group_idx])
                for name in _GROUP_COLUMNS
            }
            | term_stats
        )


def _compute_pair_corrections(shares_df: DataFrame) -> DataFrame:
    """Compute the shared-term `correction` for each pair of sources.

    Identical paths are aggregated first, then range-partitioned and sorted so that common prefixes land in the same tree.
    """
    path_col = F.sort_array(
        F.collect_list(F.struct("number", "share", "unseen"))
    ).alias("path")
    path_counts_df = (
        shares_df.groupBy("lang", "term")
        .agg(path_col)
        .filter("size(path) > 1")
        .groupBy("path")
        .count()
    )
    return (
        path_counts_df.repartitionByRange("path")
        .sortWithinPartitions("path")
        .mapInArrow(
            _compute_batch_corrections,
            "number long, other_number long, correction long",
        )
        .groupBy("number", "other_number")
        .agg(F.sum("correction").alias("correction"))
    )


def _compute_batch_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["path"]).to_numpy()
        for start, stop in chunk_by_size(lengths, _ENTRIES_PER_TREE):
            source_ids, share, unseen = (
                field.to_numpy()
                for field in batch["path"][start:stop].flatten().flatten()
            )
            source_ids, source_idx = np.unique(source_ids, return_inverse=True)
            items = np.unique(source_idx * (SCALE + 2) + share, return_inverse=True)[1]
            tree = PatternTree.of(
                items,
                lengths_to_offsets(lengths[start:stop]),
                batch["count"][start:stop].to_numpy(),
            )
            for node, ancestor, weight in tree.pairs():
                entry_idx = np.append(node, ancestor)
                other_idx = np.append(ancestor, node)
                pair_keys, pair_idx = np.unique(
                    source_idx[entry_idx] * len(source_ids) + source_idx[other_idx],
                    return_inverse=True,
                )
                totals = np.zeros(len(pair_keys), np.int64)
                corrections = _shared_term_correction(
                    share[entry_idx],
                    unseen[entry_idx],
                    share[other_idx],
                    unseen[other_idx],
                )
                np.add.at(totals, pair_idx, np.tile(weight, 2) * corrections)
                left, right = np.divmod(pair_keys, len(source_ids))
                yield pa.record_batch(
                    {
                        "number": source_ids[left],
                        "other_number": source_ids[right],
                        "correction": totals,
                    }
                )


def _shared_term_correction(
    share: np.ndarray,
    unseen: np.ndarray,
    other_share: np.ndarray,
    other_unseen: np.ndarray,
) -> np.ndarray:
    """Return a shared term's actual divergence minus the amount already counted by treating it as unseen in either source."""

    def chi_squared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    return (
        chi_squared(share, other_share)
        - chi_squared(share, other_unseen)
        - chi_squared(unseen, other_share)
        + chi_squared(unseen, other_unseen)
    )
