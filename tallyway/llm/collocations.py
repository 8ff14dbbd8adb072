"""Per-language collocation extraction: frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.phrases import PhraseCounts
from tallyway.llm.skew import salted_left_join
from tallyway.operators.order_statistics import top_k_per_group

SCALE = 10**6


def top_collocations(
    counts: PhraseCounts, top: int = 2000, subsumption_percent: int = 80
) -> DataFrame:
    """Return the `top` multi-word phrases per language as `lang, rank, phrase, a, l, r, n, score`.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split of a phrase has
    part counts `l` and `r` and is scored by the Dice coefficient `2a / (l + r)` in millionths, rounded down.
    The lowest-scoring split is used, with ties going to the earliest. A phrase is dropped as a fragment if
    a longer frequent phrase containing it accounts for at least `subsumption_percent` of its occurrences.
    Ties in score are broken by `a` descending, then by phrase.
    """
    phrases_df = counts.phrases.selectExpr("lang", "phrase", "n_words", "count AS a")
    min_score_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored_df = (
        _split_candidates(
            _drop_phrase_fragments(phrases_df, subsumption_percent), phrases_df
        )
        .withColumn(
            "score",
            F.expr(
                f"{_to_decimal_sql('a')} * {2 * SCALE} div ({_to_decimal_sql('l')} + r)"
            ),
        )
        .groupBy("lang", "phrase", "a")
        .agg(min_score_split)
        .select("lang", "phrase", "a", "weakest.*")
    )
    # One language may hold nearly all phrases, so use a salted two-stage top-k to avoid skew.
    # With this many buckets, each stage ranks about sqrt(phrase count * top) rows per group at most.
    n_buckets = math.isqrt(phrases_df.count() // top) + 1
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    bucket_top_df = top_k_per_group(
        scored_df.withColumn("lane", F.xxhash64("phrase") % n_buckets),
        top,
        ["lang", "lane"],
        sort_order,
    )
    return (
        top_k_per_group(bucket_top_df, top, ["lang"], sort_order)
        .join(counts.totals, "lang")
        .selectExpr(
            "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        )
    )


def _drop_phrase_fragments(
    phrases_df: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase.

    Only one-word extensions need checking, since the most frequent containing phrase is always among them.
    """
    subphrases_sql = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    extension_counts_df = phrases_df.filter("n_words > 2").selectExpr(
        "lang", f"{subphrases_sql} AS phrase", "a"
    )
    return (
        phrases_df.filter("n_words > 1")
        .join(
            extension_counts_df.groupBy("lang", "phrase").agg(
                F.max("a").alias("longer")
            ),
            ["lang", "phrase"],
            "left",
        )
        .filter(
            f"longer IS NULL OR 100 * {_to_decimal_sql('longer')} < {subsumption_percent} * {_to_decimal_sql('a')}"
        )
        .drop("longer")
    )


def _split_candidates(candidates_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Return one row per candidate and split point `cut`, with the left and right part counts `l` and `r`.

    The join is salted because common words are hot keys.
    """
    join_key_sql = "(lang, substring_index(phrase, ' ', if(is_left, cut, cut - n_words)) AS phrase) AS part"
    parts_df = (
        candidates_df.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr("*", "explode(array(true, false)) AS is_left")
        .selectExpr("*", join_key_sql)
    )
    part_counts_df = phrases_df.selectExpr("(lang, phrase) AS part", "a AS count")
    return (
        salted_left_join(parts_df, part_counts_df, "part", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.expr("max(count) FILTER (WHERE is_left) AS l"),
            F.expr("max(count) FILTER (WHERE NOT is_left) AS r"),
        )
    )


def _to_decimal_sql(count_sql: str) -> str:
    """Return SQL that casts a count to decimal, so that products stay exact beyond 64 bits."""
    return f"cast({count_sql} AS decimal(20, 0))"
