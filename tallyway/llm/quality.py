"""Adaptive quality filtering per language and source, using only built-in Spark functions.

Two base rules reject very short or highly repetitive texts. Each remaining text is represented by a
feature vector and rejected if it is an outlier for its language and source. Outliers are measured
against a minimum covariance determinant (MCD) estimate, which is robust to low-quality texts.

Length is deliberately not a feature, so long texts are not penalised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.columns import document_identity, text_or_empty, words
from tallyway.llm.robust_covariance import chi2_quantile, fit_mcd, round_to_grid
from tallyway.llm.skew import checkpoint_step
from tallyway.session import broadcast_if_small, checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to its minimum standard deviation. Proportions use a square-root
# transform to stabilise their variance. Most clean texts have no symbols or repeats, so without
# a floor a single occurrence would give an infinite distance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Counts the words covered by duplicate windows. A cheap hash check skips the majority of texts, which have
# none. Otherwise, the windows are sorted to make duplicates adjacent, and their overlapping spans are merged.
_REPEAT_WORDS_SQL = f"""CASE
    WHEN n_windows = size(array_distinct(transform(
        slice(words, 1, n_windows), (word, i) -> xxhash64(slice(words, i + 1, {REPEAT_WINDOW}))))) THEN 0
    ELSE transform(
        array(sort_array(transform(slice(words, 1, n_windows),
            (word, i) -> named_struct('text', array_join(slice(words, i + 1, {REPEAT_WINDOW}), ' '), 'at', i)))),
        sorted -> aggregate(
            sort_array(filter(sorted,
                (one, i) -> one.text = get(sorted, i - 1).text OR one.text = get(sorted, i + 1).text).at),
            named_struct('covered', 0, 'last', -{REPEAT_WINDOW}),
            (seen, at) -> named_struct('covered', seen.covered + least(at - seen.last, {REPEAT_WINDOW}), 'last', at)
        ).covered)[0]
    END"""


def evaluate_quality(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `distance` and the `document` key for each input row.

    A text is kept if it passes the base rules and its Mahalanobis `distance` is within the `confidence`
    region of a normal distribution. Null and empty texts fail the base rules, and texts that fail them
    have a null distance. A null language or source is treated as an ordinary group value.

    Texts are deduplicated within each group before fitting, so duplicates do not bias the estimate.
    Groups of three or fewer texts are too small to have outliers.
    """
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    feature_vector = F.array(
        *(round_to_grid(F.expr(statistic)) for statistic in STATISTICS)
    )
    features = checkpoint(_compute_text_stats(documents, group_by)).withColumns(
        {
            "base_failed": base_failed,
            "vector": F.when(~base_failed, feature_vector),
            "group": F.struct(
                *(F.col("document")[name].alias(name) for name in group_by)
            ),
        }
    )
    points = (
        features.filter("NOT base_failed")
        .select("group", "document.text_hash", "vector")
        .distinct()
    )
    models = fit_mcd(
        checkpoint_step(points.drop("text_hash")), list(STATISTICS.values())
    )
    is_inlier = F.col("distance2") <= chi2_quantile(confidence, len(STATISTICS))
    return models.measure(features).select(
        "document.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.sqrt("distance2").alias("distance"),
        "document",
    )


def drop_low_quality(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Duplicate rows are kept or dropped together."""
    rejected = (
        evaluate_quality(documents, group_by, confidence)
        .filter("NOT kept")
        .select("document")
        .distinct()
    )
    keyed = documents.select(
        document_identity(*group_by).alias("document"), F.struct("*").alias("row")
    )
    return keyed.join(broadcast_if_small(rejected), "document", "left_anti").select(
        "row.*"
    )


def _compute_text_stats(documents: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the per-row text statistics used by the quality rules."""
    text = text_or_empty()
    tokenised = documents.select(
        document_identity(*group_by).alias("document"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    ).withColumn("n_windows", F.expr(f"greatest(size(words) - {REPEAT_WINDOW - 1}, 0)"))
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_capitals": "n_capitals",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEAT_WORDS_SQL,
    }
    return tokenised.selectExpr(
        "document", *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items())
    )
