"""Contract tests for all operators: empty tables, huge texts, column name conflicts, and no Python UDFs in native ones."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyway.llm import queries
from tallyway.llm.collocations import top_collocations
from tallyway.llm.divergence import audit_sources
from tallyway.llm.language_model import fit_language_model, score_texts
from tallyway.llm.minhash import minhash_groups
from tallyway.llm.mixing import (
    cycled_weights,
    plan_source_mix,
    build_mixed_documents,
    build_mixed_shards,
)
from tallyway.llm.packing import pack_sequences
from tallyway.llm.phrases import count_phrases
from tallyway.llm.quality import drop_low_quality
from tallyway.llm.search import top_inner_products
from tallyway.llm.sharding import Topology, assign_shards
from tallyway.llm.simhash import drop_near_duplicates
from tallyway.llm.substrings import remove_repeats
from tallyway.llm.token_counts import with_token_counts
from tallyway.llm.toxicity import fit_toxicity, score_toxicity
from tallyway.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    get_physical_plan,
    generate_text,
    write_corpus,
)
from tests.llm.test_simhash import simhash
from tests.support import assert_same_rows

REPORT_SCHEMAS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, distance double",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.similar_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.source_divergence: "lang string, source string, part string, item string, value bigint, rank int",
    queries.collocations: "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, "
    "score bigint",
}


def search(rows):
    vectors_df = rows.withColumns(
        {"vec_id": F.col("doc_id"), "vector": F.array(F.coalesce("n_chars", F.lit(0)))}
    )
    return top_inner_products(vectors_df, vectors_df)


def get_packing_tokenizer_path() -> str:
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


# Maps each name to (operator, whether it preserves the input columns).
OPERATORS = {
    "toxicity": (
        lambda rows: score_toxicity(
            rows, fit_toxicity(rows, rows.where("doc_id = 11"), 0.1)
        ),
        True,
    ),
    "language model": (lambda rows: score_texts(rows, fit_language_model(rows)), True),
    "sharded language model": (
        lambda rows: score_texts(rows, fit_language_model(rows), 0),
        True,
    ),
    "unigrams": (lambda rows: unigram_scores(rows, count_tokens(rows)), True),
    "sharding": (lambda rows: assign_shards(rows, Topology.regular(3)), True),
    "simhash": (drop_near_duplicates, True),
    "quality": (drop_low_quality, True),
    "search": (search, False),
    "packing": (
        lambda rows: pack_sequences(rows, get_packing_tokenizer_path(), end_id=1),
        False,
    ),
    "substrings": (remove_repeats, True),
    "token counts": (
        lambda rows: with_token_counts(rows, get_packing_tokenizer_path()),
        True,
    ),
    "mixing": (
        lambda rows: build_mixed_documents(
            rows, plan_source_mix(rows, cycled_weights(2, 1))
        ),
        True,
    ),
    "minhash": (minhash_groups, False),
    "divergence": (audit_sources, False),
    "collocations": (lambda rows: top_collocations(count_phrases(rows)), False),
    "mixed shards": (
        lambda rows: build_mixed_shards(
            rows, plan_source_mix(rows, cycled_weights(2, 1))
        ),
        False,
    ),
}


@pytest.fixture(scope="module")
def empty_reports(spark, tmp_path_factory):
    input_dir = write_corpus(tmp_path_factory.mktemp("empty [1]"), [])
    with ThreadPoolExecutor(5) as pool:
        return {
            report: pool.submit(report, spark, input_dir) for report in REPORT_SCHEMAS
        }


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_empty_input_returns_empty_report_with_expected_schema(empty_reports, report):
    report_df = empty_reports[report].result()
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in report_df.dtypes)
        == REPORT_SCHEMAS[report]
    )
    assert report_df.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(corpus, name):
    operator, preserves_columns = OPERATORS[name]
    base_df = corpus(EDGE_CASE_ROWS)
    extended_df = base_df.select(
        "*", *(F.lit("other").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )
    with ThreadPoolExecutor(2) as pool:
        expected, actual = pool.map(
            lambda rows: operator(rows).toArrow(), [base_df, extended_df]
        )
    assert_same_rows(actual.select(expected.column_names), expected)
    extras = actual.drop_columns(expected.column_names)
    assert set(extras.column_names) == (
        set(CONFLICTING_COLUMN_NAMES) - set(expected.column_names)
        if preserves_columns
        else set()
    )
    assert all(column.unique().to_pylist() == ["other"] for column in extras.columns)


@pytest.mark.parametrize("name", ["quality", "mixing", "mixed shards", "sharding"])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    corpus, monkeypatch, name
):
    documents_df = corpus(EDGE_CASE_ROWS[:3])
    plans = []
    original_checkpoint = type(documents_df).checkpoint
    monkeypatch.setattr(
        type(documents_df),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(OPERATORS[name][0](documents_df)))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if keyword in "".join(plans)
    ]


# Over 5 MB of synthetic words, larger than any operator's slice size. The content under test is at the very end.
N_FILLER_WORDS = 480_000
HUGE_TEXT = " ".join(
    [
        *(f"word{n:06d}" for n in range(N_FILLER_WORDS)),
        generate_text(0, 30),
        "grix waffle. " * 30,
    ]
)
N_WORDS = N_FILLER_WORDS + 90


def n_pieces(text: str) -> int:
    return len(
        sentencepiece.SentencePieceProcessor(
            queries.tokenizer_path(queries.COUNTING_TOKENIZER)
        ).encode(text)
    )


# For each report, a predicate that matches exactly one row if the text was processed without truncation.
END_OF_TEXT_CHECKS = {
    queries.toxicity_scores: lambda: "doc_id = 1000 AND predicted = 1",
    queries.language_model_scores: lambda: f"n_tokens = {N_WORDS + 1} AND score < -{N_WORDS}",
    queries.shard_assignment: lambda: f"size = {len(HUGE_TEXT.encode()) + 1} AND text_crc32 = {zlib.crc32(HUGE_TEXT.encode())}",
    queries.near_duplicates: lambda: f"fingerprint = '{simhash(HUGE_TEXT):016x}'",
    queries.quality_verdicts: lambda: f"n_words = {N_WORDS} AND n_repeat_words = 60",
    queries.packed_pieces: lambda: f"start + length = doc_tokens AND doc_tokens > {N_WORDS}",
    queries.repeated_passages: lambda: f"n_words = {N_WORDS} AND n_removed = 30 + 58",
    queries.token_counts: lambda: f"n_tokens = {n_pieces(HUGE_TEXT)}",
    queries.source_mix: lambda: f"size = {N_WORDS} AND taken = round(target)",
    queries.similar_documents: lambda: f"n_shingles = {N_FILLER_WORDS + 32}",
    queries.source_divergence: lambda: "source = 'books' AND item = 'word' AND rank = 1",
    queries.collocations: lambda: "phrase = 'grix waffle' AND a = 30 + 25",
}


@pytest.fixture(scope="module")
def huge_reports(spark, tmp_path_factory):
    rows = [
        (n, f"{generate_text(n, 30)} word {'' if n % 8 else 'grix waffle.'}")
        for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(200)]
    input_dir = write_corpus(
        tmp_path_factory.mktemp("huge"),
        [*rows, (1000, HUGE_TEXT, "en", "books")],
        labels,
    )

    def count_matching_rows(report) -> int:
        return report(spark, input_dir).where(END_OF_TEXT_CHECKS[report]()).count()

    with ThreadPoolExecutor(4) as pool:
        return {
            report: pool.submit(count_matching_rows, report)
            for report in END_OF_TEXT_CHECKS
        }


@pytest.mark.parametrize("report", END_OF_TEXT_CHECKS)
def test_five_megabyte_text_is_not_truncated(huge_reports, report):
    assert huge_reports[report].result() == 1
