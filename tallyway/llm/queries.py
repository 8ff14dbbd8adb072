"""Queries that run each operator on a full input table with default settings and report one row per item.

An input directory contains `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `toxic`) and
`embeddings` (`vec_id`, `embedding`), each stored as `NAME.parquet`. When an operator outputs texts or token
ids, the report contains their checksums so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.chosen_path import ChosenPathForest
from tallyway.llm.collocations import top_collocations
from tallyway.llm.columns import in_fold, text_or_empty, words
from tallyway.llm.divergence import audit_sources
from tallyway.llm.language_model import fit_language_model, score_texts
from tallyway.llm.minhash import minhash_groups
from tallyway.llm.mixing import cycled_weights, plan_source_mix
from tallyway.llm.packing import ID_BYTES, pack_sequences
from tallyway.llm.phrases import count_phrases
from tallyway.llm.quality import evaluate_quality
from tallyway.llm.search import quantise, top_inner_products
from tallyway.llm.sharding import Topology, assign_shards
from tallyway.llm.simhash import simhash_groups
from tallyway.llm.substrings import remove_repeats
from tallyway.llm.token_counts import with_token_counts
from tallyway.llm.toxicity import fit_toxicity, score_toxicity, estimate_toxic_fraction
from tallyway.llm.unigrams import count_tokens, unigram_scores
from tallyway.sources.folders import escape_glob
from tallyway.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_TOKEN_ID = 1


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic.

    One fifth of the documents is `held_out`: neither their labels nor their texts are used for training.
    The remaining toxic labels are the positive examples, and their fraction is the class prior.
    Exact and near duplicates count once in both.
    """
    documents = read_documents(spark, input_dir)
    held_out = in_fold(5, 0)
    labels = _read(spark, input_dir, "labels").filter(
        ~held_out & F.col("toxic").isin(0, 1) & F.isnotnull("doc_id")
    )
    training = documents.filter(~held_out)
    model = fit_toxicity(
        training, labels.filter("toxic = 1"), estimate_toxic_fraction(training, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(
    spark: SparkSession, input_dir: str, order: int = 2
) -> DataFrame:
    """Return each document's log10 probability under an n-gram model (`score`) and exact unigrams (`base_score`).

    One seventh of the documents is `held_out`, and both models are trained on the rest.
    """
    documents = read_documents(spark, input_dir).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    training = documents.filter("NOT held_out")
    scored = unigram_scores(
        score_texts(documents, fit_language_model(training, order)),
        count_tokens(training),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def shard_assignment(
    spark: SparkSession, input_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, and its `grown_shard` after adding one shard.

    `law` is always `key`: the shard depends only on the id and shard count, and rows only move to a new shard.
    """
    topology = Topology.regular(n_shards)
    expanded_topology = topology.grown(Topology.regular(n_shards + 1).shards[-1])
    metadata = read_documents(spark, input_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(metadata, topology, F.struct("doc_id", "text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        expanded_topology.place(F.col("doc_id")).alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return simhash_groups(read_documents(spark, input_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics, Mahalanobis distance within its language and source, and `kept` flag."""
    return evaluate_quality(read_documents(spark, input_dir)).drop("document")


def nearest_vectors(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` embeddings by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = _read(spark, input_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences = pack_sequences(
        read_documents(spark, input_dir), tokenizer_file, END_TOKEN_ID
    )
    chunk_token_ids = F.expr(
        f"substring(ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(chunk_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words per document that duplicate an earlier passage, and a digest of the remaining words."""
    deduplicated = remove_repeats(
        read_documents(spark, input_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_removed", words(text_or_empty()).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts = with_token_counts(
        read_documents(spark, input_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix whose source weights cycle through 5, 2 and 1."""
    return plan_source_mix(
        read_documents(spark, input_dir), cycled_weights(*SOURCE_WEIGHTS)
    ).usage()


def similar_documents(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Cluster documents by shingle similarity, returning each one's smallest connected id and `kept` flag."""
    return minhash_groups(
        read_documents(spark, input_dir), shingle_words, ChosenPathForest(min_percent)
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources in its language, and its 200 most distinctive terms."""
    return audit_sources(read_documents(spark, input_dir))


def collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words in each language."""
    return top_collocations(count_phrases(read_documents(spark, input_dir)))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table from an input directory.

    Text costs far more to process than to read, so a corpus with very few files is repartitioned across all cores.
    """
    documents = _read(spark, input_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if 4 * len(documents.inputFiles()) <= min(n_cores, 16)
        else documents
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(input_dir, table_name)))
