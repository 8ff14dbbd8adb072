"""Near-duplicate detection using the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Chosen-path trees over the MinHash signatures of the
remaining sets then generate candidate groups. Only the candidates' texts are read again, to verify
each match against the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.chosen_path import ChosenPathForest, find_candidate_groups
from tallyway.llm.columns import document_identity, text_or_empty
from tallyway.llm.set_links import find_similar_set_roots
from tallyway.llm.shingles import shingle_set_summary, shingle_set
from tallyway.llm.skew import adaptive_left_join
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.session import broadcast_if_small, checkpoint


def minhash_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `forest.min_percent`.
    There are no false positives, and the false negative rate is bounded by `forest`. `component_id` is the
    smallest id in the connected component, or null if all of its ids are null. A row is `kept` if its id
    equals `component_id`, so all copies of a kept row are kept. A null or blank text has no shingles and
    matches nothing, and rows do not match just because they share an id.
    """
    return _assign_groups(documents, shingle_words, forest, block_weight).drop(
        "document"
    )


def drop_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Return the rows that `minhash_groups` marks as `kept`, with all their columns.

    The anti join uses only the keys of the dropped rows, so it shuffles no text if they are small enough to broadcast.
    """
    dropped_keys = (
        _assign_groups(documents, shingle_words, forest, block_weight)
        .filter("NOT kept")
        .select("document")
        .distinct()
    )
    keyed_docs = documents.select(
        document_identity().alias("document"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(dropped_keys), "document", "left_anti"
    ).select("row.*")


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    forest: ChosenPathForest,
    block_weight: int,
) -> DataFrame:
    """Return the output of `minhash_groups` with each row's identity key in a `document` column."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    summary = shingle_set_summary(text_or_empty(), shingle_words).alias("summary")
    signatures = documents.select(
        document_identity().alias("document"),
        F.monotonically_increasing_id().alias("node"),
        summary,
    )
    signatures = checkpoint(signatures.select("document", "node", "summary.*"))
    unique_sets = checkpoint(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("node", "document", "signature")).alias("first"),
            F.min("document.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "least_id", "copies")
    )
    candidate_groups = find_candidate_groups(unique_sets, forest)
    candidate_nodes = (
        candidate_groups.groupBy("node")
        .agg(F.min("leaf").alias("home"))
        .join(unique_sets.select("node", "document"), "node")
    )
    roots = find_similar_set_roots(
        candidate_groups,
        _load_shingle_sets(documents, candidate_nodes, shingle_words),
        forest.min_percent,
        block_weight,
    )

    members = unique_sets.join(roots, "node", "left")
    members = checkpoint(
        members.selectExpr(
            "digest", "least_id", "copies", "coalesce(root, node) AS root"
        )
    )
    components = members.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.sum("copies").alias("size")
    )
    labeled_members = adaptive_left_join(
        members, components.filter("size > 1"), "root", "digest"
    ).filter("size > 1")
    return adaptive_left_join(
        signatures, labeled_members.select("digest", "component_id"), "digest", "node"
    ).selectExpr(
        "document",
        "document.doc_id",
        "n_shingles",
        "coalesce(component_id, document.doc_id) AS component_id",
        "document.doc_id <=> coalesce(component_id, document.doc_id) AS kept",
    )


def _load_shingle_sets(
    documents: DataFrame, candidate_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per candidate node, with the shingle set of its `document` as `elements`."""
    texts = documents.select(document_identity().alias("document"), "text").join(
        broadcast_if_small(candidate_nodes), "document"
    )
    texts = top_k_per_group(texts.drop("document"), 1, ["node"], ["home"])
    return checkpoint(
        texts.select(
            "node", "home", shingle_set(F.col("text"), shingle_words).alias("elements")
        )
    )
