"""Exact top-k search by inner product, with dual cover trees over blocks of queries and data.

The upper level of the data's cover tree is spread over the cluster: centres that lie far apart cut the
space into cells, and a cell's vectors are indexed in blocks of bounded size. Queries are grouped by
the cell that promises them most and search a block of it first. A group then travels only to the
cells whose covering radius still lets them reach one of its k-th scores.

That skips most of the work where the vectors form clusters or differ in length. Where they fill many
dimensions evenly, no exact method can, and the cost is that of a blocked matrix product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import lengths_to_offsets, concat_ranges
from tallyway.llm.cover_tree import (
    SCORE_LIMIT,
    CoverTree,
    DualTreeSearch,
    build_tree,
    sample_farthest_points,
    deserialize_tree,
)
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.session import checkpoint

# The centres come from a sample. It shapes the cells, and so the cost, but never the result.
_MAX_CELLS = 2048
_CELLS_PER_BLOCK = 2
_SAMPLE_ROWS = 16_384
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SearchPlan:
    """The trees of all `query_block`s and `data_block`s, and the `pairs` of them to search.

    Small query blocks share a `convoy`, to which a data tree is sent only once.
    """

    query_trees: DataFrame
    data_trees: DataFrame
    pairs: DataFrame


def quantise(vector: Column, scale: int = 256) -> Column:
    """The integers floor(scale * x) of a vector.

    It is null if the vector is, or if a component is null or not finite. An integer that does not fit
    a long is an error.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    # NaN is greater than any number here, and a null component keeps the condition from being true.
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    integers = F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )
    return F.when(
        finite,
        integers.otherwise(F.raise_error("a scaled component does not fit a long")),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    block_rows: int = 8192,
    leaf_size: int = 64,
) -> DataFrame:
    """For each query, `query_id`, `rank`, `vec_id` and `score` of its `k` best matches, or of all if there are fewer.

    Both inputs have an integer `vec_id` and an integer `vector`, such as `quantise` gives. Ties go to
    the smaller id, and no query matches a row with its own id. Rows with a null id or vector take no
    part. A shorter vector counts as padded with zeros. A repeated data row can match each time; a
    repeated query id is asked once, with its greatest vector. A best match whose score does not fit a
    long is an error.
    """

    def search(asking: pa.Table, held: CoverTree) -> pa.Table:
        return pa.table(
            DualTreeSearch(
                _load_block_tree(asking),
                held,
                k,
                floor=asking["kth"][0].values.to_numpy(),
            ).run()
        )

    plan = plan_search(queries, data, k, block_rows, leaf_size)
    matches = _search_block_pairs(
        plan, search, "query_id long, vec_id long, score long"
    )
    best = top_k_per_group(matches, k, ["query_id"], [F.desc("score"), "vec_id"])
    overflow = F.raise_error(
        F.format_string(
            "the score of %d and %d does not fit a long", "query_id", "vec_id"
        )
    )
    score = F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(overflow)
    return best.select("query_id", "rank", "vec_id", score.alias("score"))


def plan_search(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int, leaf_size: int
) -> SearchPlan:
    """Index both sides, and find the pairs of blocks that can hold a best match."""
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _with_row_ids(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    data = _with_row_ids(data)
    n_axes = queries.union(data).selectExpr("zeroifnull(max(size(vector)))").first()[0]
    n_data = data.count()
    sample = data.filter(
        F.pmod(F.xxhash64("number"), F.lit(n_data // _SAMPLE_ROWS + 1)) == 0
    ).toArrow()["vector"]
    centres = sample_farthest_points(
        _to_matrix(sample, n_axes),
        min(_CELLS_PER_BLOCK * (n_data // block_rows) + 1, _MAX_CELLS),
    )

    data_trees, first_block = _build_block_index(
        data, centres, (centres**2).sum(axis=1) / 2, block_rows, leaf_size
    )
    data_trees = data_trees.selectExpr("block AS data_block", "cell", "radius", "tree")
    query_trees = _build_block_index(queries, centres, 0, block_rows, leaf_size)[
        0
    ].withColumnRenamed("block", "query_block")
    filled = data_trees.groupBy("cell").agg(
        F.max("radius"), F.collect_list("data_block").alias("blocks")
    )
    cells, radii = (
        column.to_numpy() for column in filled.drop("blocks").toArrow().columns
    )

    def probe(asking: pa.Table, held: CoverTree) -> pa.Table:
        search = DualTreeSearch(_load_block_tree(asking), held, k)
        search.run()
        kth = search.scores[:, -1]
        needed = cells[
            _is_candidate_cell(search.queries.vectors, kth, centres[cells], radii)
        ]
        found = {
            "kth": [kth],
            "targets": [
                concat_ranges(first_block[needed], np.diff(first_block)[needed])
            ],
        }
        return pa.table(
            {name: asking[name] for name in ("convoy", "query_block", "tree")} | found
        )

    nearest = "blocks[query_block % size(blocks)] AS data_block"
    first_pairs = query_trees.join(filled, "cell").selectExpr(
        "convoy", "query_block", nearest
    )
    schema = "convoy long, query_block long, tree binary, kth array<long>, targets array<long>"
    probed = checkpoint(
        _search_block_pairs(
            SearchPlan(query_trees, data_trees, first_pairs), probe, schema
        )
    )
    pairs = probed.select(
        "convoy", "query_block", F.explode("targets").alias("data_block")
    )
    return SearchPlan(
        probed.drop("targets"),
        data_trees,
        pairs.join(data_trees, "data_block", "left_semi"),
    )


def _build_block_index(
    rows: DataFrame,
    centres: np.ndarray,
    handicap: np.ndarray | int,
    block_rows: int,
    leaf_size: int,
) -> tuple[DataFrame, np.ndarray]:
    """The `tree` of each `block` of one side, with its `radius` around its `cell`; and each cell's first block."""
    rows = rows.withColumn("cell", _assign_cell(centres, handicap))
    sizes = np.bincount(*rows.groupBy("cell").count().toArrow().columns, len(centres))
    first_block = lengths_to_offsets(sizes // block_rows + 1)
    first_convoy = lengths_to_offsets(sizes) // block_rows

    def build(members: pa.Table) -> pa.Table:
        block = members["block"][0].as_py()
        cell = members["cell"][0].as_py()
        vectors = _to_matrix(members["vector"], centres.shape[1])
        built = {
            "block": block,
            "cell": cell,
            "convoy": first_convoy[cell] + block - first_block[cell],
            "radius": np.linalg.norm(vectors - centres[cell], axis=1).max(),
            "tree": build_tree(
                members["vec_id"].to_numpy(), vectors, leaf_size
            ).to_bytes(),
        }
        return pa.Table.from_pylist([built])

    blocks = f"array({', '.join(map(str, first_block))})"
    block = F.expr(
        f"{blocks}[cell] + pmod(xxhash64(number, 1), {blocks}[cell + 1] - {blocks}[cell])"
    )
    schema = "block long, cell long, convoy long, radius double, tree binary"
    return (
        checkpoint(
            rows.withColumn("block", block).groupBy("block").applyInArrow(build, schema)
        ),
        first_block,
    )


def _search_block_pairs(
    plan: SearchPlan, search: Callable[[pa.Table, CoverTree], pa.Table], schema: str
) -> DataFrame:
    """What `search` makes of each pair: the row of the query block, and the data tree."""

    def search_convoy(asking: pa.Table, held: pa.Table) -> pa.Table:
        tree = _load_block_tree(held)
        return pa.concat_tables(
            search(asking.slice(place, 1), tree) for place in range(len(asking))
        )

    pairs = checkpoint(plan.pairs)
    meeting = ["convoy", "data_block"]
    sides = (
        plan.query_trees.join(pairs, ["convoy", "query_block"]),
        plan.data_trees.join(pairs.select(*meeting).distinct(), "data_block"),
    )
    asking, held = (side.toDF(*side.columns).groupBy(*meeting) for side in sides)
    return asking.cogroup(held).applyInArrow(search_convoy, schema)


def _is_candidate_cell(
    queries: np.ndarray, kth: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Whether each cell can hold a vector that scores `kth` or more with any of the queries."""
    # The factor keeps rounding from dropping a tie.
    slack = radii + 1e-9 * (np.linalg.norm(centres, axis=1) + radii)
    reached = np.zeros(len(centres), bool)
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        part = slice(start, start + _ROW_BATCH_SIZE)
        bound = queries[part] @ centres.T + np.outer(
            np.linalg.norm(queries[part], axis=1), slack
        )
        reached |= (np.maximum(bound, -SCORE_LIMIT) >= kth[part, None]).any(axis=0)
    return reached


def _assign_cell(centres: np.ndarray, handicap: np.ndarray | int) -> Column:
    """The centre with the highest inner product less `handicap`. With half its squared length, that is the nearest."""

    def choose(vectors: pa.Array) -> pa.Array:
        parts = np.array_split(
            _to_matrix(vectors, centres.shape[1]), len(vectors) // _ROW_BATCH_SIZE + 1
        )
        return pa.array(
            np.concatenate(
                [(part @ centres.T - handicap).argmax(axis=1) for part in parts]
            )
        )

    return F.arrow_udf(choose, "long")("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_axes: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_axes), np.int64)
    matrix[np.arange(n_axes) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _load_block_tree(block: pa.Table) -> CoverTree:
    return deserialize_tree(block["tree"][0].as_py())


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """The usable rows, each with a number of its own, so that even repeated rows spread over the blocks."""
    usable = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    ).dropna()
    return checkpoint(usable.withColumn("number", F.monotonically_increasing_id()))
