"""Tests for hierarchical rendezvous hashing: load balance, key movement and slot numbering within shards."""

import json
import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyway.llm.queries import shard_assignment
from tallyway.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, spark_xxhash64, read_input_rows
from tests.support import assert_same_rows

N_KEYS = 100_000
SIXTEEN_SHARD_TOPOLOGY = Topology.regular(16)


def count_key_moves(spark, before: Topology, after: Topology) -> Counter:
    """Count the keys for each (old shard, new shard) pair."""
    move_counts = (
        spark.range(N_KEYS)
        .groupBy(before.place(F.col("id")), after.place(F.col("id")).alias("after"))
        .count()
    )
    return Counter({(old, new): count for old, new, count in move_counts.collect()})


def make_weighted_topology(**weights: float) -> Topology:
    return Topology(
        tuple(
            replace(shard, weight=weights.get(f"s{shard.number}", 1))
            for shard in SIXTEEN_SHARD_TOPOLOGY.shards
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = make_weighted_topology(s0=4, s5=0.5, s9=0)
    shard_sizes = Counter()
    for (_, shard), count in count_key_moves(
        spark, SIXTEEN_SHARD_TOPOLOGY, topology
    ).items():
        shard_sizes[shard] += count
    expected = [N_KEYS * shard.weight / 17.5 for shard in topology.shards]
    assert [shard_sizes[shard.number] for shard in topology.shards] == pytest.approx(
        expected, rel=0.06
    )


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    for old, new in count_key_moves(
        spark, SIXTEEN_SHARD_TOPOLOGY, make_weighted_topology(s0=3)
    ):
        levels = zip(
            SIXTEEN_SHARD_TOPOLOGY.shards[old].path,
            SIXTEEN_SHARD_TOPOLOGY.shards[new].path,
            SIXTEEN_SHARD_TOPOLOGY.shards[0].path,
        )
        assert next(
            (
                new_node == upweighted_node
                for old_node, new_node, upweighted_node in levels
                if old_node != new_node
            ),
            True,
        )


def test_rebalancing_within_a_rack_does_not_affect_other_racks(spark):
    assert {
        pair
        for pair in count_key_moves(
            spark, SIXTEEN_SHARD_TOPOLOGY, make_weighted_topology(s0=1.5, s1=0.5)
        )
        if pair[0] != pair[1]
    } == {(1, 0)}


@pytest.mark.parametrize("n_shards", [1, 5, 6, 16])
def test_adding_a_shard_moves_keys_only_to_the_new_shard(spark, n_shards):
    topology = Topology.regular(n_shards)
    move_counts = count_key_moves(
        spark, topology, topology.grown(Topology.regular(n_shards + 1).shards[-1])
    )
    assert {new for old, new in move_counts if old != new} == {n_shards}


def test_shard_in_new_region_receives_keys_evenly_from_all_shards(spark):
    move_counts = count_key_moves(spark, SIXTEEN_SHARD_TOPOLOGY, Topology.regular(17))
    assert [move_counts[old, 16] for old in range(16)] == pytest.approx(
        [N_KEYS / 17 / 16] * 16, rel=0.2
    )


def test_shard_assignment_includes_every_row_with_contiguous_slots(spark, corpus_dir):
    report = shard_assignment(spark, corpus_dir).collect()
    slots_by_shard = defaultdict(list)
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text in read_input_rows(corpus_dir)
    ]
    assert_same_rows(
        [row[:4] for row in report],
        [(i, len(text) + 1, zlib.crc32(text), "key") for i, text in contents],
    )
    for row in report:
        slots_by_shard[row.shard].append(row.slot)
        assert 0 <= row.shard < 16 and row.grown_shard in (row.shard, 16)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in report}) == len(
        {row.doc_id for row in report}
    )


def test_slots_do_not_depend_on_partitioning(spark, corpus):
    rows = [(doc_id % 300, str(doc_id)) for doc_id in range(900)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    other_df = other_session.createDataFrame(corpus(rows[::-1]).toArrow())
    assert_same_rows(
        assign_shards(corpus(rows), SIXTEEN_SHARD_TOPOLOGY),
        assign_shards(other_df, SIXTEEN_SHARD_TOPOLOGY),
    )


def test_write_shards_round_trips_documents(corpus, tmp_path):
    write_shards(corpus(EDGE_CASE_ROWS), Topology.regular(3), str(tmp_path / "shards"))
    assert_same_rows(
        pq.read_table(
            tmp_path / "shards", columns=["doc_id", "text", "lang", "source"]
        ),
        EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize(
    "shards", [(), (Shard("a", "b", 0, -1),), (Shard("a", "b", 0), Shard("a", "c", 0))]
)
def test_rejects_invalid_topologies(shards):
    with pytest.raises(ValueError):
        Topology(shards)


def test_placement_matches_reference_tree_traversal(spark):
    topology = make_weighted_topology(s0=3, s5=0, s9=0.5)

    def find_shard(key: int) -> int:
        shards = [shard for shard in topology.shards if shard.weight]
        for depth in (1, 2, 3):
            weights = Counter()
            for shard in shards:
                weights[shard.path[:depth]] += shard.weight
            uniform = {
                path: (spark_xxhash64(json.dumps(path), np.int64(key)) % 2**64 + 1)
                / 2**64
                for path in weights
            }
            best_path = max(
                weights, key=lambda path: math.log(uniform[path]) / weights[path]
            )
            shards = [shard for shard in shards if shard.path[:depth] == best_path]
        return shards[0].number

    assignments = spark.range(-1000, 1000).select("id", topology.place(F.col("id")))
    assert_same_rows(
        assignments, [(key, find_shard(key)) for key in range(-1000, 1000)]
    )
