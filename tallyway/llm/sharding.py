"""Assign documents to shards by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child of the current node scores ln(u) / weight, where u is a hash of the document
id and the child's name, and the highest score is selected. Children are thus selected in proportion to
their weights, and no score depends on a sibling. When weights change, a document therefore moves only if
one of the two subtrees where its old and new paths diverge has changed weight.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.columns import document_identity, unique_column_name
from tallyway.llm.skew import with_hot_key_row_numbers, with_running_total

_TOPOLOGY_DEPTH = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology. A shard with weight 0 receives no documents."""

    region: str
    rack: str
    number: int
    weight: float = 1.0

    @property
    def path(self) -> tuple:
        """The (region, rack, number) path from the root to this shard."""
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class Topology:
    """A tree of shards. A region or rack's weight is the sum of its children's, unless `pinned` overrides it by path."""

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        weights = [shard.weight for shard in self.shards]
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError(
                "weights must be positive; only shards, and not all of them, may weigh 0"
            )

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> Topology:
        """Build a topology of equally weighted shards, numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(n_shards)]
        return cls(
            tuple(
                Shard(f"region-{r // racks_per_region}", f"rack-{r}", n)
                for n, r in enumerate(racks)
            )
        )

    def grown(self, shard: Shard) -> Topology:
        """Return a copy with `shard` added, such that documents move only to the new shard.

        To guarantee this, its region and rack are pinned to their current weights if they exist. In a new region
        the shard takes its full share from all other shards; in an existing rack it splits that rack's share.
        """
        weights = self._weights()
        ancestor_weights = {
            path: weights[path]
            for path in (shard.path[:1], shard.path[:2])
            if path in weights
        }
        return Topology((*self.shards, shard), {**self.pinned, **ancestor_weights})

    def place(self, key: Column) -> Column:
        """Return the shard number for an integer key. Null is treated like any other key."""
        weights = self._weights()

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(child.path, key.cast("long")), 11) + 0.5
            ) / 2.0**53
            return F.struct(
                F.log(uniform) / child.weight, child.leads_to.alias("leads_to")
            )

        node, parents = F.lit(0), [()]
        for depth in range(1, _TOPOLOGY_DEPTH + 1):
            paths, children = [
                path for path in weights if len(path) == depth
            ], defaultdict(list)
            for index, path in enumerate(paths):
                child_id = path[-1] if depth == _TOPOLOGY_DEPTH else index
                children[path[:-1]].append(
                    {
                        "path": json.dumps(path),
                        "weight": weights[path],
                        "leads_to": child_id,
                    }
                )
            level = F.lit(json.dumps([children[parent] for parent in parents]))
            level = F.from_json(
                level, "array<array<struct<path string, weight double, leads_to int>>>"
            )
            node, parents = (
                F.array_max(F.transform(level[node], score_child)).leads_to,
                paths,
            )
        return node

    def _weights(self) -> dict[tuple, float]:
        """Return the weight of every node that can receive documents, keyed by path."""
        weights = defaultdict(
            float, {shard.path: shard.weight for shard in self.shards if shard.weight}
        )
        for depth in range(_TOPOLOGY_DEPTH, 1, -1):
            for path in [path for path in weights if len(path) == depth]:
                weights[path[:-1]] = self.pinned.get(
                    path[:-1], weights[path[:-1]] + weights[path]
                )
        return dict(weights)


def assign_shards(
    documents: DataFrame, topology: Topology, row_key: Column | None = None
) -> DataFrame:
    """Add `shard`, determined by `doc_id` and the topology, and `slot`, a pseudorandom 0-based position in the shard.

    Rows with the same id, or a null id, go to the same shard. Every row gets a distinct slot, including
    duplicates. Large shards and hot keys are numbered across many tasks. Slots are ordered by the hash of
    `row_key`, which defaults to the id and text; pass it explicitly for rows that no longer have their text.
    """
    row_key = document_identity() if row_key is None else row_key
    copy_col = unique_column_name(documents, "copy")
    sharded = with_hot_key_row_numbers(documents, copy_col, row_key).withColumn(
        "shard", topology.place(F.col("doc_id"))
    )
    return with_running_total(
        sharded, "slot", F.lit(1), "shard", F.struct(row_key, copy_col)
    ).drop(copy_col)


def write_shards(documents: DataFrame, topology: Topology, path: str) -> None:
    """Write the documents and their `slot` as Parquet, partitioned by shard. `path` must not already exist."""
    assign_shards(documents, topology).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
