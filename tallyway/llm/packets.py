"""Pack many small records into a single Spark row for efficient shuffling.

Some shuffles have one record per word in the corpus. Per-row overhead would dominate, so tasks batch
the records into binary packets. Packets are byte-transposed (all first bytes, then all second bytes,
and so on), which lets shuffle compression remove the bytes that rarely change.

The number of buckets grows with the corpus, but the amount of data a task holds at once does not. To
keep packets full, each task's fan-out is capped. When there are more buckets than that, records are
routed in multiple hops: first to the right range of buckets, then to successively narrower ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

PACKET_SCHEMA = "bucket int, packet binary"
FAN_OUT = 8192
_MAX_TASKS = 1 << 16


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle route for one record type. After hop `i`, each record is within `spans[i]` buckets of its target."""

    record_type: np.dtype
    n_buckets: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, n_buckets: int, record_type: np.dtype) -> ShuffleRoute:
        """Build the route with the fewest hops, using roughly the same fan-out at each hop."""
        n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= n_buckets)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_buckets)
        return cls(
            record_type,
            n_buckets,
            tuple(
                fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))
            ),
        )

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records into `PACKET_SCHEMA` rows for the first hop. Must be called inside a Spark task."""
        # Salt with the partition id so that a retried task routes every record the same way as the failed attempt.
        return self._send(
            records,
            buckets.astype(np.int64),
            self.spans[0],
            TaskContext.get().partitionId(),
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets through all hops and group them by destination `bucket`."""
        for span, next_span in pairwise(self.spans):
            packets = self.by_bucket(packets).applyInArrow(
                self._forwarder(span, next_span), PACKET_SCHEMA
            )
        return self.by_bucket(packets)

    def unpack(self, bucket: pa.Table) -> np.ndarray:
        """Unpack all records in one group produced by `deliver`. Called inside a Spark task."""
        return _unpack_records(bucket["packet"], self.record_type)

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Group rows by `bucket`, spreading buckets evenly across tasks, which hash partitioning would not do."""
        return df.repartitionById(min(self.n_buckets, _MAX_TASKS), "bucket").groupBy(
            "bucket"
        )

    @property
    def _parcel_type(self) -> np.dtype:
        return np.dtype([("record", self.record_type), ("rest", "u4")])

    def _send(
        self, records: np.ndarray, buckets: np.ndarray, span: int, salt: int
    ) -> pa.RecordBatch:
        """Pack records for one hop. The sender's `salt` picks a bucket within each target range to balance the load."""
        if span == 1:
            return _pack_records(records, buckets)
        routed_records = np.empty(len(records), self._parcel_type)
        routed_records["record"], routed_records["rest"] = records, buckets % span
        return _pack_records(
            routed_records, buckets - routed_records["rest"] + salt % span
        )

    def _forwarder(self, span: int, next_span: int) -> Callable[[pa.Table], pa.Table]:
        def forward(packets: pa.Table) -> pa.Table:
            current_bucket = packets["bucket"][0].as_py()
            routed_records = _unpack_records(packets["packet"], self._parcel_type)
            buckets = routed_records["rest"].astype(np.int64) + (
                current_bucket - current_bucket % span
            )
            return pa.table(
                self._send(routed_records["record"], buckets, next_span, current_bucket)
            )

        return forward


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one `PACKET_SCHEMA` row per non-empty bucket, preserving their order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    packets = [
        byte_matrix[start:stop].T.tobytes()
        for start, stop in pairwise([*starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "packet": pa.array(packets, pa.binary())}
    )


def _unpack_records(packets: pa.ChunkedArray, record_type: np.dtype) -> np.ndarray:
    """Deserialize packets and concatenate their records into a single array."""
    record_size = record_type.itemsize
    byte_matrices = [
        np.frombuffer(packet, np.uint8).reshape(record_size, -1).T
        for packet in packets.to_numpy()
    ]
    records = np.empty(sum(map(len, byte_matrices)), record_type)
    if byte_matrices:
        np.concatenate(
            byte_matrices, out=records.view(np.uint8).reshape(-1, record_size)
        )
    return records
