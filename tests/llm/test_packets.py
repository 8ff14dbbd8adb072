"""Tests that the shuffle routes records to their buckets in full packets, regardless of bucket count."""

import numpy as np
import pyarrow as pa
import pytest

from tallyway.llm import packets
from tallyway.llm.packets import PACKET_SCHEMA, ShuffleRoute
from tests.support import assert_same_rows


def send_packets(spark, route: ShuffleRoute, n_tasks: int, n_records: int):
    """Return the packets produced when each task sends `range(n_records)`, bucketed by value modulo the bucket count."""

    def pack_records(_):
        yield route.pack(np.arange(n_records), np.arange(n_records) % route.n_buckets)

    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        pack_records, PACKET_SCHEMA
    )


@pytest.mark.parametrize("fan_out, n_hops", [(100, 1), (3, 3)])
def test_every_record_reaches_its_bucket(spark, monkeypatch, fan_out, n_hops):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    route = ShuffleRoute.to(11, np.dtype(np.int64))

    def unpack_bucket(bucket: pa.Table) -> pa.Table:
        numbers = route.unpack(bucket)
        return pa.table(
            {"bucket": pa.repeat(bucket["bucket"][0], len(numbers)), "number": numbers}
        )

    received = route.deliver(send_packets(spark, route, 4, 100)).applyInArrow(
        unpack_bucket, "bucket int, number long"
    )
    assert len(route.spans) == n_hops
    assert_same_rows(received, [(number % 11, number) for number in range(100)] * 4)


def test_packets_stay_full_with_a_million_buckets(spark):
    route = ShuffleRoute.to(10**6, np.dtype(np.int64))
    assert route.spans == (1000, 1)
    assert_same_rows(
        send_packets(spark, route, 2, 10**6).selectExpr(
            "count(*)", "count(DISTINCT bucket)"
        ),
        [(2000, 2000)],
    )
