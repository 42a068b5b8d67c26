import numpy as np
import pyarrow as pa
import pytest

from fieldlens.llm.parcels import PACKED_RECORDS_SCHEMA, DistributedCounter


@pytest.mark.parametrize("fan_out", [6, 100], ids=["regions", "one_region"])
def test_counts_are_exact_and_hot_key_does_not_overload_a_shard(spark, fan_out):
    counter = DistributedCounter(n_batches=32, fan_out=fan_out)

    def report_counts(rows):
        batch_id = rows["id"][0].as_py()
        keys = np.array([0, (1 + batch_id % 4) << 61], np.uint64)
        return counter.report(
            batch_id, keys, np.array([1, 1]), np.array([2**40, batch_id])
        )

    def build_replies(packed_records):
        reports = counter.reports.unpack(packed_records)
        if np.count_nonzero(reports["key"] == 0) > fan_out:
            raise AssertionError("the common key fills a shard")
        return counter.reply(reports)

    def read_totals(packed_records):
        totals = DistributedCounter.totals(counter.replies.unpack(packed_records))
        return pa.table(
            {"batch": packed_records["address"][:1], "totals": [totals.ravel()]}
        )

    reports = (
        spark.range(32).groupBy("id").applyInArrow(report_counts, PACKED_RECORDS_SCHEMA)
    )
    replies = counter.hand_down(
        counter.gather(reports).applyInArrow(build_replies, PACKED_RECORDS_SCHEMA),
        reports,
    )
    totals = dict(
        counter.replies.deliver(replies)
        .applyInArrow(read_totals, "batch bigint, totals array<bigint>")
        .collect()
    )
    assert totals == {
        batch_id: [32, 8, 2**45, sum(range(batch_id % 4, 32, 4))]
        for batch_id in range(32)
    }
