"""Tests that shuffle blocks reach their target partitions in order, directly or through a relay."""

import numpy as np
import pyarrow as pa
import pytest

from cineledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    PARTITION_SIZE_CONF_KEY,
    ShufflePlan,
    plan_shuffle,
    unpack_shuffle_blocks,
)
from cineledger.llm.substring_dedup import remove_duplicate_spans
from tests.support import rows, settings

PARTS = 23


def test_shuffle_blocks_preserve_record_order_per_receiver():
    blocks = ShufflePlan(400, 1).wrap(
        np.uint32([5, 6, 7, 8]), np.array([300, 2, 300, 2]), pa.scalar(9)
    )
    assert blocks["receiver"].to_pylist() == [2, 300]
    assert [array.tolist() for array in unpack_shuffle_blocks(blocks, np.uint32)] == [
        [6, 8, 5, 7],
        [9, 9, 9, 9],
    ]


@pytest.mark.parametrize("district", [1, 5], ids=["straight", "relayed"])
def test_records_are_delivered_exactly_once_with_sender_id(spark, district):
    shuffle_plan = ShufflePlan(PARTS, 3, district)
    rng = np.random.default_rng(0)
    # The first partition sends no records, and the last partition receives none.
    receivers_by_sender = [
        rng.integers(PARTS - 1, size=10 * sender) for sender in range(PARTS)
    ]

    def send(partition):
        receivers = receivers_by_sender[partition["part"][0].as_py()]
        return shuffle_plan.wrap(
            np.arange(len(receivers), dtype=np.uint32), receivers, partition["part"][0]
        )

    def receive(partition, blocks):
        records, senders = unpack_shuffle_blocks(blocks, np.uint32)
        return pa.table(
            {
                "part": partition["part"],
                "found": [repr(list(zip(senders.tolist(), records.tolist())))],
            }
        )

    partitions = shuffle_plan.dealt(
        spark.range(PARTS).selectExpr("int(id) AS part"), "part"
    )
    received_df = shuffle_plan.deliver_to(
        partitions,
        partitions.applyInArrow(send, SHUFFLE_BLOCK_SCHEMA),
        receive,
        "part int, found string",
    )
    sent = [
        (target, (sender, record))
        for sender, receivers in enumerate(receivers_by_sender)
        for record, target in enumerate(receivers)
    ]
    assert rows(received_df) == [
        (
            partition_id,
            repr([entry for target, entry in sent if target == partition_id]),
        )
        for partition_id in range(PARTS)
    ]


@pytest.mark.parametrize("size", [10**10, 10**11, 10**12, 10**14])
def test_block_count_and_task_size_are_bounded_at_any_scale(spark, size):
    shuffle_plan = plan_shuffle(spark, size, 2**22)
    num_records = 600_000
    receivers = np.random.default_rng(1).integers(shuffle_plan.parts, size=num_records)
    assert (
        len(
            shuffle_plan.wrap(
                np.zeros(num_records, np.uint32),
                receivers,
                pa.scalar(shuffle_plan.parts - 1),
            )
        )
        < num_records / 16
    )
    assert size / shuffle_plan.tasks <= 2**26


def test_session_config_controls_task_size(spark):
    with settings(spark, {PARTITION_SIZE_CONF_KEY: "1g"}):
        assert 2**29 < 10**14 / plan_shuffle(spark, 10**14, 2**22).tasks <= 2**30


def test_span_deduplication_shuffles_text_once(spark):
    deduped_df = remove_duplicate_spans(
        spark.range(200).selectExpr("id AS doc_id", "repeat('word ', 20) AS text"),
        group_bytes=2**13,
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2 and "hashpartitioning" not in plan
