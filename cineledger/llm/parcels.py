"""Packed shuffle for small fixed-size records, of which a corpus has about one per word.

As Spark rows, these records would be several times the size of the corpus. Instead, documents are hash-partitioned
into fixed-size *groups* and the key space into *shards*, and all records for a sender-receiver pair are packed into
one binary *shuffle block*. Each group emits a key only once, so frequent keys cause no skew. Groups are determined by
the input rows alone, so they can be recomputed when the responses arrive or after an executor is lost.

In a very large corpus, a group has barely one record per shard. In that case the ``n`` senders and receivers are
bucketed into ``sqrt(n)`` ranges (*districts*) and the shuffle takes two stages, with records repacked at one relay
per pair of districts. At 100 TB, a 4 MB group then emits 5,000 blocks instead of one per word.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineledger.llm.batches import binary_array, flatten_bytes, find_run_boundaries

# ``places`` holds each record's index within a district: the receiver's before the relay, the sender's after it.
SHUFFLE_BLOCK_SCHEMA = "receiver int, sender int, records binary, places binary"
PARTITION_SIZE_CONF_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_ROW_OVERHEAD_BYTES = 64
# Below this many bytes of group text per block, the row overhead costs more than a second shuffle.
_MIN_SHUFFLE_BLOCK_BYTES = 32


@dataclass(frozen=True)
class ShufflePlan:
    """Routing between ``parts`` groups and the same number of shards, distributed over ``tasks`` tasks.

    ``district`` is the number of groups or shards per district, or 1 for a direct, single-stage shuffle.
    """

    parts: int
    tasks: int
    district: int = 1

    def groups_of(self, docs: DataFrame) -> GroupedData:
        """Group rows by a zero-based ``group`` id. The text is hashed too, so that null ids do not cause skew."""
        group_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.parts)).cast("int")
        return self.dealt(docs.withColumn("group", group_id), "group")

    def dealt(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Group rows by the id in ``partition_col``, assigning ids to tasks round-robin to balance the load."""
        return (
            df.repartitionById(self.tasks, partition_col) if self.tasks > 1 else df
        ).groupBy(partition_col)

    def wrap(
        self, records: np.ndarray, receivers: np.ndarray, sender: pa.Scalar
    ) -> pa.Table:
        """Pack records into shuffle blocks, preserving the input order for each receiver."""
        if self.district == 1:
            return _build_shuffle_blocks(records, receivers, sender.as_py())
        districts, local_ids = np.divmod(receivers.astype(np.int64), self.district)
        return _build_shuffle_blocks(
            records,
            sender.as_py() // self.district * self._districts + districts,
            sender.as_py(),
            local_ids,
        )

    def deliver(
        self, blocks: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``func`` to each receiver's blocks and return the response blocks."""
        return self._by_receiver(blocks).applyInArrow(
            lambda received: func(received), SHUFFLE_BLOCK_SCHEMA
        )

    def deliver_to(
        self,
        grouped: GroupedData,
        blocks: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the rows of each group or shard with its incoming blocks and apply ``func``."""
        cogrouped = grouped.cogroup(self._by_receiver(blocks))
        return cogrouped.applyInArrow(
            lambda rows, received: func(rows, received), schema
        )

    @property
    def _districts(self) -> int:
        return compute_num_partitions(self.parts, self.district)

    def _by_receiver(self, blocks: DataFrame) -> GroupedData:
        if self.district > 1:
            blocks = self.dealt(blocks, "receiver").applyInArrow(
                lambda received: self._relay(received), SHUFFLE_BLOCK_SCHEMA
            )
        return self.dealt(blocks, "receiver")

    def _relay(self, blocks: pa.Table) -> pa.Table:
        """Repack the records for one pair of districts from one block per sender to one per receiver."""
        blocks = blocks.sort_by("sender")
        source, target = divmod(blocks["receiver"][0].as_py(), self._districts)
        (data, _), (local_ids, offsets) = flatten_bytes(
            blocks["records"]
        ), flatten_bytes(blocks["places"])
        local_ids = local_ids.view(np.uint16)
        senders = np.repeat(
            blocks["sender"].to_numpy() % self.district,
            np.diff(offsets) // local_ids.itemsize,
        )
        receivers = target * self.district + local_ids.astype(np.int64)
        return _build_shuffle_blocks(
            data.view(f"V{len(data) // len(local_ids)}"),
            receivers,
            source * self.district,
            senders,
        )


def plan_shuffle(
    spark: SparkSession, corpus_bytes: int, group_bytes: int
) -> ShufflePlan:
    """Plan the shuffle for a corpus, using full waves of tasks within the session's advisory partition size."""
    advisory_size = spark.conf.get(PARTITION_SIZE_CONF_KEY, "64m")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    num_groups = compute_num_partitions(corpus_bytes, group_bytes)
    cores = spark.sparkContext.defaultParallelism
    district_size = (
        math.ceil(math.sqrt(num_groups))
        if num_groups * _MIN_SHUFFLE_BLOCK_BYTES > group_bytes
        else 1
    )
    return ShufflePlan(
        num_groups,
        min(
            num_groups, cores * compute_num_partitions(corpus_bytes, cores * task_bytes)
        ),
        district_size,
    )


def estimate_corpus_bytes() -> Column:
    """Return the aggregate used to size groups: total text bytes plus a fixed overhead per row."""
    return (
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
        + F.count("*") * _ROW_OVERHEAD_BYTES
    )


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(math.ceil(total_size / partition_size), 1)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard by its upper 32 bits, so that sorted hashes yield sorted shard ids."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)).view(
        np.int64
    )


def unpack_shuffle_blocks(blocks: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by sender, along with each record's sender."""
    blocks = blocks.sort_by("sender")
    (data, offsets), (local_ids, _) = flatten_bytes(blocks["records"]), flatten_bytes(
        blocks["places"]
    )
    records = data.view(dtype)
    senders = np.repeat(
        blocks["sender"].to_numpy().astype(np.int64),
        np.diff(offsets) // records.itemsize,
    )
    return records, senders + local_ids.view(np.uint16) if len(local_ids) else senders


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Like ``numpy.isin``, but with a hash table."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _build_shuffle_blocks(
    records: np.ndarray,
    receivers: np.ndarray,
    sender: int,
    local_ids: np.ndarray | None = None,
) -> pa.Table:
    """Build one block per receiver. Sorting is fastest on the narrowest dtype that fits the range of receiver ids."""
    relative_ids = receivers - receivers.min(initial=receivers.max(initial=0))
    order = np.argsort(
        relative_ids.astype(np.min_scalar_type(relative_ids.max(initial=0))),
        kind="stable",
    )
    receivers = receivers[order].astype(np.int32)
    boundaries = find_run_boundaries(receivers)
    num_blocks = len(boundaries) - 1
    return pa.table(
        {
            "receiver": receivers[boundaries[:-1]],
            "sender": np.full(num_blocks, sender, np.int32),
            "records": binary_array(records[order], boundaries),
            "places": (
                pa.nulls(num_blocks, pa.binary())
                if local_ids is None
                else binary_array(np.uint16(local_ids)[order], boundaries)
            ),
        }
    )
