"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let ``N(g)`` be the number of open
sequences with a gap (remaining capacity) of exactly ``g`` tokens. Each chunk is placed to minimise the sum of
``N(g) ** 2``. This keeps every gap size available, so later chunks can fill sequences exactly.

The algorithm is sequential, so chunks are hash-partitioned into fixed-size shards that are packed independently.
Only lengths are shuffled to the shards, and each shard is large enough that its leftover capacity is negligible.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.llm.token_counts import ID_BYTES, Vocabulary, token_ids
from cineledger.workspace import materialize_with_count

SEQUENCE_TOKENS = 4096
PIECES_PER_SHARD = 20_000

_SEQUENCE_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids`` (binary, as returned
    by ``token_ids``). All chunks of a document except the last are full. Null or empty text produces one chunk
    containing only ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    ids = F.concat(
        token_ids("text", vocabulary), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    chunk_bytes = capacity * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(chunk_bytes))
    chunk_array = F.transform(
        starts, lambda start: F.substr(F.col("ids"), start, F.lit(chunk_bytes))
    )
    chunks = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", F.posexplode(chunk_array).alias("piece", "ids")
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_BYTES).cast("long")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    The input must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed
    through. Chunks are placed longest first, with ties broken by ``doc_id`` and ``piece``. Among gaps of equal cost,
    the smallest is chosen. Every row is placed exactly once, and empty input produces no sequences.
    """
    input_chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = input_chunks.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
    )
    indexed_chunks, num_chunks = materialize_with_count(indexed_chunks, "pieces")
    shard_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"),
        F.lit(max(math.ceil(num_chunks / pieces_per_shard), 1)),
    )

    def pack_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "row")),
            ]
        )
        sequence_ids, offsets = place_and_repack(
            group["length"].fill_null(0).to_numpy(), capacity
        )
        base_sequence_id = group["shard"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": base_sequence_id + sequence_ids,
                "offset": offsets,
            }
        )

    lengths = indexed_chunks.select(
        "row", "given.doc_id", "given.piece", "given.length"
    ).withColumn("shard", shard_id)
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return indexed_chunks.join(assignments.hint("shuffle_hash"), "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids``, ``doc_ids`` and ``offsets`` in order."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def place_and_repack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the chunks, then repack those in underfilled sequences until the sequence count stops decreasing."""
    sequence_ids, offsets = place_by_sum_of_squares(lengths.tolist(), capacity)
    while True:
        is_underfilled = np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
        repacked_ids, repacked_offsets = place_by_sum_of_squares(
            lengths[is_underfilled].tolist(), capacity
        )
        if len(np.unique(repacked_ids)) >= len(np.unique(sequence_ids[is_underfilled])):
            return sequence_ids, offsets
        sequence_ids[is_underfilled], offsets[is_underfilled] = (
            sequence_ids.max() + 1 + repacked_ids,
            repacked_offsets,
        )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the chunks in the given order and return each one's zero-based sequence id and offset."""
    if not all(1 <= length <= capacity for length in lengths):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    open_sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a sequence at each gap size. New and full sequences cost 0.
    infeasible_cost = 2**30
    removal_costs = np.full(capacity + 1, infeasible_cost, np.int32)
    insertion_costs = np.ones(capacity + 1, np.int32)
    removal_costs[capacity] = insertion_costs[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_sequences_by_gap[gap])
        removal_costs[gap], insertion_costs[gap] = (
            1 - 2 * count if count else infeasible_cost
        ), 2 * count + 1

    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for chunk_index, length in enumerate(lengths):
        remaining_gap = int(
            (removal_costs[length:] + insertion_costs[:-length]).argmin()
        )
        gap = remaining_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = open_sequences_by_gap[gap].pop()
            update_costs(gap)
        if remaining_gap:
            open_sequences_by_gap[remaining_gap].append(sequence_id)
            update_costs(remaining_gap)
        sequence_ids[chunk_index], offsets[chunk_index] = sequence_id, capacity - gap
    return sequence_ids, offsets
