"""Exact deduplication using Patricia tries, which compare full byte strings and are unaffected by hash collisions.

Each task first deduplicates its own partition in a trie, so a text with millions of duplicates is shuffled once per
task. The distinct strings are then repartitioned by length and content hash and inserted into a second trie, whose
terminal nodes store the smallest id. Keys in that trie are prefixed with the length and hash, so Spark's external
sort delivers rows one subtree at a time. Pending subtrees stay in Spark's spill files, and completed ones are flushed
whenever the trie exceeds its memory budget.
"""

import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.llm.batches import map_batches, slice_by_bytes
from cineledger.llm.words import collapse_whitespace
from cineledger.workspace import materialize, tidy

MAX_TRIE_BYTES = 2**24

_NODE_BYTES, _MEMBER_BYTES = 400, 40
_PARTIAL_DEDUP_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "owner": pa.int64(),
        "copies": pa.int64(),
    }
    | {"members": pa.list_(pa.int64())}
)
_CANONICAL_IDS_SCHEMA = pa.schema(
    {"entry": pa.int64(), "keep_id": pa.int64(), "group_size": pa.int64()}
)


@tidy
def exact_copies(docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null text is treated as empty, and texts are never truncated. Duplicate
    rows are counted separately. A null ``doc_id`` sorts last, so its row is kept only if every id in the group is
    null. Other columns are ignored, and empty input produces empty output.
    """
    input_docs = docs.select(F.col("doc_id").cast("long"), "text")
    locally_deduplicated = map_batches(
        input_docs,
        partial(_deduplicate_partition, trie_bytes),
        "text binary, text_sha256 string, owner long, copies long, members array<long>",
    )
    entries = materialize(
        locally_deduplicated.withColumn("entry", F.monotonically_increasing_id()),
        "texts",
    )
    sorted_entries = (
        entries.withColumns({"length": F.length("text"), "content": F.xxhash64("text")})
        .select("length", "content", "text", "owner", "copies", "entry")
        .repartition("length", "content")
        .sortWithinPartitions("length", "content")
    )
    canonical_ids = map_batches(
        sorted_entries,
        partial(_find_canonical_ids, trie_bytes),
        "entry long, keep_id long, group_size long",
    )
    members = entries.select("entry", "members", "text_sha256").join(
        canonical_ids, "entry"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.withColumn("doc_id", F.explode("members")).select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )


class TrieNode:
    """A trie node that stores the ``label`` of its incoming edge. A node is terminal if it has members."""

    __slots__ = ("label", "children", "owner", "copies", "members")

    def __init__(self, label: bytes):
        self.label, self.children = label, {}
        self.owner = None
        self.copies = 0
        self.members = []


class PatriciaTrie:
    """A compressed radix trie of byte strings. ``size`` is its estimated memory usage in bytes."""

    def __init__(self):
        self.root, self.size = TrieNode(b""), 0

    def insert(
        self, key: bytes, min_doc_id: int | None, count: int, member_id: int | None
    ) -> None:
        """Insert ``member_id`` under ``key``, representing ``count`` documents whose smallest id is ``min_doc_id``."""
        node, depth = self.root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = TrieNode(key[depth:])
                self.size += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                child = self._split(child, key[depth : depth + len(child.label)])
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.owner is None or (min_doc_id is not None and min_doc_id < node.owner):
            node.owner = min_doc_id
        node.copies += count
        node.members.append(member_id)
        self.size += _MEMBER_BYTES

    def drain(self) -> Iterator[tuple[bytes, TrieNode]]:
        """Yield each key and its terminal node in depth-first order, leaving the trie empty."""
        stack = [(b"", self.root)]
        self.root, self.size = TrieNode(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.members:
                yield key, node
            stack += [(key, child) for child in node.children.values()]

    def _split(self, child: TrieNode, other_label: bytes) -> TrieNode:
        """Split the edge to ``child`` where it diverges from ``other_label`` and return the new parent node."""
        diff_bits = int.from_bytes(child.label[: len(other_label)]) ^ int.from_bytes(
            other_label
        )
        prefix_length = len(other_label) - (diff_bits.bit_length() + 7) // 8
        parent, child.label = (
            TrieNode(child.label[:prefix_length]),
            child.label[prefix_length:],
        )
        parent.children[child.label[0]] = child
        self.size += _NODE_BYTES
        return parent


def _deduplicate_partition(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def flush() -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for text, node in trie.drain():
            rows.append(
                (
                    text,
                    hashlib.sha256(text).hexdigest(),
                    node.owner,
                    node.copies,
                    node.members,
                )
            )
            buffered_bytes += len(text)
            if buffered_bytes > trie_bytes:
                yield _to_record_batch(rows, _PARTIAL_DEDUP_SCHEMA)
                rows, buffered_bytes = [], 0
        yield _to_record_batch(rows, _PARTIAL_DEDUP_SCHEMA)

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            data, offsets = collapse_whitespace(batch["text"][row_slice])
            data, offsets = data.tobytes(), offsets.tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                trie.insert(data[start:stop], doc_id, 1, doc_id)
            if trie.size > trie_bytes:
                yield from flush()
    yield from flush()


def _find_canonical_ids(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, current_prefix = PatriciaTrie(), None

    def flush() -> pa.RecordBatch:
        return _to_record_batch(
            [
                (entry_id, node.owner, node.copies)
                for _, node in trie.drain()
                for entry_id in node.members
            ],
            _CANONICAL_IDS_SCHEMA,
        )

    for batch in batches:
        for length, content_hash, text, min_doc_id, count, entry_id in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            prefix = struct.pack(">iq", length, content_hash)
            if prefix != current_prefix and trie.size > trie_bytes:
                yield flush()
            current_prefix = prefix
            trie.insert(prefix + text, min_doc_id, count, entry_id)
    yield flush()


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
