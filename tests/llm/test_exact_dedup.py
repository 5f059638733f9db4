"""Test trie-based exact deduplication against a dict-based reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cineledger.llm.exact_dedup import MAX_TRIE_BYTES, PatriciaTrie, exact_copies
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows


@given(st.lists(st.text("ab\x00", max_size=6).map(str.encode)))
def test_trie_keeps_smallest_id_per_key(keys):
    trie = PatriciaTrie()
    for doc_id, key in reversed(list(enumerate(keys))):
        trie.insert(key, doc_id, 1, doc_id)
    actual = sorted((key, node.owner, node.copies) for key, node in trie.drain())
    assert actual == sorted(
        (key, keys.index(key), count) for key, count in Counter(keys).items()
    )
    assert trie.size == 0 and not list(trie.drain())


@pytest.mark.parametrize("trie_bytes", [MAX_TRIE_BYTES, 1])
def test_duplicate_groups_match_dict_reference(spark, many_partitions, trie_bytes):
    rng = random.Random(0)
    long_text = "long " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot  text"] * 300,
        long_text,
        long_text + "end",
        long_text,
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 6))) for _ in range(500)]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert rows(
        exact_copies(make_documents(spark, enumerate(texts)), trie_bytes)
    ) == sorted(expected)


def test_null_ids_duplicate_rows_and_empty_input(spark):
    docs = make_documents(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    actual = rows(exact_copies(docs), "doc_id", "keep_id", "group_size", "kept")
    assert actual == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
    ]
    assert exact_copies(make_documents(spark, [])).collect() == []
