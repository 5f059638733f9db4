"""Tests that anchor-and-extend deduplication matches a brute-force search over all word windows."""

import random
from collections import Counter

import pytest

from cineledger.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words, words_of
from tests.support import rows


def brute_force_dedup(texts, width):
    first_doc_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        words = words_of(text)
        windows = enumerate(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )
        duplicate_starts = [
            i
            for i, window in windows
            if first_doc_by_window.setdefault(window, doc_id) < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(
    ("width", "group_bytes", "id_step"),
    [(13, 2**22, 1), (13, 3000, 2**55), (4, 3000, 1)],
)
def test_deduplication_matches_brute_force(
    spark, many_partitions, width, group_bytes, id_step
):
    rng = random.Random(width)
    passage, texts = generate_words(rng, 60), EDGE_CASE_TEXTS * 2
    for _ in range(150):
        start = rng.randrange(45)
        span = passage[start : start + rng.randint(11, 16)]
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(9))
                + span
                + generate_words(rng, rng.randrange(3))
            )
        )
    texts += ["\n".join(rng.choices("ab", k=60)) for _ in range(60)]
    rng.shuffle(texts)
    texts = [((i - 100) * id_step, text) for i, text in enumerate(texts)]
    deduped_df = remove_duplicate_spans(
        make_documents(spark, texts), width, keep_layout=False, group_bytes=group_bytes
    )
    assert rows(deduped_df, "doc_id", "n_words", "n_removed", "text") == list(
        brute_force_dedup(texts, width)
    )


def test_removes_window_length_spans_at_every_offset_and_keeps_shorter_spans(spark):
    texts = []
    for offset in range(7):
        for length in (12, 13):
            span = " ".join(f"{offset}.{length}.{i}" for i in range(length))
            texts += [
                (len(texts), "before " * offset + span + " after"),
                (len(texts) + 1, span),
            ]
    deduped_df = remove_duplicate_spans(make_documents(spark, texts), group_bytes=300)
    assert [n_removed for _, n_removed in rows(deduped_df, "doc_id", "n_removed")] == [
        0,
        0,
        0,
        13,
    ] * 7


def test_preserves_layout_and_reports_maximal_duplicate_spans(spark):
    docs_df = make_documents(
        spark, [(1, "a b c d"), (2, "c d e"), (3, " x\n\na  b c\td e\ny a b c")]
    )
    (row,) = remove_duplicate_spans(docs_df, window=3).filter("doc_id = 3").collect()
    assert (row.text, list(map(tuple, row.repeats))) == (" x\n\ny ", [(1, 5), (7, 3)])
    assert (row.group, row.carried, row.n_words) == ("extra", "extra", 10)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents(
        spark, [(None, "a b"), (5, "a b"), (5, "a b"), (None, "c d"), (None, "c d")]
    )
    actual = Counter(rows(remove_duplicate_spans(docs_df, window=2), "doc_id", "text"))
    assert actual == {(None, ""): 1, (5, "a b"): 2, (None, "c d"): 2}
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []


def test_text_is_shuffled_once(spark, data_root):
    deduped_df = remove_duplicate_spans(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
