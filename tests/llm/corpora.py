"""Small synthetic corpora and helpers for the corpus tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "  Leading and trailing  ",
    "It's 3.14, isn't it? WE'LL see...",
    "no break space\u0085and\x1cseparator\x00nul",
    "é É İstanbul ΟΔΟΣ Straße ́ ﬁ ½",
    "日本語の文 \U0001f600\U0001f3fd \U00020000",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "x" * 3000,
    "ab" * 700 + " " * 90 + "=" * 200,
    "again " * 2000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score predicted kept n_tokens n_words group node root row piece ids carried document rule".split()

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (``doc_id``, ``text``) rows, adding columns with conflicting names."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_LOWER_CASE) if lower else text or "",
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ka lo mi ne su ta ri po ve du".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def compute_component_ids(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, propagating labels until convergence."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids
