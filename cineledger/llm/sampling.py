"""Bounded, deterministic sampling for model training, independent of the input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.operators.rows import top_n


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows out of ``total_rows`` with the lowest key hashes, ranked by hash in ``rank_no``.

    Rows are prefiltered on the hash before the shuffle, so only about twice the sample size reaches a single task.
    """
    key_hash = F.xxhash64(key_col)
    return top_n(
        df.filter(
            key_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / max(total_rows, 1)
        ),
        [key_hash, key_col],
        sample_size,
    )
