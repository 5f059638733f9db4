"""Read Parquet file streams and replay landed tables as streams for backfills."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.functions.validity import all_of
from cineledger.schemas import Fields, to_ddl
from cineledger.streaming.job import StreamJob
from cineledger.workspace import new_scratch_path, scratch_space

DEFAULT_REPLAY_CHUNKS = 3
MAX_BATCH_BYTES = 256 * 2**30


class ReplaySource(NamedTuple):
    """A table to replay and a non-null numeric column that increases with each row's arrival time."""

    table: DataFrame
    arrival: Column


def read_stream(
    spark: SparkSession, folder: str, fields: Fields, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder``, with a soft limit of ``max_bytes`` per micro-batch."""
    return (
        spark.readStream.schema(to_ddl(fields))
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(folder)
    )


def replay(
    job: StreamJob, *sources: ReplaySource, num_chunks: int = DEFAULT_REPLAY_CHUNKS
) -> DataFrame:
    """Replay the sources in chunks, resume the job after each chunk, and return its result."""
    with scratch_space(job.spark):
        input_dirs = [new_scratch_path(job.spark, "inbox") for _ in sources]
        for chunks in zip(
            *(_split_by_arrival(source, num_chunks) for source in sources), strict=True
        ):
            streams = []
            for chunk_df, input_dir in zip(chunks, input_dirs, strict=True):
                chunk_df.write.parquet(input_dir, mode="append")
                streams.append(read_stream(job.spark, input_dir, dict(chunk_df.dtypes)))
            job.catch_up(*streams)
    return job.result()


def _split_by_arrival(source: ReplaySource, num_chunks: int) -> Iterator[DataFrame]:
    """Split the source table by arrival order into ``num_chunks`` chunks of roughly equal size."""
    df, arrival = source
    percentiles = [index / num_chunks for index in range(num_chunks)]
    lower_bounds = (
        df.agg(F.percentile_approx(arrival, percentiles, 100)).first()[0]
        or [0] * num_chunks
    )
    for start, stop in pairwise([None, *lower_bounds[1:], None]):
        conditions = [F.lit(True)]
        if start is not None:
            conditions.append(arrival >= start)
        if stop is not None:
            conditions.append(arrival < stop)
        yield df.filter(all_of(conditions))
