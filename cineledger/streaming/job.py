"""Base class for streaming jobs that commit each micro-batch to a table set atomically and exactly once."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cineledger.sources.table_set import Table, TableSet, Transaction
from cineledger.workspace import scratch_space


class StreamJob(ABC):
    """Incrementally maintain ``tables`` from streams of the landed tables named in ``sources``.

    The batch ID is committed atomically with the batch's rows. If the job stops between that commit
    and Spark's own checkpoint, Spark replays the batch after the restart and the job skips it.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[str, ...]]
    tables: ClassVar[tuple[Table, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, output: TableSet):
        self.spark = output.spark
        self.output = output
        output.tables |= {table.name: table for table in self.tables}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Stage one micro-batch's changes in the transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest commit."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        self.output.create()
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
            .option(
                "checkpointLocation",
                self.output.folder.path(f"_checkpoints/{self.name}"),
            )
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch IDs from a new checkpoint are not mistaken for replays.
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or self.name
        )
        with scratch_space(self.spark), self.output.transaction() as txn:
            if batch_id > txn.marks.get(query_id, -1):
                txn.marks[query_id] = batch_id
                self.apply(batch_df, txn)
            else:
                # Stateful operators only save their state if the whole batch is consumed.
                batch_df.write.format("noop").mode("append").save()
