"""Run streaming queries that write to a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmill.operators.sizing import choose_fixed_partition_count
from reelmill.session import clone_session
from reelmill.sinks import KeyedTable
from reelmill.sources.datasets import read_dataset, stream_dataset

_POLL_SECONDS = 0.1
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """The shared directory that holds a streaming query's output table and checkpoint.

    A query restarted on the same directory resumes from its checkpoint. With a trigger ``interval``
    such as ``"1 minute"`` it runs until stopped; otherwise it processes available data and stops.
    """

    folder: str
    interval: str | None = None

    @property
    def table_path(self) -> str:
        """The path of the output table."""
        return f"{self.folder}/table"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the checkpoint location and trigger."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], target: StreamTarget
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a table.

    Rows hold cumulative values rather than increments, so replaying a micro-batch after a restart
    is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, target.table_path, keys).upsert(batch_df)

    return target.writer(agg_df).outputMode("update").foreachBatch(upsert_batch).start()


def read_upserted_table(
    spark: SparkSession, keys: Sequence[str], target: StreamTarget
) -> DataFrame:
    """Read the current rows of a table written by ``start_upsert_stream``."""
    return KeyedTable(spark, target.table_path, keys).read()


def catch_up(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[DataFrame, StreamTarget], StreamingQuery],
    folder: str,
    stop_after: int | None = None,
) -> StreamTarget:
    """Run a query on a table's unprocessed files, resuming from the checkpoint in ``folder``.

    ``stop_after`` stops the query once that many micro-batches have completed, for example at the
    end of a maintenance window. The query runs in its own session, with off-heap RocksDB state and
    a partition count sized to the input table.
    """
    num_partitions = choose_fixed_partition_count(read_dataset(spark, data_dir, name))
    session = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": num_partitions, **_ROCKSDB_STATE_SETTINGS},
    )
    target = StreamTarget(folder)
    query = start(stream_dataset(session, data_dir, name), target)
    while not query.awaitTermination(_POLL_SECONDS):
        if stop_after is not None and len(query.recentProgress) >= stop_after:
            query.stop()
    return target
