"""Run streaming queries with exactly-once micro-batch writes to each target table."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmood.errors import ReelmoodError
from reelmood.runtime import clone_session, tidy_run
from reelmood.sources.files import HadoopFileSystem
from reelmood.sources.stored import KeyedTable, CommitMetadata, Table

# Streams constantly supersede their own writes. Retain this many for in-flight readers.
_MAX_RETAINED_WRITES = 20

DEFAULT_STATE_PARTITIONS = 8

# RocksDB keeps state off-heap and on local disk, and each batch checkpoints only its changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent methods for writing its output.

    Spark replays the incomplete batch after a crash. Each table records the stream's last batch ID
    in its commit metadata, so batches that are already committed are skipped.
    """

    rows: DataFrame
    stream_id: str
    number: int

    def append(self, table: Table, df: DataFrame) -> None:
        self._once(table, table.append, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._once(table, table.replace, df)

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        self._once(table, table.upsert, df)

    def _once(
        self,
        table: Table,
        write: Callable[[DataFrame, CommitMetadata], object],
        df: DataFrame,
    ) -> None:
        last_batch_key = f"last batch of stream {self.stream_id}"
        if table.notes.get(last_batch_key, -1) < self.number:
            write(df, {last_batch_key: self.number})
            table.discard_own_superseded(_MAX_RETAINED_WRITES)
        else:
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            self.rows.write.save(format="noop", mode="append")


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    Without an `interval`, such as "5 minutes", the query processes all available input and stops.
    Restarting with the same `checkpoint` resumes from there.

    `state_partitions` cannot change after a stateful query first starts, so size it for the cluster
    and the expected state growth.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = DEFAULT_STATE_PARTITIONS

    def pin(self, spark: SparkSession, name: str, value: object) -> None:
        """Persist a setting that checkpointed state depends on, and raise if it has changed."""
        fs = HadoopFileSystem(spark, self.checkpoint)
        path = f"{self.checkpoint}/settings/{name}"
        if not fs.exists(path):
            fs.write_text(path, str(value))
        elif (pinned := fs.read_text(path)) != str(value):
            raise ReelmoodError(
                f"{self.checkpoint} was started with {name}={pinned}, not {value}"
            )

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with tidy_run(batch_df.sparkSession):
                handler(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self, stream: DataFrame, handler: Callable[[MicroBatch], None], output_mode: str
    ) -> StreamingQuery:
        """Start a stateful streaming query.

        The state store needs its own configuration, so the stream is passed to a cloned session
        through a global temp view. Other jobs in the caller's session are not affected.
        """
        session = clone_session(stream.sparkSession)
        view_name = f"stream_{uuid.uuid4().hex}"
        session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        for option, value in _ROCKSDB_STATE_CONFIG.items():
            session.conf.set(option, value)
        database = session.conf.get("spark.sql.globalTempDatabase")
        stream.createGlobalTempView(view_name)
        try:
            isolated_stream = session.table(f"{database}.{view_name}")
        finally:
            session.catalog.dropGlobalTempView(view_name)
        return self.start(isolated_stream, handler, output_mode)
