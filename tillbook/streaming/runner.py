"""Shared infrastructure for streaming jobs: checkpointing, sink tables and exactly-once writes.

No job uses a watermark, because orders can arrive weeks late and must not be dropped. Additive
metrics are kept in Spark's state store; jobs that revise earlier output read it from their tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.keyed import union_by_name
from tillbook.storage import materialize, scratch_scope, target_or_scratch
from tillbook.storage.table import Table

# State never expires, so use RocksDB to keep it on disk rather than on the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Readers of a sink table have this many micro-batches to finish before their files may be deleted.
_RETAINED_VERSIONS = 12


class IdempotentSink(Table):
    """A sink table that records the last committed epoch and skips replayed micro-batches."""

    def has_epoch(self, epoch: int) -> bool:
        return self.progress is not None and epoch <= self.progress

    def replace_once(self, df: DataFrame, epoch: int) -> None:
        if not self.has_epoch(epoch):
            self.replace(df, epoch)

    def append_once(self, df: DataFrame, epoch: int) -> None:
        if not self.has_epoch(epoch):
            self.append(df, epoch)

    def upsert_once(
        self, df: DataFrame, epoch: int, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` once per epoch, also deleting keys in ``cleared`` that are not in ``df``.

        If no keys are affected, as is typical for exception tables, the table is not read.
        """
        if self.has_epoch(epoch):
            return
        df = materialize(df) if self.exists() else df
        affected_keys = union_by_name(
            frame.select(self.keys) for frame in (df, cleared) if frame is not None
        )
        if self.exists() and affected_keys.isEmpty():
            self.record(epoch)
        else:
            self.upsert(df, epoch, affected_keys)


class StreamJob(ABC):
    """Base class for a streaming job with its checkpoint and tables under ``<target>/<name>``.

    Each table records its last committed epoch. On restart, Spark replays the unfinished
    micro-batch, and tables that have already committed it skip the write.
    """

    name: str
    output: IdempotentSink

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.folder = f"{target_or_scratch(spark, target)}/{self.name}"
        self._tables: list[IdempotentSink] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. Aggregations emit only changed groups (update mode)."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch of ``transform`` output to all of the job's tables."""

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        by_month: str | None = None,
    ) -> IdempotentSink:
        table = IdempotentSink(
            self.spark, f"{self.folder}/{name}", keys, schema, by_month
        )
        self._tables.append(table)
        return table

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take)
        )
        with _with_default_conf(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the job's output table."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.output.read()

    def _take(self, batch_df: DataFrame, epoch: int) -> None:
        committed = [table.has_epoch(epoch) for table in self._tables]
        if any(committed):
            # Spark only commits a micro-batch's state when its rows are consumed. A skipped write
            # doesn't consume them, so force evaluation with a noop write.
            batch_df.write.format("noop").mode("append").save()
        if not all(committed):
            with scratch_scope():
                self.absorb(batch_df, epoch)
        for table in self._tables:
            table.discard_superseded(_RETAINED_VERSIONS)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` that are unset in the session. Queries copy them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
