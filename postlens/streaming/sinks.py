"""Exactly-once micro-batch output for ``foreachBatch`` and a small query runner.

``foreachBatch`` may run a batch again after a failure or a restart.
:class:`BatchSink` makes that harmless without deleting anything: each attempt
writes to its own ``batch_id=<n>/attempt=<id>`` folder, then appends a commit
record; an attempt becomes visible only through its commit, a batch that is
already committed is not written again, and readers take one committed attempt per
batch.  Everything lives under a folder every executor can reach.
"""

from __future__ import annotations

import bz2
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.session import bounded_broadcast, read_if_exists

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"
# A partition of state costs every batch as much time as thousands of rows.
ROWS_PER_STATE_PARTITION = 50_000


class BatchSink:
    """Idempotent per-batch Parquet output under ``root``."""

    def __init__(self, root: str, partition_by: list[str] | None = None, files: int | None = None):
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []
        self.files = files

    @property
    def _data(self) -> str:
        return f"{self.root}/data"

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def _commit_log(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self._commits)

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        log = self._commit_log(spark)
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch unless it is already committed; returns whether it wrote.

        A committed batch is still computed: the stream's own state is saved
        only when every partition of the batch has been read.
        """
        spark = batch.sparkSession
        if self.committed(spark, batch_id):
            batch.write.format("noop").mode("overwrite").save()
            return False
        attempt = "a" + uuid.uuid4().hex[:12]
        out = batch.repartition(self.files) if self.files else batch
        writer = out.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self._data}/batch_id={batch_id}/attempt={attempt}")
        commit = spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
        commit.write.mode("append").parquet(self._commits)
        return True

    def commits(self, spark: SparkSession) -> DataFrame:
        """One commit record per batch (the first committed attempt)."""
        log = self._commit_log(spark)
        if log is None:
            return spark.createDataFrame([], "batch_id bigint, attempt string")
        return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows, each batch once; there must be a batch."""
        data = spark.read.option("basePath", self._data).parquet(self._data)
        chosen = bounded_broadcast(self.commits(spark))
        return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            lines = "\n".join(batch.column("line").to_pylist()).encode()
            # For short texts this takes a third less room than zstd.
            yield pa.RecordBatch.from_arrays([pa.array([len(lines)]), pa.array([bz2.compress(lines)], pa.binary())], ["size", "lines"])


def print_batch(batch: DataFrame, truncate: int | None = None) -> None:
    """Print every row of a micro-batch as a line of JSON; an empty batch prints nothing.

    ``truncate`` cuts texts to so many characters.  Every row must reach the console, so all partitions are compressed at once
    where they are, and then fetched one at a time: the driver never holds the batch.  Persist a batch that is also written
    elsewhere, or it is computed again.
    """
    if truncate is not None:
        batch = batch.select(*[F.left(c, F.lit(truncate)).alias(c) if kind == "string" else c for c, kind in batch.dtypes])
    lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    packed = lines.mapInArrow(_pack_lines, "size long, lines binary").persist()
    if packed.count():
        for row in packed.select("lines").toLocalIterator():
            print(bz2.decompress(row["lines"]).decode())
    packed.unpersist()


def state_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for the state of a stream of about ``rows`` rows: one for each core or more, but no more than the session's number."""
    return min(int(spark.conf.get(_PARTITIONS)), max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_STATE_PARTITION))


def _start_with_state_on_disk(writer: DataStreamWriter, partitions: int | None) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB; other queries of the session keep their own settings."""
    conf = SparkSession.active().conf
    settings = {_STATE_STORE: _ROCKSDB} | ({_PARTITIONS: str(partitions)} if partitions else {})
    before = {k: conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            conf.set(k, v)
        # A query copies the session's settings when it starts.
        return writer.start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def run(
    writer: DataStreamWriter,
    trigger: str | None = "available_now",
    wait_seconds: float | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query and wait for it.

    ``trigger``: ``"available_now"`` (process what is there, then stop),
    ``None`` (Spark's default: the next batch as soon as the last one ends) or
    a processing-time interval such as ``"60 seconds"``.  ``wait_seconds``
    bounds the wait (forever when None); the query is stopped after it.
    ``partitions`` is the number that a new query deals its state to; a
    restarted one keeps its own.
    """
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    query = _start_with_state_on_disk(writer, partitions)
    if wait_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(wait_seconds)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
