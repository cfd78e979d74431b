"""Message topics: reading and publishing broker records, in batch or as a stream.

A :class:`Topics` names where topics live.  With ``bootstrap_servers`` it uses
Spark's Kafka connector (``format("kafka")``; the
``spark-sql-kafka-0-10_2.13`` package must be on the classpath).  With
``folder`` it uses Parquet files in the broker's record layout (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), which is how landed topic dumps and offline tests are
stored.  Either way a record is identified by (topic, partition, offset); a
folder may hold exact copies of a record, and readers deliver each record
once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from postlens.sources.tables import latest_version, read_latest, write_version

# The broker's source schema.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_KEY = ["topic", "partition", "offset"]

# Offsets by which Kafka names a partition's first record and the one after its last.
_EARLIEST, _LATEST = -2, -1


def _offset_bounds(df: DataFrame, starting: dict[int, int] | None, ending: dict[int, int] | None) -> DataFrame:
    # Per-partition inclusive start and exclusive end, as Kafka's
    # startingOffsets/endingOffsets; partitions not named are unbounded.
    cond: Column = F.lit(True)
    for p, off in (starting or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") >= off))
    for p, off in (ending or {}).items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") < off))
    return df.filter(cond)


@dataclass(frozen=True)
class Topics:
    """Where topics live: a Kafka cluster or a folder of broker records.

    ``partitions`` is the number of partitions of a topic.  Only reading a Kafka
    topic between offsets by partition needs it, as Kafka wants all of them named.
    """

    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.folder is None):
            raise ValueError("give exactly one of bootstrap_servers or folder")

    def _kafka(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def kafka_offsets(self, topic: str, offsets: dict[int, int], otherwise: int) -> str:
        """Offsets by partition as Kafka's connector reads them, ``otherwise`` in those not named."""
        if self.partitions is None:
            raise ValueError("offsets by partition need the topic's number of partitions")
        every = dict.fromkeys(range(self.partitions), otherwise) | offsets
        return json.dumps({topic: {str(p): offset for p, offset in sorted(every.items())}})

    def read(
        self,
        spark: SparkSession,
        topic: str,
        starting: dict[int, int] | None = None,
        ending: dict[int, int] | None = None,
    ) -> DataFrame:
        """All records of ``topic`` between per-partition offsets (default earliest to latest), once each."""
        if self.bootstrap_servers is not None:
            reader = self._kafka(spark.read).option("subscribe", topic)
            start = self.kafka_offsets(topic, starting, _EARLIEST) if starting else "earliest"
            end = self.kafka_offsets(topic, ending, _LATEST) if ending else "latest"
            return reader.option("startingOffsets", start).option("endingOffsets", end).load()
        records = spark.read.schema(RECORD_SCHEMA).parquet(self.folder).filter(F.col("topic") == topic)
        return distinct_records(_offset_bounds(records, starting, ending))

    def read_stream(
        self,
        spark: SparkSession,
        topic: str,
        max_files_per_trigger: int | None = None,
        starting: dict[int, int] | str = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Records of ``topic`` as a stream, once each, however old they are.

        ``starting`` is ``"earliest"``, ``"latest"`` (only records that come after the
        first run began) or the first offset by partition; partitions that it does not
        name start at their earliest record.  It counts for a query's first run: a
        restart continues from its checkpoint, whatever ``starting`` then says.  For a
        folder the start is kept beside ``checkpoint``, the query's checkpoint folder,
        which any start but the earliest needs.

        A folder may hold exact copies of a record.  They are dropped by offset,
        with a few bytes of state for each record, kept on disk by RocksDB.
        """
        if self.bootstrap_servers is not None:
            start = starting if isinstance(starting, str) else self.kafka_offsets(topic, starting, _EARLIEST)
            return self._kafka(spark.readStream.option("startingOffsets", start)).option("subscribe", topic).load()
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        first = self._first_offsets(spark, topic, starting, checkpoint)
        records = reader.parquet(self.folder).filter(F.col("topic") == topic)
        return _offset_bounds(records, first, None).dropDuplicates(RECORD_KEY)

    def _first_offsets(self, spark: SparkSession, topic: str, starting: dict[int, int] | str, checkpoint: str | None) -> dict[int, int]:
        """The first offset by partition that a query on ``checkpoint`` reads, settled by its first run."""
        if checkpoint is None:
            if starting != "earliest":
                raise ValueError("a start other than the earliest record needs the query's checkpoint folder")
            return {}
        kept = f"{checkpoint.rstrip('/')}-start"
        if latest_version(spark, kept) is None:
            if starting == "latest":
                records = spark.read.schema(RECORD_SCHEMA).parquet(self.folder).filter(F.col("topic") == topic)
                first = records.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))
            else:
                first = spark.createDataFrame(list(starting.items()) if isinstance(starting, dict) else [], "partition int, offset long")
            write_version(first, kept)
        return {r["partition"]: r["offset"] for r in read_latest(spark, kept).collect()}

    def write(self, records: DataFrame, topic: str) -> None:
        """Publish ``key``/``value`` rows (key may be null) to ``topic``."""
        out = records.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
        )
        if self.bootstrap_servers is not None:
            self._kafka(out.write).option("topic", topic).save()
            return
        stamped = out.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        stamped.write.mode("append").parquet(self.folder)

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Everything published to ``topic`` (for checking a sink): topic, key, value."""
        if self.bootstrap_servers is not None:
            return self.read(spark, topic).select("topic", "key", "value")
        return (
            spark.read.schema(RECORD_SCHEMA)
            .parquet(self.folder)
            .filter(F.col("topic") == topic)
            .select("topic", "key", "value")
        )


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; a table dump may hold exact copies.

    Copies are equal in every column, so a plain ``distinct`` - a hash
    aggregation combined map-side - removes them.
    """
    return records.distinct()


def latest_message_per_key(records: DataFrame) -> DataFrame:
    """Compact a keyed topic: per (partition, key) the record with the greatest offset.

    Keys whose latest value is null (a tombstone) are dropped; records with a
    null key are ignored.  One aggregation keyed by (partition, key), combined
    map-side, so a hot key collapses before the shuffle.
    """
    keyed = records.filter(F.col("key").isNotNull())
    latest = keyed.groupBy("partition", "key").agg(
        F.max_by(F.struct("offset", "value"), "offset").alias("_latest")
    )
    return latest.select("partition", "key", "_latest.offset", "_latest.value").filter(
        F.col("value").isNotNull()
    )


def delivery_gaps(records: DataFrame) -> DataFrame:
    """Per topic and partition: records, offset range, missing offsets, resent messages and empty values.

    A message is resent when an earlier record of its partition has the same key and value.
    """
    counts = distinct_records(records).groupBy("topic", "partition", "key", "value").agg(
        F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    resent = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(), F.col("n") - 1).otherwise(0)
    partitions = counts.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_records"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum(resent).alias("n_resent"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_empty"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")
    return partitions.select("topic", "partition", "n_records", "first_offset", "last_offset", missing.alias("n_missing"), "n_resent", "n_empty")
