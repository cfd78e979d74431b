"""Jobs over broker records: codecs, replay, compaction and scoring raw messages.

``topic_records`` holds the records of the keyed topic ``posts.keyed`` and the
raw topic ``posts.raw`` in the broker's source schema; a record is identified
by (topic, partition, offset) and exact copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import messages as M
from postlens.functions.text import normalize_text
from postlens.operators.scoring import score
from postlens.session import read_table, table_path
from postlens.sources.topic import Topics, delivery_gaps, distinct_records
from postlens.sources.topic import latest_message_per_key as compact_keys

KEYED_TOPIC = "posts.keyed"
RAW_TOPIC = "posts.raw"
RAW_SCORED_COLUMNS = ["partition", "offset", "text", "processed_text", "subjectivity", "polarity", "sentiment"]


def record_topics(tables_dir: str) -> Topics:
    """The topics stored in the ``topic_records`` table."""
    return Topics(folder=table_path(tables_dir, "topic_records"))


def cast_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics with its value cast to a string, JSON quotes and escapes left in."""
    records = distinct_records(read_table(spark, tables_dir, "topic_records"))
    return records.select("topic", "partition", "offset", M.cast_value("value").alias("value_text"))


def decode_keyed(records: DataFrame) -> DataFrame:
    """Keyed records with ``key_text`` (UTF-8 key) and ``value_text`` (decoded JSON string)."""
    return records.select(
        "partition",
        "offset",
        M.decode_key("key").alias("key_text"),
        M.decode_value("value").alias("value_text"),
    )


def decode_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages decoded: key as UTF-8 text, value as the content of its JSON string."""
    return decode_keyed(record_topics(tables_dir).read(spark, KEYED_TOPIC))


def extract_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post body of each keyed message: the text after the delimiter, up to any second one."""
    decoded = decode_message(spark, tables_dir)
    return decoded.select("partition", "offset", M.extract_body("value_text").alias("body"))


def json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level ``text`` of each raw message that is one JSON object."""
    records = record_topics(tables_dir).read(spark, RAW_TOPIC)
    return records.select("partition", "offset", M.json_text("value").alias("text"))


def encode_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts with text as keyed messages: the id as key, ``<id> | Tweet: <text>`` as a JSON string."""
    posts = read_table(spark, tables_dir, "feed_posts").filter(F.col("text").isNotNull())
    return posts.select("post_id", M.encode_key("post_id").alias("key"), M.encode_value("post_id", "text").alias("value"))


def topic_replay(spark: SparkSession, tables_dir: str, topic: str = RAW_TOPIC) -> DataFrame:
    """Every record of ``topic`` from the earliest to the latest offset, as one batch."""
    return record_topics(tables_dir).read(spark, topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def latest_message_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed topic compacted: each key's latest message per partition, tombstoned keys dropped."""
    records = read_table(spark, tables_dir, "topic_records").filter(F.col("topic") == KEYED_TOPIC)
    return compact_keys(records).select("partition", "key", "offset", "value")


def audit_topic_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each topic partition arrived whole: missing offsets, resent messages and empty values."""
    return delivery_gaps(read_table(spark, tables_dir, "topic_records"))


def score_records(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Raw records scored: text from ``data.text`` or top-level ``text``, then cleaned, scored and labelled."""
    with_text = records.select("partition", "offset", M.raw_message_text("value").alias("text"))
    return score(with_text, lexicon, keys=["partition", "offset"]).select(*RAW_SCORED_COLUMNS)


def score_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages parsed, cleaned, scored and labelled, as one batch."""
    records = record_topics(tables_dir).read(spark, RAW_TOPIC)
    return score_records(records, read_table(spark, tables_dir, "lexicon_entries"))


def normalize_keyed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed records to normalised bodies, and the records whose body is null (rejects)."""
    decoded = decode_keyed(records).withColumn("_body", M.extract_body("value_text"))
    accepted = decoded.filter(F.col("_body").isNotNull()).select(
        "partition", "offset", "key_text", normalize_text("_body").alias("processed_tweet")
    )
    rejected = decoded.filter(F.col("_body").isNull()).select("partition", "offset")
    return accepted, rejected
