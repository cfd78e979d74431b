"""Jobs that write: Parquet sinks, topic publishing, backfills and merges.

Each job writes under a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions import messages as M
from postlens.operators.scoring import prepare_lexicon, score
from postlens.plans.feed_jobs import ingest_to_table
from postlens.plans.message_jobs import KEYED_TOPIC, RAW_SCORED_COLUMNS, RAW_TOPIC, record_topics, score_records
from postlens.plans.posts import SCORED_COLUMNS, load_scored_posts
from postlens.session import new_work_dir, read_table
from postlens.sources.tables import BucketedTable, read_latest, write_version
from postlens.sources.topic import Topics


def append_parquet(df: DataFrame, folder: str, partition_by: list[str] | None = None, files: int | None = None) -> None:
    """Append ``df`` to a Parquet folder, optionally partitioned and with a fixed file count.

    Appending adds files and never rewrites earlier ones.  ``files`` fixes the
    number of output files (``repartition``) - with ``partition_by``, the files
    are clustered by the partition columns first.
    """
    out = df
    if files:
        out = df.repartition(files, *partition_by) if partition_by else df.repartition(files)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def parquet_sink(spark: SparkSession, tables_dir: str, partition_by: tuple[str, ...] = ("sentiment",)) -> DataFrame:
    """Scored current posts appended to a Parquet folder partitioned by ``partition_by``, read back."""
    folder = new_work_dir(spark, "scored_posts")
    scored = load_scored_posts(spark, tables_dir).select(*SCORED_COLUMNS)
    append_parquet(scored, folder, list(partition_by))
    return spark.read.schema(scored.schema).parquet(folder).select(*SCORED_COLUMNS)


def compact_output(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Scored current posts written as exactly ``n`` files, read back."""
    folder = new_work_dir(spark, "scored_posts_compact")
    append_parquet(load_scored_posts(spark, tables_dir).select(*SCORED_COLUMNS), folder, files=n)
    return spark.read.parquet(folder).select(*SCORED_COLUMNS)


def keyed_messages(posts: DataFrame) -> DataFrame:
    """Posts with text as keyed messages (key, value)."""
    return posts.filter(F.col("text").isNotNull()).select(
        M.encode_key("post_id").alias("key"), M.encode_value("post_id", "text").alias("value")
    )


def keyed_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts published as keyed messages to ``posts.keyed``; the published records read back."""
    topics = Topics(folder=new_work_dir(spark, "topics"))
    topics.write(keyed_messages(read_table(spark, tables_dir, "feed_posts")), KEYED_TOPIC)
    return topics.published(spark, KEYED_TOPIC)


def raw_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line published unchanged and without a key to ``posts.raw``; read back."""
    topics = Topics(folder=new_work_dir(spark, "topics"))
    lines = read_table(spark, tables_dir, "feed_lines")
    topics.write(lines.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")), RAW_TOPIC)
    return topics.published(spark, RAW_TOPIC)


def land_feed(lines: DataFrame, topics: Topics, table: str) -> None:
    """The producer: lines parsed once into the table folder ``table``, and its posts published to ``posts.keyed``.

    Rejected lines stay in that table with their reasons (see :func:`ingest_to_table`).
    """
    posts, _ = ingest_to_table(lines, table)
    topics.write(keyed_messages(posts), KEYED_TOPIC)


def land_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses parsed, bad lines quarantined, posts published as keyed messages; read back."""
    work = new_work_dir(spark, "land_feed")
    topics = Topics(folder=f"{work}/topics")
    land_feed(read_table(spark, tables_dir, "feed_lines"), topics, f"{work}/landed")
    return topics.published(spark, KEYED_TOPIC).select("key", "value")


def land_raw_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank landed line published unchanged, without a key; read back."""
    topics = Topics(folder=new_work_dir(spark, "topics"))
    lines = read_table(spark, tables_dir, "feed_lines").filter(~M.is_blank("value"))
    topics.write(lines.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")), RAW_TOPIC)
    return topics.published(spark, RAW_TOPIC).select("key", "value")


def backfill_scores(spark: SparkSession, topics: Topics, lexicon: DataFrame, root: str) -> str:
    """Re-score the whole raw topic from its earliest offset and publish it as a new version of ``root``."""
    scored = score_records(topics.read(spark, RAW_TOPIC), lexicon)
    return write_version(scored, root)


def sentiment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic re-scored in one batch, replacing the scored table atomically; read back."""
    root = new_work_dir(spark, "scored_raw")
    backfill_scores(spark, record_topics(tables_dir), read_table(spark, tables_dir, "lexicon_entries"), root)
    return read_latest(spark, root).select(*RAW_SCORED_COLUMNS)


UPSERT_SCHEMA = (
    StructType()
    .add("post_id", "long")
    .add("text", "string")
    .add("processed_text", "string")
    .add("polarity", "double")
    .add("subjectivity", "double")
    .add("sentiment", "string")
    .add("ingested_at", "timestamp_ntz")
)


def upsert_scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts merged day by day (by ingest day) into a scored table keyed by post_id.

    A post is scored only when it is new or its delivery is newer than the one in the table.
    """
    table = BucketedTable(spark, new_work_dir(spark, "scored_upserts"), UPSERT_SCHEMA, "post_id", "ingested_at", buckets=16)
    feed_posts = read_table(spark, tables_dir, "feed_posts")
    lexicon = prepare_lexicon(read_table(spark, tables_dir, "lexicon_entries"))
    days = [r["d"] for r in feed_posts.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        midnight = None if day is None else datetime.combine(day, time.min)
        table.merge(feed_posts.filter(F.to_date("ingested_at") == F.lit(day)), lambda newer: score(newer, lexicon), since=midnight)
    return table.read()
