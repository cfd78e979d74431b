"""Streaming jobs: the same cleaning, scoring and matching as the batch jobs, over arriving data.

Sources are folders of Parquet files read with ``readStream`` (a topic's
records in the broker layout, or delivered posts); with Kafka the same jobs
take :class:`postlens.sources.topic.Topics` with ``bootstrap_servers``.
Scoring needs a per-post aggregation, so scored streams score each
micro-batch inside ``foreachBatch`` (a post never spans batches) and write
through :class:`BatchSink`, which makes repeated batches harmless.  Every
query keeps its own checkpoint under the shared folder, so a restart resumes
without losing or repeating rows.

Each job with the ``(spark, tables_dir)`` signature runs its query over what
is available, restarts it once from the checkpoint (which must add nothing),
and returns the output read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import messages as M
from postlens.functions.text import clean_text
from postlens.operators import rules as rule_ops
from postlens.operators.dedupe import POST_COLUMNS
from postlens.operators.scoring import Lexicon, prepare_lexicon, score
from postlens.plans.message_jobs import KEYED_TOPIC, RAW_TOPIC, normalize_keyed, score_records
from postlens.session import new_work_dir, read_table
from postlens.sources.topic import RECORD_COLUMNS, Topics
from postlens.streaming.operators import EVENT_TIME, event_time, first_deliveries
from postlens.streaming.sinks import BatchSink, print_batch, run, state_partitions


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``tables_dir`` read as a file stream (the glob lets a single-file table be a source)."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def record_stream_topics(tables_dir: str) -> Topics:
    return Topics(folder=f"{tables_dir.rstrip('/')}/{{topic_records.parquet}}")


# --- cleaning posts as they arrive -------------------------------------------------------------


def cleaned_posts(posts: DataFrame) -> DataFrame:
    """post_id, ingested_at and the scoring-cleaned text of each arriving post."""
    return posts.select("post_id", "ingested_at", clean_text("text").alias("processed_text"))


def stream_clean_posts(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    query_name: str = "clean_posts",
    trigger: str | None = "available_now",
    wait_seconds: float | None = None,
) -> None:
    """Append cleaned posts to a Parquet folder; the file sink and checkpoint make it exactly-once."""
    writer = (
        cleaned_posts(posts)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    run(writer, trigger=trigger, wait_seconds=wait_seconds, query_name=query_name)


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A named append-only query cleaning arriving posts, run over what is available."""
    work = new_work_dir(spark, "stream_append")
    stream_clean_posts(table_stream(spark, tables_dir, "feed_posts"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("post_id", "ingested_at", "processed_text")


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning query stopped within a batch and started again on its checkpoint: each input row once."""
    work = new_work_dir(spark, "stream_resume")
    posts = table_stream(spark, tables_dir, "feed_posts")
    writer = cleaned_posts(posts).writeStream.format("parquet").option("path", f"{work}/out")
    query = writer.option("checkpointLocation", f"{work}/checkpoint").queryName("clean_posts").start()
    while query.isActive and not query.status["isTriggerActive"]:
        time.sleep(0.02)
    query.stop()
    stream_clean_posts(posts, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("post_id", "ingested_at", "processed_text")


# --- topics ------------------------------------------------------------------------------------


def topic_stream(spark: SparkSession, tables_dir: str, topic: str = KEYED_TOPIC) -> DataFrame:
    """Every record of ``topic`` delivered once, across a stop and a restart from the checkpoint."""
    work = new_work_dir(spark, "topic_stream")
    for _ in range(2):
        records = record_stream_topics(tables_dir).read_stream(spark, topic).select(*RECORD_COLUMNS)
        writer = (
            records.writeStream.format("parquet")
            .option("path", f"{work}/out")
            .option("checkpointLocation", f"{work}/checkpoint")
        )
        run(writer, query_name="topic_stream")
    return spark.read.parquet(f"{work}/out").select(*RECORD_COLUMNS)


def console_sink(spark: SparkSession, tables_dir: str, truncate: int | None = None) -> DataFrame:
    """Both topics' records, value cast to a string, every batch printed whole; ``truncate`` cuts long texts.

    Returns the rows that the stream delivered, exact copies included.
    """
    work = new_work_dir(spark, "console_sink")
    sink = BatchSink(f"{work}/out")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("topic", "partition", "offset", M.cast_value("value").alias("value_text")).persist()
        sink.write(rows, batch_id)
        print_batch(rows, truncate)
        rows.unpersist()

    writer = table_stream(spark, tables_dir, "topic_records").writeStream.foreachBatch(each_batch)
    run(writer.option("checkpointLocation", f"{work}/checkpoint"), query_name="console_sink")
    return sink.read(spark)


def topic_stream_from_offset(spark: SparkSession, tables_dir: str, starting: dict[int, int] | str | None = None) -> DataFrame:
    """The keyed topic as a stream from a chosen start, by default offset 20 in the first four partitions.

    Restarted once without a start, which continues from the checkpoint.
    """
    work = new_work_dir(spark, "topic_stream_from_offset")
    for start in (dict.fromkeys(range(4), 20) if starting is None else starting, "earliest"):
        topics = record_stream_topics(tables_dir)
        records = topics.read_stream(spark, KEYED_TOPIC, starting=start, checkpoint=f"{work}/checkpoint")
        writer = records.select(*RECORD_COLUMNS).writeStream.format("parquet").option("path", f"{work}/out")
        run(writer.option("checkpointLocation", f"{work}/checkpoint"), query_name="topic_stream_from_offset")
    return spark.read.parquet(f"{work}/out").select(*RECORD_COLUMNS)


def topic_console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main streaming job: keyed records, value cast to a string, each batch printed in full."""
    work = new_work_dir(spark, "topic_console_preview")
    sink = BatchSink(f"{work}/out")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", "offset", M.cast_value("value").alias("value_text")).persist()
        sink.write(rows, batch_id)
        print_batch(rows)
        rows.unpersist()

    for _ in range(2):
        stream = record_stream_topics(tables_dir).read_stream(spark, KEYED_TOPIC)
        writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoint")
        run(writer, query_name="topic_console_preview")
    return sink.read(spark).select("partition", "offset", "value_text")


def normalize_keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records decoded, body extracted and normalised; rejects kept apart."""
    work = new_work_dir(spark, "normalize_keyed")
    accepted_sink, rejected_sink = BatchSink(f"{work}/out"), BatchSink(f"{work}/rejects")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted, rejected = normalize_keyed(batch)
        accepted_sink.write(accepted, batch_id)
        rejected_sink.write(rejected, batch_id)
        print_batch(accepted)
        batch.unpersist()

    for _ in range(2):
        stream = record_stream_topics(tables_dir).read_stream(spark, KEYED_TOPIC)
        writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoint")
        run(writer, query_name="normalize_keyed_messages")
    return accepted_sink.read(spark).select("partition", "offset", "key_text", "processed_tweet")


# --- scoring raw messages as they arrive ------------------------------------------------------------


def stream_scored_raw(
    spark: SparkSession,
    topics: Topics,
    lexicon: DataFrame | Lexicon,
    work: str,
    files_per_batch: int | None = 1,
    trigger: str | None = "60 seconds",
    wait_seconds: float | None = None,
    query_name: str = "score_raw_messages",
) -> BatchSink:
    """Raw messages scored as one stream: score each batch once, print it and append it to Parquet.

    Both outputs come from the same persisted batch, so no batch reaches one
    and not the other; the Parquet output is exactly-once across restarts.
    """
    lex = prepare_lexicon(lexicon)
    sink = BatchSink(f"{work}/scored", files=files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = score_records(batch, lex).persist()
        sink.write(scored, batch_id)
        print_batch(scored)
        scored.unpersist()
        batch.unpersist()

    stream = topics.read_stream(spark, RAW_TOPIC)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoint")
    run(writer, trigger=trigger, wait_seconds=wait_seconds, query_name=query_name)
    return sink


def sentiment_stream_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-message scoring stream, run over what is available and restarted once; read back."""
    work = new_work_dir(spark, "sentiment_stream")
    lexicon = prepare_lexicon(read_table(spark, tables_dir, "lexicon_entries"))
    for _ in range(2):
        sink = stream_scored_raw(spark, record_stream_topics(tables_dir), lexicon, work, trigger="available_now")
    return sink.read(spark).select(
        "partition", "offset", "text", "processed_text", "subjectivity", "polarity", "sentiment"
    )


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored stream sent to the console and to Parquet, each batch computed once; Parquet read back."""
    work = new_work_dir(spark, "stream_fanout")
    lexicon = read_table(spark, tables_dir, "lexicon_entries")
    sink = stream_scored_raw(spark, record_stream_topics(tables_dir), lexicon, work, files_per_batch=None, trigger="available_now")
    return sink.read(spark).select(
        "partition", "offset", "text", "processed_text", "subjectivity", "polarity", "sentiment"
    )


# --- first deliveries and windowed counts ----------------------------------------------------------


def stream_dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving posts reduced to each post's first delivery, with state bounded by an ingest-time watermark."""
    work = new_work_dir(spark, "stream_dedupe")
    for _ in range(2):
        firsts = first_deliveries(table_stream(spark, tables_dir, "feed_posts"), horizon="3 days")
        writer = (
            firsts.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{work}/out")
            .option("checkpointLocation", f"{work}/checkpoint")
        )
        run(writer, query_name="stream_dedupe_posts")
    return spark.read.parquet(f"{work}/out").select(*POST_COLUMNS)


MATCH_SCHEMA = "post_id long, created_at timestamp_ntz, rule_id long, sentiment string"
LATENESS, WINDOW = "3 days", "1 hour"


def matched_posts(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts that a rule matches, each once: ``post_id``, ``created_at``, ``text`` and the ``rule_ids``."""
    post = [F.any_value(c).alias(c) for c in ("created_at", "text")]
    return rule_ops.tag_matching_rules(posts, rules).groupBy("post_id").agg(*post, F.collect_list("rule_id").alias("rule_ids"))


def stream_rule_matches(
    posts: DataFrame, lexicon: DataFrame | Lexicon, rules: DataFrame, folder: str, checkpoint: str, partitions: int | None = None
) -> None:
    """Score arriving posts and append a row for each rule that they match to ``folder``.

    Rules come first: scoring shuffles posts by ``post_id``, and then only matched ones travel, without the columns
    that only rules read.  A batch that comes again after a failure appends its rows again; readers drop repeats.
    """
    lex = prepare_lexicon(lexicon)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score(matched_posts(batch, rules), lex)
        rows = scored.select("post_id", "created_at", F.explode("rule_ids").alias("rule_id"), "sentiment")
        rows.write.mode("append").parquet(folder)

    run(posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), query_name="rule_matches", partitions=partitions)


def windowed_counts(matches: DataFrame) -> DataFrame:
    """Posts per window of ``created_at``, rule and sentiment; ``matches`` may be a stream."""
    start = F.window(EVENT_TIME, WINDOW)
    counts = matches.groupBy(start.alias("window"), "rule_id", "sentiment").agg(F.count("*").alias("n_posts"))
    return counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "rule_id", "sentiment", "n_posts")


def windowed_rule_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-rule sentiment counts over first deliveries, three days of lateness allowed.

    One stream scores and matches posts, a second one counts the matches.  Spark
    appends a window once the watermark has passed its end; when the input has
    ended, the windows after the last appended one are counted as a batch.
    """
    work = new_work_dir(spark, "windowed_rule_sentiment")
    lexicon, rules = (read_table(spark, tables_dir, name) for name in ("lexicon_entries", "search_rules"))
    timed = lambda matches: matches.withColumn(EVENT_TIME, event_time("created_at"))
    partitions = state_partitions(spark, read_table(spark, tables_dir, "feed_posts").count())
    for _ in range(2):
        firsts = first_deliveries(table_stream(spark, tables_dir, "feed_posts"), horizon=LATENESS, partitions=partitions)
        stream_rule_matches(firsts, lexicon, rules, f"{work}/matches", f"{work}/matches-checkpoint", partitions)
        arriving = timed(spark.readStream.schema(MATCH_SCHEMA).parquet(f"{work}/matches")).withWatermark(EVENT_TIME, LATENESS)
        counts = windowed_counts(arriving.dropDuplicatesWithinWatermark(["post_id", "rule_id"]))
        writer = counts.writeStream.format("parquet").option("path", f"{work}/final").option("checkpointLocation", f"{work}/checkpoint")
        run(writer, query_name="windowed_rule_sentiment", partitions=partitions)
    final = spark.read.schema(counts.schema).parquet(f"{work}/final")
    last = final.agg(F.max("window_start")).first()[0]
    matches = timed(spark.read.schema(MATCH_SCHEMA).parquet(f"{work}/matches").distinct())
    remaining = windowed_counts(matches)
    remaining = remaining if last is None else remaining.filter(F.col("window_start") > F.lit(last))
    remaining.write.parquet(f"{work}/remaining")
    return final.unionByName(spark.read.schema(counts.schema).parquet(f"{work}/remaining"))
