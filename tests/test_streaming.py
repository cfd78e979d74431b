"""Streams equal the batch result across several micro-batches and a restart."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from postlens.functions.text import clean_text
from postlens.operators.dedupe import first_deliveries
from postlens.streaming.jobs import stream_clean_posts
from postlens.streaming.operators import first_deliveries as stream_first_deliveries
from postlens.streaming.sinks import run


def split_table(src: str, folder: str, parts: int = 4) -> None:
    # Several files so the stream takes several micro-batches.
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
        # A stream takes files by their time, which may be equal for files written in quick succession.
        os.utime(f"{folder}/part-{i}.parquet", (1700000000 + i, 1700000000 + i))


def test_clean_stream_equals_batch_after_restart(spark, small, scratch):
    src = f"{small}/feed_posts.parquet"
    split_table(src, f"{scratch}/in")
    schema = spark.read.parquet(src).schema
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        stream_clean_posts(stream, f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    expected = spark.read.parquet(src).select("post_id", "ingested_at", clean_text("text").alias("processed_text"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_first_deliveries_stream_equals_batch(spark, small, scratch):
    src = f"{small}/feed_posts.parquet"
    split_table(src, f"{scratch}/in", parts=3)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    writer = (
        stream_first_deliveries(stream).writeStream.format("parquet")
        .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ckpt")
    )
    run(writer)
    got = spark.read.parquet(f"{scratch}/out").select("post_id", "ingested_at")
    expected = first_deliveries(spark.read.parquet(src)).select("post_id", "ingested_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_first_deliveries_of_many_posts_in_few_groups(spark, scratch):
    from pyspark.sql import functions as F

    # Three batches of the same posts; within each, the second copy was delivered first.  Every other thread id is null.
    posts = spark.range(2000).select(
        F.col("id").alias("post_id"), F.explode(F.array(F.lit(2), F.lit(1))).alias("copy"),
        F.when(F.col("id") % 2 == 0, F.lit(1599999999999999777) + F.col("id")).alias("conversation_id"),
    )
    for batch in range(3):
        at = F.timestamp_seconds(F.lit(1700000000 + 60 * batch) + F.col("copy")).cast("timestamp_ntz")
        posts.withColumn("ingested_at", at).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    schema = spark.read.parquet(f"{scratch}/in").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    writer = stream_first_deliveries(stream, groups=5).writeStream.format("parquet").option("path", f"{scratch}/out")
    run(writer.option("checkpointLocation", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/out").select("post_id", "copy", "conversation_id").collect()
    assert sorted(map(tuple, got)) == [(i, 1, None if i % 2 else 1599999999999999777 + i) for i in range(2000)]


def test_first_deliveries_of_late_posts(spark, scratch):
    schema = "post_id long, ingested_at timestamp_ntz"
    # The second batch is far behind the watermark that the first one sets.
    for part, day in enumerate((20, 1)):
        rows = spark.range(10).selectExpr(f"id + {10 * part} as post_id", f"timestamp_ntz '2026-03-{day:02} 00:00:00' as ingested_at")
        pq.write_table(rows.toArrow(), f"{scratch}/{part}.parquet")
        os.utime(f"{scratch}/{part}.parquet", (1700000000 + part, 1700000000 + part))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/*.parquet")
    writer = stream_first_deliveries(stream).writeStream.format("parquet").option("path", f"{scratch}/out")
    run(writer.option("checkpointLocation", f"{scratch}/ckpt"))
    assert sorted(r["post_id"] for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(20))


def test_windowed_counts_equal_batch_counts(spark, small):
    from pyspark.sql import functions as F

    from postlens.operators.rules import tag_matching_rules
    from postlens.operators.scoring import score
    from postlens.streaming.jobs import windowed_rule_sentiment

    got = windowed_rule_sentiment(spark, small)
    posts = first_deliveries(spark.read.parquet(f"{small}/feed_posts.parquet"))
    scored = score(posts, spark.read.parquet(f"{small}/lexicon_entries.parquet"))
    matched = tag_matching_rules(scored, spark.read.parquet(f"{small}/search_rules.parquet"))
    expected = matched.groupBy(
        F.window("created_at", "1 hour")["start"].alias("window_start"), "rule_id", "sentiment"
    ).agg(F.count("*").alias("n_posts"))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_few_rows_take_few_state_partitions(spark, scratch):
    from postlens.streaming.sinks import state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(20).write.parquet(f"{scratch}/numbers")
    counts = spark.readStream.schema("id long").parquet(f"{scratch}/numbers").dropDuplicates()
    writer = counts.writeStream.format("parquet").option("path", f"{scratch}/distinct").option("checkpointLocation", f"{scratch}/state-test")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        cores = spark.sparkContext.defaultParallelism
        assert state_partitions(spark, 20) == min(200, cores)
        assert state_partitions(spark, 10**9) == 200
        run(writer, partitions=3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [p.name for p in Path(f"{scratch}/state-test/state/0").iterdir() if p.name.isdigit()]
    assert sorted(stores) == ["0", "1", "2"]
    assert spark.read.parquet(f"{scratch}/distinct").count() == 20


def test_first_deliveries_are_shuffled_once_as_they_came(spark, small, scratch, capsys):
    src = f"{small}/feed_posts.parquet"
    split_table(src, f"{scratch}/in", parts=2)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(f"{scratch}/in")
    writer = stream_first_deliveries(stream, partitions=3).writeStream.format("parquet").option("path", f"{scratch}/out")
    # Without it, the plan would be that of an empty batch at the end.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        run(writer.option("checkpointLocation", f"{scratch}/ckpt"), partitions=3).explain()
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    # Numbers become text for pandas only after the shuffle.
    assert "as string" not in plan[plan.index("Exchange hashpartitioning") :]
    got = spark.read.parquet(f"{scratch}/out").select("post_id", "ingested_at")
    expected = first_deliveries(spark.read.parquet(src)).select("post_id", "ingested_at")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_only_matched_posts_are_scored_and_shuffled(spark):
    from postlens.operators.scoring import score
    from postlens.streaming.jobs import matched_posts

    # Made-up posts: one without text, one without an id, one that no rule matches.
    posts = spark.createDataFrame([(1, "good tea", "en"), (2, None, "en"), (None, "bad tea", "fr"), (4, "bad", "fr")], "post_id long, text string, lang string")
    posts = posts.selectExpr("*", "timestamp_ntz '2026-03-01 10:00:00' as created_at")
    kind = "rule_id long, tag string, clauses array<array<struct<kind string, value string, negated boolean>>>"
    rules = spark.createDataFrame([(7, None, [[("keyword", "tea", False)]]), (8, None, [[("lang", "en", False)]])], kind)
    lexicon = spark.sql("select 'good' word, 'term' kind, 0.5 polarity, 0.5 subjectivity, 1.0 intensity union all select 'bad', 'term', -0.5, 0.5, 1.0")
    scored = score(matched_posts(posts, rules), lexicon)
    assert scored._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r["post_id"], r["sentiment"], tuple(sorted(r["rule_ids"]))) for r in scored.collect()}
    assert found == {(1, "Positive", (7, 8)), (2, None, (8,)), (None, "Negative", (7,))}
