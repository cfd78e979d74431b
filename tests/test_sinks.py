"""Sinks: versioned tables, exactly-once batch sink, file counts and read-back equality."""

import glob
import os

from postlens.plans import sink_jobs
from postlens.plans.posts import score_posts
from postlens.streaming.sinks import BatchSink


def test_batch_sink_skips_repeated_batches(spark, scratch):
    sink = BatchSink(f"{scratch}/sink")
    assert sink.write(spark.range(4), 0)
    assert not sink.write(spark.range(4), 0)
    assert sink.write(spark.range(2), 1)
    assert sink.read(spark).count() == 6


def test_append_keeps_types_and_files(spark, small, scratch):
    scored = score_posts(spark, small)
    folder = f"{scratch}/scored"
    sink_jobs.append_parquet(scored, folder, ["sentiment"])
    back = spark.read.parquet(folder).select(*scored.columns)
    assert dict(back.dtypes)["post_id"] == "bigint" and dict(back.dtypes)["polarity"] == "double"
    assert back.exceptAll(scored).count() == 0 and scored.exceptAll(back).count() == 0
    first_files = set(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    sink_jobs.append_parquet(scored, folder, ["sentiment"])
    assert first_files <= set(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    assert spark.read.parquet(folder).count() == 2 * scored.count()


def test_compact_output_writes_n_files(spark, small, scratch):
    scored = score_posts(spark, small)
    folder = f"{scratch}/compact"
    sink_jobs.append_parquet(scored, folder, files=1)
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_upserts_equal_scored_current_posts(spark, small):
    merged = sink_jobs.upsert_scored_posts(spark, small).drop("ingested_at")
    expected = score_posts(spark, small)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_empty_tables(spark, small, tmp_path):
    for name in ("feed_posts", "lexicon_entries", "feed_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (sink_jobs.parquet_sink, sink_jobs.upsert_scored_posts, sink_jobs.land_feed_to_topic):
        assert job(spark, str(tmp_path)).count() == 0


def test_raw_lines_are_published_unchanged(spark, small):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet")
    sent = [r["value"].encode() for r in lines.collect()]
    published = sink_jobs.raw_topic_sink(spark, small).collect()
    assert sorted(bytes(r["value"]) for r in published) == sorted(sent)
    assert {(r["topic"], r["key"]) for r in published} == {("posts.raw", None)}
    landed = sink_jobs.land_raw_feed_to_topic(spark, small)
    assert sorted(bytes(r["value"]) for r in landed.collect()) == sorted(v for v in sent if v.strip())
