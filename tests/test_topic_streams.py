"""Topic streams deliver every record once: late ones, over several files, and after a crash."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlens.functions.messages import json_text, raw_message_text
from postlens.plans.message_jobs import KEYED_TOPIC, RAW_TOPIC, latest_message_per_key, score_raw_messages, score_records
from postlens.plans.sink_jobs import sentiment_backfill
from postlens.sources.topic import RECORD_SCHEMA, Topics, delivery_gaps
from postlens.streaming.jobs import normalize_keyed_messages, stream_scored_raw, topic_console_preview
from postlens.streaming.sinks import BatchSink, run


@pytest.fixture()
def topics(spark, small, scratch) -> Topics:
    # One file for each partition, so old records arrive after new ones.
    records = spark.read.parquet(f"{small}/topic_records.parquet")
    for topic, partition in sorted(tuple(r) for r in records.select("topic", "partition").distinct().collect()):
        part = records.where((F.col("topic") == topic) & (F.col("partition") == partition))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/records")
    return Topics(folder=f"{scratch}/records")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_record_arrives_once(spark, topics, scratch):
    for _ in range(2):
        stream = topics.read_stream(spark, KEYED_TOPIC, max_files_per_trigger=1)
        run(stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ckpt"))
    assert same_rows(spark.read.parquet(f"{scratch}/out"), topics.read(spark, KEYED_TOPIC))


def test_a_start_counts_for_the_first_run_only(spark, topics, scratch):
    for start in ({0: 20}, "latest", {0: 30, 1: 5}):
        stream = topics.read_stream(spark, KEYED_TOPIC, starting=start, checkpoint=f"{scratch}/ckpt", max_files_per_trigger=4)
        run(stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ckpt"))
        later = [(b"k", b"v", KEYED_TOPIC, 0, offset, None, 0) for offset in (3, 1_000_000)]
        spark.createDataFrame(later, RECORD_SCHEMA).write.mode("append").parquet(topics.folder)
    expected = topics.read(spark, KEYED_TOPIC).where("partition <> 0 or offset >= 20")
    assert same_rows(spark.read.parquet(f"{scratch}/out"), expected)


def test_latest_gives_records_added_later(spark, topics, scratch):
    later = spark.createDataFrame([(b"k", b"v", KEYED_TOPIC, p, 1_000_000, None, 0) for p in (0, 99)], RECORD_SCHEMA)
    for _ in range(2):
        stream = topics.read_stream(spark, KEYED_TOPIC, starting="latest", checkpoint=f"{scratch}/ckpt")
        run(stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ckpt"))
        later.write.mode("append").parquet(topics.folder)
    assert same_rows(spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/out"), later)


def test_kafka_offsets_name_every_partition():
    topics = Topics(bootstrap_servers="broker:9092", partitions=3)
    assert topics.kafka_offsets("posts", {1: 7}, -2) == '{"posts": {"0": -2, "1": 7, "2": -2}}'


def test_crash_after_commit_is_replayed(spark, topics, scratch):
    sink, crashes = BatchSink(f"{scratch}/out"), [True]

    def each_batch(batch, batch_id):
        sink.write(batch, batch_id)
        if crashes:
            crashes.pop()
            raise RuntimeError("stopped between the sink's commit and the checkpoint's")

    def start():
        stream = topics.read_stream(spark, KEYED_TOPIC, max_files_per_trigger=3)
        run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{scratch}/ckpt"))

    with pytest.raises(StreamingQueryException):
        start()
    start()
    assert same_rows(sink.read(spark), topics.read(spark, KEYED_TOPIC))


def test_console_gets_all_scored_rows(spark, small, topics, scratch, capsys):
    lexicon = spark.read.parquet(f"{small}/lexicon_entries.parquet")
    sink = stream_scored_raw(spark, topics, lexicon, scratch, trigger="available_now")
    scored = sink.read(spark)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert len(printed) == scored.count() > 20
    assert same_rows(scored, score_records(topics.read(spark, RAW_TOPIC), lexicon).select(*scored.columns))


def test_numbers_keep_their_text(spark):
    texts = {
        '{"text":17.0}': "17.0", '{"text":1e3}': "1e3", '{"text":17}': "17", '{"text":"a"}': "a", '{"id":1}': None, "x": None,
        '{"text":"a","text":"b"}': "b",
    }
    values = spark.createDataFrame([(v,) for v in texts], "value string").select(F.col("value").cast("binary"))
    for read in (json_text, raw_message_text):
        assert [r[0] for r in values.select(read("value")).collect()] == list(texts.values())


def test_keyed_messages_are_normalised(spark, small, tmp_path):
    messages = {
        (0, 1): (b"7", '"7 | Tweet: Caf\\u00e9 @ann #x  IS https://t.example/a open &amp now"', "café is open and now"),
        (0, 2): (b"8", '"8 | Tweet: a | Tweet: b"', "a"), (1, 1): (None, '"9 | Tweet: "', ""),
        (1, 2): (b"1", '"no delimiter"', None), (1, 3): (b"2", "not json", None), (2, 1): (b"3", None, None),
    }
    rows = [(key, value and value.encode(), KEYED_TOPIC, p, offset, None, 0) for (p, offset), (key, value, _) in messages.items()]
    spark.createDataFrame(rows * 2, RECORD_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "topic_records.parquet"))
    got = normalize_keyed_messages(spark, str(tmp_path)).collect()
    expected = {(*place, key and key.decode(), text) for place, (key, _, text) in messages.items() if text is not None}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_latest_message_of_each_key(spark, tmp_path):
    rows = [
        (b"a", b"1", KEYED_TOPIC, 0, 1, None, 0), (b"a", b"2", KEYED_TOPIC, 0, 5, None, 0), (b"a", b"3", KEYED_TOPIC, 1, 2, None, 0),
        (b"b", b"1", KEYED_TOPIC, 0, 2, None, 0), (b"b", None, KEYED_TOPIC, 0, 3, None, 0), (None, b"x", KEYED_TOPIC, 0, 9, None, 0),
        (b"a", b"raw", RAW_TOPIC, 0, 99, None, 0),
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(str(tmp_path / "topic_records.parquet"))
    assert sorted(tuple(r) for r in latest_message_per_key(spark, str(tmp_path)).collect()) == [(0, b"a", 5, b"2"), (1, b"a", 2, b"3")]


def test_preview_and_backfill_cover_their_topics(spark, small, capsys):
    records = spark.read.parquet(f"{small}/topic_records.parquet").distinct()
    keyed = records.where(F.col("topic") == KEYED_TOPIC).select("partition", "offset", F.col("value").cast("string").alias("value_text"))
    assert same_rows(topic_console_preview(spark, small), keyed)
    assert sum(line.startswith("{") for line in capsys.readouterr().out.splitlines()) == keyed.count()
    assert same_rows(sentiment_backfill(spark, small), score_raw_messages(spark, small))


def test_delivery_gaps(spark):
    rows = [
        (b"a", b"1", "t", 0, 5, None, 0), (b"a", b"1", "t", 0, 7, None, 0), (b"a", b"1", "t", 0, 7, None, 0), (b"a", None, "t", 0, 8, None, 0),
        (b"a", None, "t", 0, 9, None, 0), (None, b"1", "t", 0, 11, None, 0), (None, b"1", "t", 0, 12, None, 0), (b"a", b"1", "t", 1, 3, None, 0),
    ]
    got = delivery_gaps(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == [("t", 0, 6, 5, 12, 2, 1, 2), ("t", 1, 1, 3, 3, 0, 0, 0)]


def test_printed_lines_are_whole_and_travel_compressed(spark, capsys):
    from postlens.streaming.sinks import _pack_lines, print_batch

    rows = spark.range(0, 3000, 1, 3).selectExpr("id", "concat('first line\\nline of post ', id) as text", "if(id < 0, 1, null) as nothing")
    print_batch(rows)
    lines = capsys.readouterr().out.splitlines()
    assert lines == [f'{{"id":{i},"text":"first line\\nline of post {i}","nothing":null}}' for i in range(3000)]
    print_batch(rows.filter("id < 0"))
    assert capsys.readouterr().out == ""
    sent = rows.selectExpr("to_json(struct(*)) as line").mapInArrow(_pack_lines, "size long, lines binary").collect()
    assert sum(len(r["lines"]) for r in sent) < sum(r["size"] for r in sent) / 5


def test_short_texts_travel_in_little_room(spark):
    from random import Random

    from postlens.streaming.sinks import _pack_lines

    # Posts made up for the test: common words, and a link that no other post has.
    rng = Random(4)
    words = ["".join(rng.choices("aeinorst", k=5)) for _ in range(200)]
    texts = [(" ".join(rng.choices(words, k=8)) + " t.example/" + "".join(rng.choices("abcdefghijklmnop", k=4)),) for _ in range(5000)]
    lines = spark.createDataFrame(texts, "line string").coalesce(1)
    sent = sum(len(r["lines"]) for r in lines.mapInArrow(_pack_lines, "size long, lines binary").collect())
    # Eight of 200 words and four of 16 letters hold 9.6 bytes of information.
    assert sent < 1.4 * 9.6 * len(texts)
