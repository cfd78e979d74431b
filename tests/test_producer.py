"""The continuous producer against the batch one.  All feed lines are made up for the test."""

import random

from postlens.functions.messages import decode_key
from postlens.plans.sink_jobs import land_feed
from postlens.sources.topic import Topics
from postlens.streaming.producer import landed_lines, publish_feed
from postlens.streaming.sinks import BatchSink


def test_files_landing_over_time_give_the_records_of_one_batch(spark, scratch, tmp_path):
    rng = random.Random(2)
    kinds = ['{{"data":{{"id":"{0}","text":"post {0}"}}}}', '{{"id":{0},"text":"é {0}"}}', '{{"errors":[{{"title":"{0}"}}]}}', "junk {0}", ""]
    lines = [rng.choice(kinds).format(i % 150) for i in range(200)]
    landing = tmp_path / "landing"
    landing.mkdir()
    records, rejects = BatchSink(f"{scratch}/records"), BatchSink(f"{scratch}/rejects")
    files = [lines[i : i + 25] for i in range(0, 200, 25)]
    for names in ("ca", "be", "dfgh"):
        for name in names:
            (landing / f"{name}.jsonl").write_text("".join(line + "\n" for line in files["abcdefgh".index(name)]))
        publish_feed(landed_lines(spark, str(landing), 1), records.write, rejects, f"{scratch}/checkpoint", trigger="available_now")

    topics = Topics(folder=f"{scratch}/topics")
    land_feed(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "landed_file string, line_no long, value string"), topics, f"{scratch}/table")
    expected = topics.published(spark, "posts.keyed").select("key", "value")
    got = records.read(spark)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert got.count() + rejects.read(spark).count() == len(lines)
    assert {r[0] for r in got.select(decode_key("key")).collect()} <= {str(i) for i in range(150)}
    assert {r["reason"] for r in rejects.read(spark).collect()} == {"feed_error", "malformed", "empty"}
