"""Message codecs: round trips, strict JSON decoding and body extraction.

The posts and messages below are made up for the test.
"""

import json


from postlens.functions import messages as M


def test_encode_then_decode_gives_back_the_message(spark):
    rows = [(1630000000000000101, 'héllo "x" \\ \n tab\t 😀'), (7, ""), (42, "a | Tweet: b")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    enc = df.select("post_id", "text", M.encode_key("post_id").alias("key"), M.encode_value("post_id", "text").alias("value"))
    dec = enc.select("post_id", "text", M.decode_key("key").alias("k"), M.decode_value("value").alias("v"), "value")
    for r in dec.collect():
        assert r.k == str(r.post_id)
        assert r.v == f"{r.post_id} | Tweet: {r.text}"
        assert json.loads(bytes(r.value).decode("utf-8")) == r.v


def test_decode_value_is_strict(spark):
    values = [
        b'"1 | Tweet: a"', b'  "x"  ', b'"a" junk', b'"abc', b'{"text": "a"}', b"5", b"\x61\xff", None, b'"a","b"',
        b'"a"],["b"',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: r.v for r in df.select("i", M.decode_value("value").alias("v")).collect()}
    assert got == {0: "1 | Tweet: a", 1: "x", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}


def test_extract_body(spark):
    cases = [
        ("1 | Tweet: hello", "hello"),
        ("1 | Tweet: a | Tweet: b", "a"),
        ("1 | Tweet: ", ""),
        ('"1 | Tweet: a\\nb"', 'a\\nb"'),
        ("no delimiter", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    got = {r.i: r.b for r in df.select("i", M.extract_body("s").alias("b")).collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_json_text_and_raw_message_text(spark):
    values = [
        b'{"text": "hi \\u00e9"}', b'{"text": 17}', b'{"data": {"text": "nested"}}', b'"just a string"',
        b'{"Ping": "Pong"}', b'{"text": "a"} trailing', b"\xff", None, b'{"data": {"text": "d"}, "text": "top"}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    rows = df.select("i", M.json_text("value").alias("t"), M.raw_message_text("value").alias("r")).collect()
    top = {r.i: r.t for r in rows}
    raw = {r.i: r.r for r in rows}
    assert top == {0: "hi é", 1: "17", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: "top"}
    assert raw[2] == "nested" and raw[8] == "d" and raw[0] == "hi é"


def test_cast_value_keeps_quotes(spark):
    df = spark.createDataFrame([(b'"42 | Tweet: x\\n"',), (None,)], "value binary")
    assert [r[0] for r in df.select(M.cast_value("value")).collect()] == ['"42 | Tweet: x\\n"', None]


def test_keyed_topic_round_trip_through_folder(spark, scratch):
    from postlens.sources.topic import Topics

    topics = Topics(folder=f"{scratch}/topics")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "post_id long, text string")
    topics.write(df.select(M.encode_key("post_id").alias("key"), M.encode_value("post_id", "text").alias("value")), "posts.keyed")
    back = topics.published(spark, "posts.keyed").select(M.decode_value("value").alias("v")).collect()
    assert sorted(r.v for r in back) == ["1 | Tweet: a", "2 | Tweet: b"]
