"""Cleaners against cases traced by hand, one step or cleaner at a time."""

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as T

CASES = [
    ("clean_text", "RT @alice: Great film! https://t.co/x1 #fun", "  Great film   "),
    ("clean_text", "nice and awful", "ce and awfu"),
    ("clean_text", "good\nday", "goodday"),
    ("clean_text", "Try #v2 #foo_bar #2023", "Try #v  bar #"),
    ("clean_text", "@a @bob-x @9z ok.", " a   z ok "),
    ("clean_text", "château a\\b 😀", "ch teau a\\b 😀"),
    ("clean_text", "see bitXly/abc now", "see  now"),
    ("clean_text", "Go http://x here", "Go  here"),
    ("clean_text", "", ""),
    ("normalize_text", "Tom &amp; Jerry &lt;3", "tom and; jerry <;3"),
    ("normalize_text", "RT @Bob: Hi #Café https://t.co/x", "rt : hi "),
    ("normalize_text", "A\r\n B", "a b"),
    ("normalize_text", "me@example.com", "me.com"),
    ("normalize_text", "httphttp://x y", "http y"),
    ("strip_urls", "Go http://x here", "Go  here"),
    ("strip_urls", "HTTP://x and http", "HTTP://x and http"),
    ("strip_short_links", "see bit-ly/Ab3 now", "see  now"),
    ("strip_short_links", "bit.ly/ x", "bit.ly/ x"),
    ("strip_short_links", "bit\nly/x", "bit\nly/x"),
    ("trim_link_marker", "nice and awful", "ce and awfu"),
    ("trim_link_marker", "[link] x [link]", " x "),
    ("trim_link_marker", "kiln", ""),
    ("strip_retweet_marker", "RT @news_desk: hi", ": hi"),
    ("strip_retweet_marker", "rt @x1 y", "rt @x1 y"),
    ("strip_mentions", "@a @bob-x @9z ok.", "@a  @9z ok."),
    ("strip_mentions", "me@example.com", "me.com"),
    ("strip_punctuation", "Great film!!", "Great film "),
    ("strip_punctuation", "château", "ch teau"),
    ("strip_punctuation", "#tag \\ ok", "#tag \\ ok"),
    ("strip_digits", "10/10", "/"),
    ("strip_digits", "٣ stays", "٣ stays"),
    ("strip_hashtags", "#v2 x", " x"),
    ("strip_hashtags", "#v x", "#v x"),
    ("strip_hashtags", "#café", "é"),
    ("strip_hashtags", "#2026", "#2026"),
    ("delete_newlines", "good\nday\r", "goodday\r"),
    ("replace_entities", "Tom &amp; Jerry &lt;3 &gt", "Tom and; Jerry <;3 >"),
    ("replace_nbsp", "a b", "a b"),
    ("flatten_newlines", "a\r\n\nb", "a b"),
    ("collapse_whitespace", " a \t　b ", " a b "),
    ("lowercase", "İ ΟΔΟΣ", "i̇ οδος"),
]


@pytest.mark.parametrize("op", sorted({c[0] for c in CASES}))
def test_hand_traced_cases(spark, op):
    cases = [(i, t, e) for i, (o, t, e) in enumerate(CASES) if o == op]
    df = spark.createDataFrame([(i, t) for i, t, _ in cases] + [(-1, None)], "i int, t string")
    got = {r.i: r.out for r in df.select("i", T.CLEANERS[op](F.col("t")).alias("out")).collect()}
    for i, t, expected in cases:
        assert got[i] == expected, (op, t)
    assert got[-1] is None


def test_cleaners_change_some_rows(spark, small):
    posts = spark.read.parquet(f"{small}/feed_posts.parquet")
    for name, cleaner in T.CLEANERS.items():
        changed = posts.filter(F.col("text").isNotNull() & (cleaner(F.col("text")) != F.col("text"))).count()
        assert changed > 0, name


def test_options_remove_only_literal_marker_and_flatten(spark):
    df = spark.createDataFrame([("nice [link]",), ("good\nday",)], "t string")
    literal = [r[0] for r in df.select(T.trim_link_marker("t", literal=True)).collect()]
    assert literal == ["nice ", "good\nday"]
    flat = [r[0] for r in df.select(T.clean_text("t", flatten_line_breaks=True)).collect()]
    assert flat[1] == "good day"
