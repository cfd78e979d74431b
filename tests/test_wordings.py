"""Copied wordings and typical words.  All posts and rules are made up for the test."""

import math
from datetime import datetime

from postlens.operators import wordings

POSTS = "post_id long, author_id long, created_at timestamp_ntz, is_retweet boolean, text string"
RULES = "rule_id long, tag string, clauses array<array<struct<kind string, value string, negated boolean>>>"


def test_copied_posts(spark):
    at = lambda hour: datetime(2026, 3, 1, hour)
    posts = [
        (1, 7, at(5), False, "Great  ferry!"), (2, 8, at(4), True, "RT @ann: great ferry https://t.example/x"), (3, 7, at(4), None, "@bob GREAT, ferry 22"),
        (4, 9, at(1), False, "alone"), (5, 9, at(2), False, "alone"), (6, 1, at(1), False, "!!"), (7, 2, at(1), False, "??"), (8, 3, at(1), False, None),
    ]
    got = wordings.copied_posts(spark.createDataFrame(posts, POSTS)).collect()
    assert [tuple(r) for r in got] == [("great ferry", 3, 2, 1, 2, at(4), at(5))]


def test_typical_tokens(spark, scratch):
    texts = {1: "tea cup hot", 2: "tea cup cold", 3: "TEA cup cup", 4: "coffee hot", 5: "coffee cold", 6: None, 7: "cup"}
    posts = spark.createDataFrame(list(texts.items()), "post_id long, text string")
    matches = spark.createDataFrame([(i, 5, texts[i]) for i in (1, 2, 3)], "post_id long, rule_id long, text string")
    rules = spark.createDataFrame([(5, None, [[{"kind": "keyword", "value": "Tea", "negated": False}]])], RULES)
    wordings.token_counts(matches, posts).write.parquet(f"{scratch}/counts")
    got = wordings.typical_tokens(spark.read.parquet(f"{scratch}/counts"), rules, k=5).collect()
    # Cups are in 3 of 3 matched posts and 1 of 3 others; hot and cold are as frequent in both.
    strength = 2 * (3 * math.log(3 * 6 / (3 * 4)) + 1 * math.log(1 * 6 / (3 * 4)) + 2 * math.log(2 * 6 / (3 * 2)))
    assert [(r.rule_id, r["rank"], r.token, r.n_matched, r.n_other) for r in got] == [(5, 1, "cup", 3, 1)]
    assert math.isclose(got[0].strength, strength)
