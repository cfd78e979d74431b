"""Rule-term predicates on small rows that include nulls and near misses.

The posts and accounts below are made up for the test.
"""

from pyspark.sql import functions as F

from postlens.functions import predicates as P

SCHEMA = (
    "id int, text string, author string, reply_to string, conversation_id bigint, lang string, "
    "has_media boolean, has_links boolean, is_retweet boolean, is_reply boolean, is_quote boolean, is_verified boolean"
)
ROWS = [
    (1, "Python 3 is great", "TrendRelay", None, 1599999999999999777, "EN", None, True, False, False, False, True),
    (2, "#python rocks", "other", "HarborDesk", 1599999999999999776, "en", True, False, True, None, False, False),
    (3, "pythonic tea", "TRENDRELAY", "harbordesk", None, None, False, False, None, True, True, None),
    (4, "Night  Ferry! is #Programming", "x", None, 7, "und", None, None, False, False, False, False),
    (5, "#NightFerry ferry at night #programming2", "y", None, 8, "fr", False, None, False, False, False, False),
    (6, None, None, None, None, None, None, None, None, None, None, None),
    (7, "coffee is good, tea", "z", None, 9, "en", False, False, False, False, False, False),
    (8, "Coffee only", "z", None, 9, "en", False, False, False, False, False, False),
]


def ids(spark, predicate):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return sorted(r.id for r in df.filter(predicate).collect())


def test_text_terms(spark):
    assert ids(spark, P.match_keyword("python")) == [1, 2]
    assert ids(spark, P.match_phrase("night ferry")) == [4]
    assert ids(spark, P.match_hashtag("programming")) == [4]
    assert ids(spark, P.match_hashtag("#Programming")) == [4]
    assert ids(spark, P.match_all(P.match_keyword("coffee"), P.match_keyword("good"))) == [7]
    assert ids(spark, P.match_any(P.match_keyword("coffee"), P.match_keyword("tea"))) == [3, 7, 8]
    assert ids(spark, P.match_all(P.match_keyword("coffee"), P.match_not(P.match_keyword("good")))) == [8]


def test_null_text_fails_plain_term_and_passes_negation(spark):
    assert 6 not in ids(spark, P.match_keyword("python"))
    assert 6 in ids(spark, P.match_not(P.match_keyword("python")))


def test_attribute_terms(spark):
    assert ids(spark, P.match_from("trendrelay")) == [1, 3]
    assert ids(spark, P.match_to("harbordesk")) == [2, 3]
    assert ids(spark, P.match_conversation(1599999999999999777)) == [1]
    assert ids(spark, P.match_language(["en"])) == [1, 2, 7, 8]
    assert ids(spark, P.match_any(P.match_has("media"), P.match_has("links"))) == [1, 2]
    neither = P.match_all(P.match_not(P.match_is("retweet")), P.match_not(P.match_is("reply")))
    assert ids(spark, neither) == [1, 4, 5, 6, 7, 8]


def test_each_filter_keeps_some_and_drops_some(spark, small):
    posts = spark.read.parquet(f"{small}/feed_posts.parquet")
    total = posts.count()
    for pred in [P.match_keyword("python"), P.match_hashtag("programming"), P.match_from("trendrelay"), P.match_language(["en"])]:
        kept = posts.filter(pred).count()
        assert 0 < kept < total
    assert posts.filter(F.lit(True)).count() == total
