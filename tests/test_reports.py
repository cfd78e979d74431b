"""Reports on small tables with expected rows worked out by hand.  All posts, rules and claims are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from postlens.operators import reports
from postlens.operators.rules import compare_matches

LEXICON = "word string, kind string, polarity decimal(3,2), subjectivity decimal(3,2), intensity decimal(3,2)"
RULES = "rule_id long, tag string, clauses array<array<struct<kind string, value string, negated boolean>>>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_change_is_from_the_calendar_day_before(spark):
    at = lambda day: datetime(2026, 3, day, 23, 59)
    matches = [
        (1, at(1), "Positive"), (1, at(1), "Negative"), (1, at(2), "Positive"), (1, at(2), None),
        (1, at(4), "Neutral"), (2, at(3), None), (2, at(5), "Negative"),
    ]
    got = reports.rule_sentiment_shift(spark.createDataFrame(matches, "rule_id long, created_at timestamp_ntz, sentiment string"))
    assert rows(got) == [
        (1, date(2026, 3, 1), 2, 0.5, 0.5, None, None),
        (1, date(2026, 3, 2), 1, 1.0, 0.0, 0.5, -0.5),
        (1, date(2026, 3, 4), 1, 0.0, 0.0, None, None),
        (2, date(2026, 3, 5), 1, 0.0, 1.0, None, None),
    ]


def test_replies_meet_their_root(spark):
    posts = [
        # A root that is itself a reply in another thread, and one that names its own thread.
        (10, 99, True, 0.5, "Positive"), (20, 20, True, 0.0, "Neutral"), (30, None, False, None, None),
        (11, 10, True, 0.25, "Positive"), (12, 10, True, -0.75, "Negative"), (13, 10, True, None, None), (14, 10, False, 1.0, "Positive"),
        (31, 30, True, 0.5, "Positive"), (32, None, True, 0.5, "Positive"), (33, 20, None, 0.5, "Positive"),
    ]
    scored = spark.createDataFrame(posts, "post_id long, conversation_id long, is_reply boolean, polarity double, sentiment string")
    assert rows(reports.thread_reply_sentiment(scored)) == [
        (10, 0.5, "Positive", 3, 1, -0.25),
        (30, None, None, 1, None, 0.5),
        (99, None, None, 1, None, 0.5),
    ]


def test_words_that_drive_a_rule(spark):
    words = [("good", "term", "0.50"), ("bad", "term", "-0.50"), ("very", "modifier", "0.00"), ("not", "negator", "0.00")]
    lexicon = spark.createDataFrame([(w, k, Decimal(p), Decimal("0.5"), Decimal("1.5")) for w, k, p in words], LEXICON)
    matches = [(1, 7, "A good good bad day"), (2, 7, "A very good day"), (2, 8, "A very good day"), (3, 8, "A good and a not good day"), (4, 8, None)]
    got = reports.rule_sentiment_drivers(spark.createDataFrame(matches, "post_id long, rule_id long, text string"), lexicon)
    assert rows(got) == [(7, "bad", 1, 1, -0.5), (7, "good", 2, 3, 1.75), (8, "good", 2, 3, 1.0)]


def test_matches_of_both_sides(spark):
    rules = spark.createDataFrame([(1, "a", []), (2, None, []), (3, "c", [])], RULES)
    pairs = lambda *found: spark.createDataFrame(list(found), "post_id long, rule_id long")
    got = compare_matches(rules, pairs((1, 1), (1, 1), (2, 1), (3, 2)), pairs((2, 1), (4, 1), (5, 1), (9, 77)))
    assert rows(got) == [(1, "a", 1, 2, 1), (2, None, 0, 0, 1), (3, "c", 0, 0, 0)]


@pytest.mark.parametrize("job", ["rule_sentiment_shift", "rule_sentiment_drivers", "thread_reply_sentiment"])
def test_reports_run_on_tables(spark, small, job):
    from postlens.plans import posts

    found = getattr(posts, job)(spark, small)
    assert found.count() > 0


def test_a_post_of_several_rules_is_searched_for_words_once(spark):
    from postlens.operators.reports import rule_sentiment_drivers

    matches = spark.createDataFrame([(1, 1, "good tea, good"), (1, 2, "good tea, good"), (2, 2, "bad tea")], "post_id long, rule_id long, text string")
    words = [("good", "term", 0.5, 0.5, 1.0), ("bad", "term", -0.5, 0.5, 1.0)]
    found = rule_sentiment_drivers(matches, spark.createDataFrame(words, "word string, kind string, polarity double, subjectivity double, intensity double"))
    assert sorted(map(tuple, found.collect())) == [(1, "good", 1, 2, 1.0), (2, "bad", 1, 1, -0.5), (2, "good", 1, 2, 1.0)]
    # Rules are told apart only after the words are found.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(rules") < plan.index("regexp_extract_all")
