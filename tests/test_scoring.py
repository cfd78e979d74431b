"""Lexicon scoring arithmetic and sentiment labels.

The lexicon weights below are invented for the test; they are not a usable model.
"""

import math
from decimal import Decimal

import pytest

from postlens.functions.sentiment import sentiment_label
from postlens.operators.scoring import score
from postlens.plans.message_jobs import score_raw_messages
from postlens.plans.posts import score_posts

LEXICON = [
    ("good", "term", "0.55", "0.50", "1.00"),
    ("great", "term", "0.75", "0.70", "1.00"),
    ("excellent", "term", "0.95", "0.90", "1.00"),
    ("bad", "term", "-0.55", "0.50", "1.00"),
    ("very", "modifier", "0.00", "0.00", "1.25"),
    ("not", "negator", "0.00", "0.00", "1.00"),
]


@pytest.fixture()
def lexicon(spark):
    rows = [(w, k, Decimal(p), Decimal(s), Decimal(i)) for w, k, p, s, i in LEXICON]
    return spark.createDataFrame(
        rows, "word string, kind string, polarity decimal(3,2), subjectivity decimal(3,2), intensity decimal(3,2)"
    )


def scores(spark, lexicon, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    return {r.post_id: (r.polarity, r.subjectivity, r.sentiment) for r in score(df, lexicon).collect()}


def test_modifiers_negators_and_clamping(spark, lexicon):
    got = scores(
        spark,
        lexicon,
        [
            "A very good",
            "A not good",
            "A not very bad",
            "A very excellent",
            "A good and bad",
            "A nothing here",
            None,
            "A Very GOOD!",
            "not good",
            "A very long, not short, good story",
            "",
        ],
    )
    assert got[0][0] == pytest.approx(0.6875)
    assert got[0][1] == pytest.approx(0.625)
    assert got[1][0] == pytest.approx(-0.275)
    assert got[1][1] == pytest.approx(0.5)
    assert got[2][0] == pytest.approx(0.34375)
    assert got[3][0] == 1.0 and got[3][1] == 1.0
    assert got[4] == (0.0, 0.5, "Neutral")
    assert got[5] == (0.0, 0.0, "Neutral")
    assert got[6] == (None, None, None)
    assert got[7][0] == pytest.approx(0.6875)
    # The cleaner trims the characters of '[link]' from both ends, so a leading
    # 'not' loses its 'n' and no longer negates.
    assert got[8][0] == pytest.approx(0.55)
    # A modifier or negator before a word without a score changes nothing.
    assert got[9][:2] == (pytest.approx(0.55), pytest.approx(0.5))
    assert got[10] == (0.0, 0.0, "Neutral")


@pytest.mark.parametrize("job, table", [(score_posts, "feed_posts"), (score_raw_messages, "topic_records")])
def test_scoring_scans_its_table_once(spark, small, job, table):
    scored = job(spark, small)
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and f"{table}.parquet" in line for line in final.splitlines()) == 1


def test_scores_stay_in_range_and_all_labels_occur(spark, small):
    rows = score_posts(spark, small).collect()
    assert {r.sentiment for r in rows} >= {"Negative", "Neutral", "Positive"}
    for r in rows:
        if r.polarity is not None:
            assert -1 <= r.polarity <= 1 and 0 <= r.subjectivity <= 1


def test_labels(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (-0.0,), (0.01,), (math.nan,), (None,)], "p double")
    got = [r[0] for r in df.select(sentiment_label("p")).collect()]
    assert got == ["Negative", "Neutral", "Neutral", "Positive", "Positive", None]
