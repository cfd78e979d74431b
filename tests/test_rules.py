"""Rule tables applied to posts, checked against a brute-force evaluation in Python.

The posts and accounts below are made up for the test.
"""

import random
import re

from postlens.operators import rules as R

POSTS = [
    (1, "Night ferry was great", "Ann", None, 5, "en", True, False, False, False, False, False),
    (2, "#NightFerry awesome RT", "bob", "Ann", 6, "EN", False, True, True, False, False, True),
    (3, "city marathon today #GreenLine", "cy", None, 1599999999999999777, "fr", None, False, False, True, True, False),
    (4, None, "dee", None, None, None, None, None, None, None, None, None),
    (5, "coffee and tea", "Ann", "bob", 7, "ja", False, False, False, False, False, False),
]
POST_SCHEMA = (
    "post_id long, text string, author string, reply_to string, conversation_id long, lang string, "
    "has_media boolean, has_links boolean, is_retweet boolean, is_reply boolean, is_quote boolean, is_verified boolean"
)


def t(kind, value, negated=False):
    return {"kind": kind, "value": value, "negated": negated}


RULES = [
    (1, "film", [[t("phrase", "night ferry"), t("hashtag", "NightFerry")], [t("keyword", "great"), t("keyword", "awesome")]]),
    (2, None, [[t("has", "media"), t("has", "links")]]),
    (3, "thread", [[t("conversation_id", "1599999999999999777")], [t("phrase", "city   marathon")]]),
    (4, "not coffee", [[t("keyword", "coffee", True)], [t("is", "retweet", True)]]),
    (5, "ann", [[t("from", "ANN")], [t("lang", "en"), t("lang", "ja")]]),
    (6, "tag", [[t("hashtag", "#greenline")], [t("to", "ann", True)]]),
    (7, "odd", [[t("color", "red")]]),
    (8, "bad id", [[t("conversation_id", "abc")]]),
]
RULE_SCHEMA = "rule_id long, tag string, clauses array<array<struct<kind string, value string, negated boolean>>>"


def brute_force(post, clauses):
    pid, text, author, reply_to, conv, lang, media, links, rt, reply, quote, verified = post
    low = text.lower() if text is not None else None
    toks = re.findall(r"\w+", low) if low is not None else None
    tags = re.findall(r"#(\w+)", low) if low is not None else None

    def holds(term):
        kind, value = term["kind"], term["value"].lower()
        if kind == "keyword":
            r = toks is not None and value in toks
        elif kind == "phrase":
            words = re.findall(r"\w+", value)
            r = toks is not None and bool(words) and f" {' '.join(words)} " in f" {' '.join(toks)} "
        elif kind == "hashtag":
            r = tags is not None and value.removeprefix("#") in tags
        elif kind == "from":
            r = author is not None and author.lower() == value
        elif kind == "to":
            r = reply_to is not None and reply_to.lower() == value
        elif kind == "conversation_id":
            r = value.isdigit() and conv == int(value)
        elif kind == "has":
            r = bool({"media": media, "links": links}.get(value))
        elif kind == "is":
            r = bool({"retweet": rt, "reply": reply, "quote": quote, "verified": verified}.get(value))
        elif kind == "lang":
            r = lang is not None and lang.lower() == value
        else:
            r = False
        return r != term["negated"]

    return all(any(holds(term) for term in group) for group in clauses)


def test_matches_equal_brute_force(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = sorted((r.post_id, r.rule_id) for r in R.tag_matching_rules(posts, rules).collect())
    expected = sorted((p[0], rid) for p in POSTS for rid, _, clauses in RULES if brute_force(p, clauses))
    assert got == expected
    assert len(expected) > 3


def test_thousands_of_rules_equal_brute_force(spark):
    rng = random.Random(8)
    words, names = [f"w{i}" for i in range(300)], ["ann", "bob", "cy", None]
    flag = lambda: rng.choice([True, False, None])
    posts = [
        (i, " ".join(rng.choice(["", "#"]) + w for w in rng.choices(words, k=rng.randint(0, 12))), rng.choice(names), rng.choice(names),
         rng.choice([5, 6, None]), rng.choice(["en", "FR", None]), *(flag() for _ in range(6)))
        for i in range(60)
    ]
    kinds = {
        "keyword": words, "hashtag": words, "phrase": [f"{a} {b}" for a, b in zip(words, words[7:])], "from": names[:3], "to": names[:3],
        "conversation_id": ["5", "6", "x"], "has": ["media", "links", "x"], "is": ["retweet", "reply", "quote", "verified"], "lang": ["en", "fr"],
    }

    def term():
        kind = rng.choice(["keyword"] * 6 + list(kinds))
        return t(kind, rng.choice(kinds[kind]), rng.random() < 0.15)

    rules = [(i, None, [[term() for _ in range(rng.choice([1, 1, 2, 30]))] for _ in range(rng.randint(1, 3))]) for i in range(5000)]
    rules += [(5000, None, []), (5001, None, [[]])]
    frames = spark.createDataFrame(posts, POST_SCHEMA), spark.createDataFrame(rules, RULE_SCHEMA)
    found = R.tag_matching_rules(*frames)
    expected = sorted((p[0], rule_id) for p in posts for rule_id, _, clauses in rules if brute_force(p, clauses))
    assert sorted((r.post_id, r.rule_id) for r in found.collect()) == expected
    assert len(expected) > 1000
    for matched in (found, R.filter_by_rules(*frames), R.posts_without_rule(*frames)):
        plan = matched._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_filter_and_without_partition_the_posts(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    kept = {r.post_id for r in R.filter_by_rules(posts, rules).collect()}
    missed = {r.post_id for r in R.posts_without_rule(posts, rules).collect()}
    assert kept.isdisjoint(missed) and kept | missed == {p[0] for p in POSTS}
    assert kept == {r.post_id for r in R.tag_matching_rules(posts, rules).collect()}


def test_rule_overlap_counts_shared_posts(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    matches = R.tag_matching_rules(posts, rules)
    pairs = {(r.rule_a, r.rule_b): r.n_posts for r in R.rule_overlap(matches).collect()}
    by_post = {}
    for r in matches.collect():
        by_post.setdefault(r.post_id, set()).add(r.rule_id)
    expected = {}
    for ids in by_post.values():
        for a in ids:
            for b in ids:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert pairs == expected


def test_rule_overlap_matches_posts_once(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    plan = R.rule_overlap(R.tag_matching_rules(posts, rules))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    # The words of a text are found once: no filter on the keys repeats the work.
    assert plan.count(", [\\p{L}\\p{N}_]+, 0) AS _m_tokens") == 1 and "Filter (size(array_distinct" not in plan


def test_rule_overlap_of_repeated_and_missing_ids(spark):
    rows = [(1, 5), (1, 5), (1, 7), (2, 7), (2, 5), (2, 9), (3, 5), (None, 5), (None, 7), (4, None), (4, 5)]
    pairs = R.rule_overlap(spark.createDataFrame(rows, "post_id long, rule_id long"))
    assert pairs.columns == ["rule_a", "rule_b", "n_posts"]
    assert sorted(map(tuple, pairs.collect())) == [(5, 7, 2), (5, 9, 1), (7, 9, 1)]
