"""Ranked search against brute force.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from postlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank string"
ITEMS = "item_id long, text string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item_id, text, _ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, item_terms in wanted.items():
        scores = []
        for (doc_id, counts), n in zip(counted, lengths):
            score = 0
            for t in item_terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * n * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1):
            yield item_id, rank, doc_id, -score


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["the", "The", "ÉTÉ", "été", "x1", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=n))
    docs = [(i, text(rng.randint(0, 40)), "kept") for i in range(300)]
    # Nulls, no terms, ties between copies, a hot word and one very long text.
    docs += [(300, None, None), (301, " .?! ", None), *((i, "rare w1 w2", None) for i in range(340, 320, -1)), (500, text(60_000), None)]
    items = [(i, text(rng.randint(0, 12)), "kept") for i in range(30)] + [(30, None, None), (31, "rare", None), (31, "w5", None), (32, "unseen", None)]
    # Small blocks and bundles, so that there are several of each.
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 50)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 8)
    got = ranked_search.rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(docs, items))


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one_doc, one_item = spark.createDataFrame([(1, "a b", None)], DOCS), spark.createDataFrame([(1, "a", None)], ITEMS)
    for docs, items in ((no_docs, no_items), (no_docs, one_item), (one_doc, no_items)):
        assert ranked_search.rank_documents(docs, items).collect() == []
    assert ranked_search.rank_documents(one_doc, one_item).count() == 1
