"""Periodic runs against brute force.  All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from postlens.llm.periodic_runs import find_runs, summarise_runs


def brute_force_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def random_words(rng):
    n = rng.randint(0, 150)
    words = rng.choices("abc"[: rng.randint(1, 3)], k=n)
    if n > 10 and rng.random() < 0.7:
        start, period = rng.randrange(n), rng.randint(1, 30)
        words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(500):
        words = random_words(rng)
        got = find_runs(np.array([ord(w) for w in words], np.int64))
        assert [(a, b - a, p) for a, b, p in got.tolist()] == brute_force_runs(words)


def test_summaries_equal_brute_force(spark):
    rng = random.Random(5)
    long = [f"w{i % 70_000}" for i in range(290_000)]
    texts = [None, "", " \n", "é " * 7, "a b a b " * 3, " ".join(long), *("\t".join(random_words(rng)) for _ in range(60))]
    rows = [(i, text, "kept") for i, text in enumerate([*texts, texts[3]])]
    got = {r["doc_id"]: r for r in summarise_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 290_000, 70_000)] if words == long else brute_force_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for i, w in enumerate(words) if i not in gone)]
        expected = (doc_id, len(runs), start, length, period, runs and 1000 * length // period or None)
        assert tuple(got[doc_id]) == (*expected, *(hashlib.sha256(d.encode()).hexdigest() for d in digests))


def test_no_documents(spark):
    assert summarise_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
