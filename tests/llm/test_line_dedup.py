"""Removal of repeated runs of lines against brute force.  All texts are made up for the tests."""

import random
import time

from postlens.llm.line_dedup import delete_repeated_runs


def brute_force(texts, min_words):
    """Delete each line that lies in a run of lines with min_words words that also begins earlier, and empty ones between."""
    places, kept = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i] for i in full[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words and places.setdefault(run, (doc, a)) < (doc, a):
                    gone.update(full[a : b + 1])
        for before, after in zip(full, full[1:]):
            if {before, after} <= gone:
                gone.update(range(before, after))
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return kept


def check(spark, texts, min_words):
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    got = delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), min_words).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == brute_force(texts, min_words)
    return got


def test_equals_brute_force(spark):
    rng = random.Random(9)
    line = lambda: rng.choice(["", " ", "a", "b", "c d", "e f g", "h i j k l m n o", "p q r s t u v w x y z"])
    texts = ["\n".join(line() for _ in range(rng.randint(0, 14))) for _ in range(120)]
    got = check(spark, texts, min_words=8)
    assert sum(r["n_deleted_lines"] for r in got) > 100


def test_short_lines_at_the_end_of_a_repeat_go_too(spark):
    long, tail = " ".join(f"w{i}" for i in range(60)), "two words\nand three more"
    got = check(spark, [f"{long}\nfirst", f"{long}\n{tail}\nsecond", f"start\n{long}\n{tail}\nthird"], min_words=50)
    assert [r["text"] for r in got][1:] == [f"{tail}\nsecond", "start\nthird"]


def test_a_hundred_thousand_equal_lines(spark):
    docs = spark.createDataFrame([(1, "same line\n" * 100_000), (2, "other")], "doc_id long, text string")
    began = time.monotonic()
    got = {r["doc_id"]: r for r in delete_repeated_runs(docs).collect()}
    assert got[1]["text"] == "same line\n" and got[1]["n_deleted_lines"] == 99_999 and got[2]["text"] == "other"
    assert time.monotonic() - began < 60
