"""Paraphrases that only the latent space finds.  All texts are made up for the test."""

import random

import numpy as np

from postlens.llm.decontamination import build_index, with_benchmark_items, word_weights
from postlens.llm.latent_words import SLOT_BITS, LatentWords


def test_a_paraphrase_in_other_words(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    plain = [word() for _ in range(40)]
    # Pairs of words that mean the same stand in the same passages of many documents.
    meanings = [[(word(), word()) for _ in range(12)] for _ in range(30)]
    speak = lambda theme, side: [pair[side] for pair in theme]

    def document(theme):
        both = speak(theme, 0) + speak(theme, 1) + rng.choices(plain, k=8)
        return " ".join(w for _ in range(4) for w in rng.sample(both, len(both)))

    item = [w for pair in zip(speak(meanings[0], 0), plain) for w in pair]
    other = [w for pair in zip(speak(meanings[0], 1), plain) for w in pair]
    answer = word()
    docs = [(i, document(meanings[i % 30])) for i in range(600)] + [(600, f"{' '.join(other)} {answer}"), (601, " ".join(other)), (602, " ".join(item))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item), answer)], "item_id long, text string, answer string")
    weights = word_weights(docs)
    found = lambda index: {r["doc_id"] for r in docs.select("doc_id", index.matches(docs["text"]).alias("items")).where("size(items) > 0").collect()}
    assert found(build_index(benchmark, weights)) == {602}
    # The same words without the answer are no leak.
    assert found(build_index(benchmark, weights, docs)) == {600, 602}


def test_a_subject_of_few_documents(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    subjects = [[word() for _ in range(24)] for _ in range(20)]
    # The first subject has one document in two thousand.
    texts = [rng.sample(subjects[0 if i % 2000 == 0 else 1 + i % 19], 24) for i in range(30_000)]
    # The item and its paraphrase share only words that are common elsewhere.
    item, other, shared, answer = subjects[0][:12], subjects[0][12:], [s[0] for s in subjects[1:13]], word()
    leak = [w for pair in zip(other, shared) for w in pair] + [answer]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, leak])], "doc_id long, text string")
    benchmark = [(1, " ".join(w for pair in zip(item, shared) for w in pair), answer)]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string, answer string")
    found = with_benchmark_items(docs, benchmark).where("size(item_ids) > 0").collect()
    assert [r["doc_id"] for r in found] == [30_000]


def test_documents_without_text(spark):
    docs = spark.createDataFrame([(1, None), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words to find")], "item_id long, text string")
    assert [r["item_ids"] for r in with_benchmark_items(docs, benchmark).collect()] == [[], []]


def test_a_slot_stands_for_its_most_frequent_word():
    # Three words of one slot; the rarest comes last in every text.
    frequent, other, rare = (np.uint64((7 << 48) + i) for i in (3, 1, 2))
    text = np.array([other] * 2 + [frequent] * 9 + [rare], np.uint64)
    parts = [LatentWords(np.ones(1 << SLOT_BITS, np.float32), 8) for _ in range(3)]
    for part in parts[1:]:
        for _ in range(3):
            part.add(np.tile(text, 2), np.array([0, len(text), 2 * len(text)]))
        parts[0].add_packed(part.pack())
    assert parts[0].word[7] == frequent and parts[0].count[7] == 12 * len(text)
