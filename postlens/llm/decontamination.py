"""Benchmark decontamination by latent semantic retrieval.

Texts are cut into passages of 32 words, half overlapping, and weighed by TF-IDF;
document frequencies are counted over the whole corpus, and every word has a
weight, so an item that stands in most documents is still found.  A latent space,
learnt from all documents by a randomised decomposition,
adds to each of the benchmark's passages the words that mean much the same, so that a
paraphrase is near it too.  Passages with and without these words are indexed in
parts, so no item is lost however large the benchmark is.  Every passage of
every document is compared with them, and those with a high cosine to one
are candidates; the least cosine is lower where even a verbatim
copy among rare words would not reach it.  Since word order is lost there, each
candidate is then checked on the words themselves: their longest common subsequence
with the item must cover most of the item, or, for a looser paraphrase, half of it
where the item's answer is there too.

Case and ASCII punctuation are ignored.  Null and empty documents and items match
nothing.  Items with the same id are judged one by one and reported under that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.latent_words import SLOT_BITS, LatentWords
from postlens.llm.latent_words import word_slot as _slot
from postlens.llm.texts import utf8_blocks, word_hashes
from postlens.session import read_table

STEP = 16
SPACE_PASSAGES = 256
# An index goes to every task, so a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 2_000

# The latent space's dimensions, and the words it adds to a passage.
RANK = 64
RELATED_WORDS = 16

# Upper case to lower case, and everything in ASCII but letters and digits to a space.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in utf8_blocks(texts):
        yield word_hashes(_PLAIN[data], offsets)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for words, first in _words(batch.column(0)):
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            # Hashing finds the distinct pairs of text and word in less time than sorting.
            counts += np.bincount(pd.unique(row << SLOT_BITS | _slot(words)) & ((1 << SLOT_BITS) - 1), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash slot, over all ``docs``; at least a hundredth of the largest."""
    total = docs.count()
    counts = docs.select("text").mapInArrow(_document_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    share = np.full(1 << SLOT_BITS, 1 / (total + 1))
    share[counts["slot"]] = counts["n"] / (total + 1)
    return np.maximum(-np.log(share), np.log(total + 1) / 100).astype(np.float32)


def _passages(words: np.ndarray, first: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(half, begins, text)``: each word's half passage, and each half's first word and text.

    A passage is a half and the next one of the same text.
    """
    n = np.diff(first)
    halves = -(-n // STEP)
    text = np.repeat(np.arange(len(n)), halves)
    before = np.cumsum(halves) - halves
    nth = np.arange(len(words)) - np.repeat(first[:-1], n)
    begins = first[text] + (np.arange(len(text)) - before[text]) * STEP
    return np.repeat(before, n) + nth // STEP, begins, text


def _join_halves(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    out = values.copy()
    same = np.flatnonzero(text[1:] == text[:-1])
    out[same] += values[same + 1]
    return out


def _common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if at := places.get(w):
            both = row & at
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


@dataclass(frozen=True)
class LatentSpace:
    """Some of the benchmark's passages, in a basis of their own, each divided by the least cosine that makes a candidate."""

    row: np.ndarray  # by word of the index's vocabulary: its row in the basis, or -1
    basis: np.ndarray
    reach: np.ndarray  # by row: the word's largest value in any passage
    passages: np.ndarray
    passage_item: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    """The latent spaces, and the items' words and answers."""

    weights: np.ndarray
    vocabulary: np.ndarray
    spaces: list[LatentSpace]
    ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    least_common: float = 0.7

    def matches(self, text: Column) -> Column:
        """The sorted ids of the items that ``text`` holds."""
        present = np.zeros(1 << 20, bool)
        present[self.vocabulary >> np.uint64(44)] = True

        def find(texts: pa.Array) -> pa.Array:
            out = []
            for words, first in _words(texts):
                found: list[set[int]] = [set() for _ in range(len(first) - 1)]
                for row, item in self._candidates(words, first, present):
                    if self.ids[item] not in found[row[0]] and self._holds(words[row[1] : row[2]], item):
                        found[row[0]].add(self.ids[item])
                out += [sorted(x) for x in found]
            return pa.array(out, pa.list_(pa.int64()))

        return F.arrow_udf(find, "array<bigint>")(text)

    def _candidates(self, words, first, present) -> Iterator[tuple[tuple[int, int, int], int]]:
        """``((text, begin, end), item)``: stretches of words that are near a benchmark passage."""
        if not len(words) or not len(self.vocabulary):
            return
        weight = self.weights[_slot(words)]
        half, begins, text = _passages(words, first, weight)
        norm = np.sqrt(_join_halves(np.bincount(half, weight**2, len(text)), text))
        at = np.flatnonzero(present[words >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words[at]
        at, place = at[known], place[known]
        for space in self.spaces:
            for i, passage in _near(space, at, space.row[place], weight, half, text, norm):
                row, item = int(text[i]), int(space.passage_item[passage])
                around = len(self.items[item])
                begin = int(begins[i])
                yield (row, max(int(first[row]), begin - around), min(int(first[row + 1]), begin + 2 * STEP + around)), item

    def _holds(self, words: np.ndarray, item: int) -> bool:
        target, near, answer = self.items[item].tolist(), words.tolist(), self.answers[item]
        least = min(0.5, self.least_common) if len(answer) else self.least_common
        # No common subsequence is longer than the number of the item's words that are there at all.
        if sum(map(set(near).__contains__, target)) < least * len(target):
            return False
        common = _common_subsequence(target, near) / len(target)
        return common >= self.least_common or common >= 0.5 and len(answer) > 0 and bool(np.isin(answer, words).all())


def _near(space: LatentSpace, at, row, weight, half, text, norm) -> Iterator[tuple[int, int]]:
    """``(half, passage)``: the documents' passages, by their first half, that are near a passage of ``space``."""
    at, row = at[row >= 0], row[row >= 0]
    # No cosine exceeds what the words could add at most, each in the passage where it counts most.
    most = _join_halves(np.bincount(half[at], weight[at] * space.reach[row], len(text)), text)
    near = (most >= 0.999 * norm) & (norm > 0)
    wanted = near.copy()
    wanted[1:] |= near[:-1]
    slot = np.cumsum(wanted) - 1
    held = wanted[half[at]]
    at, row = at[held], row[held]
    if not len(at):
        return
    sums = np.zeros((int(wanted.sum()), space.basis.shape[1]), np.float32)
    edges = np.flatnonzero(np.concatenate([[True], half[at][1:] != half[at][:-1], [True]]))
    for i in range(0, len(edges) - 1, 4096):
        some = edges[i : i + 4097]
        a, b = some[0], some[-1]
        sums[slot[half[at[some[:-1]]]]] = np.add.reduceat(space.basis[row[a:b]] * weight[at[a:b], None], some[:-1] - a, axis=0)
    joined = _join_halves(sums, text[wanted])
    chosen = np.flatnonzero(near)
    for part in np.array_split(chosen, len(chosen) // 4096 + 1):
        found, passage = np.nonzero(joined[slot[part]] @ space.passages.T >= norm[part, None])
        yield from zip(part[found].tolist(), passage.tolist(), strict=True)


def _benchmark_passages(words: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The distinct words of each passage of a text, their TF-IDF values, and how many words it has."""
    for begin in range(0, max(1, len(words) - STEP), STEP) if len(words) else ():
        passage = words[begin : begin + 2 * STEP]
        distinct, times = np.unique(passage, return_counts=True)
        yield distinct, times * weights[_slot(distinct)], len(passage)


def _least_cosine(norm: float, n: int, rarest: float, least: float) -> float:
    """``least``, or less if a verbatim copy of a passage of ``n`` words may have a lower cosine among the rarest words."""
    # Passages begin at every half, so one of the document's holds so many of the words.
    held = min(n, (n + STEP) / 2)
    return min(least, 0.8 * held / n * norm / np.sqrt(norm**2 + (2 * STEP - held) * rarest**2))


def _space(passages: list[tuple[np.ndarray, np.ndarray, float, int]], vocabulary: np.ndarray) -> LatentSpace:
    """Index passages given as words, values, least cosine and item."""
    row = np.full(len(vocabulary), -1, np.int32)
    used = np.searchsorted(vocabulary, np.unique(np.concatenate([words for words, *_ in passages])))
    row[used] = np.arange(len(used))
    matrix = np.zeros((len(passages), len(used)), np.float32)
    for i, (words, values, _, _) in enumerate(passages):
        matrix[i, row[np.searchsorted(vocabulary, words)]] = values / np.sqrt((values**2).sum())
    scale = np.array([[least] for _, _, least, _ in passages], np.float32)
    basis = np.ascontiguousarray(np.linalg.svd(matrix, full_matrices=False)[2].T)
    return LatentSpace(row, basis, (matrix / scale).max(axis=0), matrix @ basis / scale, np.array([item for *_, item in passages]))


def latent_sums(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """What the latent space of all ``docs`` is made from, summed in about one part for each core."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent = LatentWords(weights, RANK)
        for batch in batches:
            for words, first in _words(batch.column("text")):
                latent.add(words, first)
        if latent.count.any():
            yield latent.pack()

    parts = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    return parts.mapInArrow(add_up, LatentWords.packed_schema)


def _related_words(sums: DataFrame, passages: list, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each passage, the words that the latent space adds, and their values; found in one task."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent = LatentWords(weights, RANK)
        for batch in batches:
            latent.add_packed(batch)
        found = list(latent.related([passage[:2] for passage in passages], RELATED_WORDS))
        packed = [pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), *packed], ["at", "words", "gained"])

    rows = sums.repartition(1).mapInArrow(relate, "at int, words binary, gained binary").collect()
    return [(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["gained"], np.float32)) for r in sorted(rows, key=lambda r: r["at"])]


def build_index(
    benchmark: DataFrame, weights: np.ndarray, docs: DataFrame | None = None, least_cosine: float = 0.3, sums: DataFrame | None = None
) -> BenchmarkIndex:
    """Index ``(item_id, text)`` rows, with an ``answer`` where there is one.

    With ``docs``, or their :func:`latent_sums`, a latent space learnt from all of them also finds paraphrases in other words.
    """
    if docs is not None and sums is None:
        sums = latent_sums(docs, weights)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.where("item_id is not null").select("item_id", "text", answer.cast("string").alias("answer")).toArrow()
    split = lambda column: [w[a:b] for w, first in _words(rows[column].combine_chunks()) for a, b in zip(first[:-1], first[1:], strict=True)]
    items, answers = split("text"), split("answer")
    rarest = float(weights.max())
    # Without documents no word has a weight, and there is nothing to find.
    found = [(*p, i) for i, words in enumerate(items) for p in _benchmark_passages(words, weights)] if rarest else []
    passages = [(w, v, _least_cosine(float(np.sqrt((v**2).sum())), n, rarest, least_cosine), i) for w, v, n, i in found]
    if sums is not None and found:
        for (words, values, _, item), (more, gained) in zip(found, _related_words(sums, found, weights), strict=True):
            if len(more):
                passages.append((np.concatenate([words, more]), np.concatenate([values, gained]), least_cosine, item))
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *items, *(words for words, *_ in passages)]))
    spaces = [_space(passages[i : i + SPACE_PASSAGES], vocabulary) for i in range(0, len(passages), SPACE_PASSAGES)]
    return BenchmarkIndex(weights, vocabulary, spaces, rows["item_id"].to_pylist(), items, answers)


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, name: str = "item_ids") -> DataFrame:
    """``docs`` with the sorted ids of the items that each text holds."""
    weights = word_weights(docs)
    passes = benchmark.count() // ITEMS_PER_PASS + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    sums = latent_sums(docs, weights)
    if passes > 1:
        sums = sums.checkpoint()
    out = docs.withColumn(name, build_index(benchmark.where(number == 0), weights, sums=sums).matches(F.col("text")))
    for i in range(1, passes):
        more = build_index(benchmark.where(number == i), weights, sums=sums).matches(F.col("text"))
        # Written in between, so that a task holds one index at a time.
        out = out.checkpoint().withColumn(name, F.array_sort(F.array_union(name, more)))
    return out


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, and whether it holds any."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "item_ids")
    return found.withColumn("contaminated", F.size("item_ids") > 0)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = with_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"), "_item_ids")
    return found.where(F.size("_item_ids") == 0).drop("_item_ids")
