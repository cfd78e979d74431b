"""Finds and collapses stretches in which a text repeats the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that cannot
grow to either side.

Periods under ``SHORTEST_SCALE`` come from comparing every word with the one ``q``
before it.  Longer ones come from minimizers, one scale for the periods from Q to
2Q - 1: of the hashes of all strings of 2Q words, keep those that are the least in
some window of Q.  A run repeats its minimizers at the distance of its period, and
no equal string lies between, as it would give the run a shorter period.  So
neighbouring equal minimizers lead to every run; extending both ways from them,
word by word, gives its exact ends.  The work per scale grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.texts import mix, utf8_blocks, word_spans

MIN_WORDS = 6
MIN_REPEATS = 4
SHORTEST_SCALE = 8

_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _window(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """The least or greatest of each ``size`` (a power of two) neighbouring values."""
    pick = np.minimum if least else np.maximum
    step = 1
    while step < size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (backwards if ``step`` is -1) equal the word ``lag`` after them."""
    n, size = 0, 64
    while True:
        if step > 0:
            left, right = words[at + n : at + n + size], words[at + n + lag : at + n + lag + size]
            left = left[: len(right)]
        else:
            end = at - n + 1
            left, right = words[max(0, end - size) : end][::-1], words[max(0, end - size) + lag : end + lag][::-1]
        differ = np.flatnonzero(left != right)
        if len(differ):
            return n + int(differ[0])
        n += len(left)
        if len(left) < size:
            return n
        size *= 2


def _long_periods(words: np.ndarray, strings: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) with periods from ``scale`` to twice that; ``strings`` hashes all strings of ``2 * scale`` words."""
    if len(strings) < scale:
        return []
    least = _window(strings, scale, least=True)
    padded = np.concatenate([np.zeros(scale - 1, np.uint64), least, np.zeros(scale - 1, np.uint64)])
    minimizers = np.flatnonzero(_window(padded, scale, least=False) == strings)
    order = minimizers[np.argsort(strings[minimizers], kind="stable")]
    gaps = np.diff(order)
    seeds = np.flatnonzero((strings[order[1:]] == strings[order[:-1]]) & (gaps >= scale) & (gaps < 2 * scale))
    runs, reached = [], {}
    for at, period in sorted(zip(order[seeds].tolist(), gaps[seeds].tolist())):
        if at < reached.get(period, 0):
            continue
        end = at + _equal_words(words, at, period, 1) + period
        start = at + 1 - _equal_words(words, at, period, -1)
        reached[period] = end - period
        if end - start >= MIN_REPEATS * period:
            runs.append((start, end, period))
    return runs


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in an array of word numbers, as rows (start, end, period) by start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORTEST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edge = np.diff(same)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
        long = end - start >= max(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1))
    size, strings, scale = 1, mix(words.astype(np.uint64) + np.uint64(1)), SHORTEST_SCALE
    while MIN_REPEATS * scale <= len(words):
        while size < 2 * scale:
            strings = mix(strings[:-size] * np.uint64(0x9E3779B97F4A7C15) + strings[size:])
            size *= 2
        found.append(np.array(_long_periods(words, strings, scale), np.int64).reshape(-1, 3))
        scale *= 2
    runs = np.concatenate(found)
    # A stretch that also has a multiple of its period comes up twice; the smallest period counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The words, and a number for each that is the same for equal words; texts are parted by numbers used once."""
    text = data.tobytes()
    words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return words, np.insert(codes, first[1:-1], len(numbers) + np.arange(len(first) - 2))


def _analyse(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text its runs (start, length, period) and its words without the repeats."""
    starts, ends, first = word_spans(data, offsets)
    words, codes = _number_words(data, starts, ends, first)
    runs = find_runs(codes)
    # Each text but the first has one parting number before it.
    origin = first[:-1] + np.arange(len(first) - 1)
    text = np.searchsorted(origin, runs[:, 0], "right") - 1
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    local = np.stack([runs[:, 0] - origin[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    cuts = np.searchsorted(text, np.arange(len(first)))
    collapsed = []
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        left = words[a:b]
        if cuts[k] < cuts[k + 1]:
            left = [w for w, keep in zip(left, kept[origin[k] : origin[k] + b - a]) if keep]
        collapsed.append(b" ".join(left))
    return [local[a:b] for a, b in zip(cuts[:-1], cuts[1:])], collapsed


def _collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        runs, collapsed = [np.zeros((0, 3), np.int64)], []
        sizes = [0]
        for data, offsets in utf8_blocks(texts):
            block_runs, block_texts = _analyse(data, offsets)
            runs += block_runs
            sizes += map(len, block_runs)
            collapsed += block_texts
        table = np.concatenate(runs)
        fields = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), fields)
        yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """The runs of a text, and its words without their repeats: struct<runs, collapsed>.

    ``runs`` holds start (a word number from 0), length and period, in words, by
    start, then period.  ``collapsed`` joins by one space all words but those that a
    run contains after its first period.  Words are separated by ASCII white space.
    Null and empty texts have no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(_collapse, _RESULT)(text)


def longest_repeat(runs: Column) -> Column:
    """The run with most periods, then the first, then the one with the shortest period; null if there is none.

    The quotient is exact enough to rank runs of up to 60 million words.
    """
    ranked = F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs, start, length, period, exponent_milli (periods in
    thousandths), runs_sha256, collapsed_sha256.  Repeated rows are judged one by
    one; other columns are ignored.
    """
    found = docs.select("doc_id", collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = longest_repeat(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
