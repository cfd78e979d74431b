"""Text quality by a factorisation machine over hashed words, structure and length.

Each text is a sparse vector: its hashed words (weighted by their share of the
text), and one feature each for the levels of some structure statistics: shares
of symbols, capitals, digits, spaces and bars, word length, line length, share of distinct words, size, and
the character count stored with the document against the real one.  Every
feature has a weight and a short factor vector; the product of two factor
vectors weighs the pair.  The sum over all pairs takes linear time, because it
is half the difference of the squared sum and the sum of squares.

Null and empty texts have structure features only and get a score too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.labels import fold, training_texts
from postlens.llm.texts import sums_by_text, utf8_blocks, word_hashes
from postlens.session import read_table

WORD_BITS = 15
LEVELS = 16
STATISTICS = 10
FEATURES = (1 << WORD_BITS) + STATISTICS * LEVELS


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(members)] = 1
    return table


_CLASSES = [_byte_class(x) for x in (b"#*$%&<>!?@^~=+_{}[]\\/", bytes(range(65, 91)), b"0123456789", b" \t\r\n", b"|", b"\n")]


def _vectors(texts: pa.Array, n_chars: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: ``(features, values, first)``; ``first`` marks where each text's features begin."""
    stored, at = n_chars.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False), 0
    for data, offsets in utf8_blocks(texts):
        n = len(offsets) - 1
        words, first = word_hashes(data, offsets)
        n_words = np.diff(first)
        row = np.repeat(np.arange(n), n_words)
        slot = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        # Words that share a slot count together.
        cells, times = np.unique(row << WORD_BITS | slot, return_counts=True)
        row = cells >> WORD_BITS
        size = np.diff(offsets)
        count = [np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]) for table in _CLASSES]
        chars = np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets])
        share = [c / np.maximum(size, 1) for c in count[:5]]
        claimed = stored[at : at + n]
        levels = [
            *(np.ceil(np.sqrt(x) * (LEVELS - 1)) for x in share),
            size / np.maximum(n_words, 1),
            np.log2(1 + size / (1 + count[5])),
            np.bincount(row, minlength=n) / np.maximum(n_words, 1) * (LEVELS - 1),
            np.log2(1 + size),
            np.where(claimed < 0, 0, np.where(claimed == chars, 1, 2)),
        ]
        level = np.minimum(np.stack(levels, axis=1), LEVELS - 1).astype(np.int64)
        level += (1 << WORD_BITS) + LEVELS * np.arange(STATISTICS)
        rows = np.concatenate([row, np.repeat(np.arange(n), STATISTICS)])
        order = np.argsort(rows, kind="stable")
        value = np.concatenate([times / np.sqrt(np.bincount(row, times.astype(float) ** 2, n))[row], np.full(level.size, 0.5)])
        yield np.concatenate([cells & ((1 << WORD_BITS) - 1), level.ravel()])[order], value[order].astype(np.float32), np.searchsorted(rows[order], np.arange(n + 1))
        at += n


def _vector(texts: pa.Array, n_chars: pa.Array) -> pa.Array:
    features, values = [], []
    for feature, value, first in _vectors(texts, n_chars):
        features += np.split(feature.astype(np.int32), first[1:-1])
        values += np.split(value, first[1:-1])
    return pa.StructArray.from_arrays([pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["features", "values"])


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, a weight by feature, and a factor vector by feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the factor sums by text."""
        scaled = self.factors[feature] * value[:, None]
        sums = sums_by_text(scaled, first)
        squares = sums_by_text((scaled**2).sum(axis=1), first)
        linear = sums_by_text(self.weights[feature] * value, first)
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def score(self, text: Column, n_chars: Column) -> Column:
        """The probability, from 0 to 1, that ``text`` is of good quality."""

        @F.arrow_udf("double")
        def score(texts: pa.Array, stored: pa.Array) -> pa.Array:
            raw = [self.raw(*block)[0] for block in _vectors(texts, stored)]
            raw = np.concatenate(raw).astype(float) if raw else np.empty(0)
            return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

        return score(text, n_chars)


def fit(texts: DataFrame, rank: int = 8, epochs: int = 8, batch: int = 128, rate: float = 0.02) -> FactorisationMachine:
    """Learn from ``(text, n_chars, label)`` rows, 1 for good; the caller bounds their number.

    Tasks turn texts into hashed vectors; the driver gets only those and runs
    Adam over small batches.  Without rows the model scores everything 0.5.
    """
    vector = F.arrow_udf(_vector, "struct<features:array<int>,values:array<float>>")
    rows = texts.select("label", vector("text", F.col("n_chars").cast("long")).alias("v")).select("label", "v.features", "v.values").toArrow()
    noise = np.random.default_rng(7)
    bias = np.zeros(1, np.float32)
    weights = np.zeros(FEATURES, np.float32)
    factors = noise.normal(0, 0.05, (FEATURES, rank)).astype(np.float32)
    label = rows["label"].to_numpy().astype(np.float32)
    lists = rows["features"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    feature, value = lists.flatten().to_numpy(), rows["values"].combine_chunks().flatten().to_numpy()
    # Rows arrive in any order; sort by content so that every run learns the same.
    order = np.lexsort((sums_by_text(feature.astype(np.int64), first), np.diff(first))) if len(label) else np.empty(0, int)
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (bias, weights, factors)]
    step = 0
    for _ in range(epochs):
        for rows_now in np.array_split(noise.permutation(order), max(1, len(order) // batch)):
            if not len(rows_now):
                continue
            step += 1
            length = first[rows_now + 1] - first[rows_now]
            begin = np.concatenate([[0], np.cumsum(length)])
            at = np.repeat(first[rows_now] - begin[:-1], length) + np.arange(begin[-1])
            f, x, row = feature[at], value[at], np.repeat(np.arange(len(rows_now)), length)
            machine = FactorisationMachine(float(bias[0]), weights, factors)
            raw, sums = machine.raw(f, x, begin)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows_now]) / len(rows_now)).astype(np.float32)
            used, slot = np.unique(f, return_inverse=True)
            pull = (error[row] * x)[:, None]
            by_factor = pull * (sums[row] - factors[f] * x[:, None])
            by_slot = np.argsort(slot, kind="stable")
            edges = np.searchsorted(slot[by_slot], np.arange(len(used)))
            slopes = (
                (np.array([0]), error.sum(keepdims=True)),
                (used, np.add.reduceat(pull[by_slot, 0], edges) + 1e-5 * weights[used]),
                (used, np.add.reduceat(by_factor[by_slot], edges) + 1e-4 * factors[used]),
            )
            for target, (mean, square), (where, slope) in zip((bias, weights, factors), state, slopes, strict=True):
                mean[where] = 0.9 * mean[where] + 0.1 * slope
                square[where] = 0.99 * square[where] + 0.01 * slope**2
                target[where] -= rate * (mean[where] / (1 - 0.9**step)) / (np.sqrt(square[where] / (1 - 0.99**step)) + 1e-6)
    return FactorisationMachine(float(bias[0]), weights, factors)


# Production settings: labelled rows to learn from at most, and the score that counts as good.
MAX_TRAINING_ROWS = 12_000
GOOD_FROM = 0.3


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(training_texts(docs, labels, "quality", fold(F.col("doc_id"), 5) != 0, MAX_TRAINING_ROWS, ("text", "n_chars")))
    return docs.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        model.score(F.col("text"), F.col("n_chars").cast("long")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
