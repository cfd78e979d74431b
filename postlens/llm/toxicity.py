"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Insults are inflected and disguised, so the features are runs of three to six
characters, lower-cased, present in a text at least once, twice or four times.
Each is scaled by how much likelier toxic training texts are to hold it that
often (its log-count ratio); logistic regression then weighs the scaled
features.  Features no training class favours get weight 0, so scoring looks up
every n-gram but keeps very few.

Null and empty texts get the score of a text without known n-grams.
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
from postlens.llm.texts import utf8_blocks
from postlens.session import read_table

ORDERS = (3, 4, 5, 6)
BITS = 20
# A text that holds an n-gram at least this often has one feature for each level reached.
LEVELS = (1, 2, 4)
FEATURES = len(LEVELS) << BITS


def _present(texts: pa.Array, keep: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: their number, and (row, feature) pairs, sorted by row, of the features that ``keep`` marks."""
    any_level = keep.reshape(len(LEVELS), -1).any(axis=0)
    for data, offsets in utf8_blocks(pc.utf8_lower(texts)):
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        # A byte that does not continue a character starts one.
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        pairs = []
        rolled = chars.copy()
        for order in range(2, ORDERS[-1] + 1):
            if len(chars) < order:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + chars[order - 1 :]
            if order not in ORDERS:
                continue
            feature = (rolled * np.uint32(0x9E3779B1) + np.uint32(order * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - BITS)
            at = np.flatnonzero(any_level[feature])
            row = np.searchsorted(ends, at, "right") - 1
            whole = at + order <= ends[row + 1]
            pairs.append(row[whole].astype(np.int64) << BITS | feature[at[whole]])
        found, times = np.unique(np.concatenate(pairs) if pairs else np.empty(0, np.int64), return_counts=True)
        row = np.concatenate([found[times >= least] >> BITS for least in LEVELS])
        feature = np.concatenate([found[times >= least] & ((1 << BITS) - 1) | k << BITS for k, least in enumerate(LEVELS)])
        used = np.flatnonzero(keep[feature])
        used = used[np.argsort(row[used], kind="stable")]
        yield len(offsets) - 1, row[used], feature[used]


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of this task's texts, how many texts of each label hold it."""
    counts = np.zeros((2, FEATURES), np.int32)
    keep = np.ones(FEATURES, bool)
    for batch in batches:
        label, at = batch.column("label").to_numpy(zero_copy_only=False), 0
        for n, row, feature in _present(batch.column("text"), keep):
            of = label[at : at + n][row]
            for k in (0, 1):
                counts[k] += np.bincount(feature[of == k], minlength=FEATURES).astype(np.int32)
            at += n
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c[part].astype(np.int64)) for c in counts)], ["feature", "clean", "toxic"])


def _table(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    table = np.zeros(FEATURES, np.float32)
    table[features] = values
    return table


def _features(chosen: np.ndarray):
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        keep = _table(chosen, 1) > 0
        out = [np.split(feature, np.searchsorted(row, np.arange(1, n))) for n, row, feature in _present(texts, keep)]
        return pa.array([x for block in out for x in block], pa.list_(pa.int32()))

    return features


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of some features, already multiplied with their log-count ratios, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that ``text`` is toxic."""
        bias = self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            weights = _table(self.features, self.weights)
            keep = weights != 0
            sums = [np.bincount(row, weights[feature], n) for n, row, feature in _present(texts, keep)]
            sums = np.concatenate(sums) if sums else np.empty(0)
            return pa.array(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

        return score(text)


def fit(texts: DataFrame, max_features: int = 10_000, min_texts: int = 5, steps: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from ``(text, label)`` rows, 1 for toxic; the caller bounds their number.

    The driver gets counts of the ``max_features`` strongest hashed n-grams and their
    weights; the weights are learnt in one task, from the n-grams of each text.  Without rows of both labels
    the model gives every text the share of toxic rows (0.5 for no rows).
    """
    texts = texts.select("text", "label").persist()
    try:
        by_label = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
        clean, toxic = by_label.get(0, 0), by_label.get(1, 0)
        if not clean or not toxic:
            share = (toxic + 1) / (clean + toxic + 2)
            return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), float(np.log(share / (1 - share))))
        # Strength: how far the two classes' shares lie apart, in units of their spread.
        both = F.col("clean") + F.col("toxic")
        apart = F.col("toxic") / toxic - F.col("clean") / clean
        counts = (
            texts.mapInArrow(_class_counts, "feature long, clean long, toxic long")
            .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(both >= min_texts)
            .orderBy((apart * apart / both).desc(), "feature").limit(max_features)
            .toPandas()
        )
        chosen = np.sort(counts["feature"].to_numpy()).astype(np.int32)
        counts = counts.set_index("feature").loc[chosen]
        ratio = (np.log((counts["toxic"] + 0.5) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))).to_numpy(np.float32)
        learnt = (
            texts.select("label", _features(chosen)("text").alias("features")).repartition(1)
            .mapInArrow(_learn(chosen, ratio, steps, penalty), "weights binary, bias double").first()
        )
    finally:
        texts.unpersist()
    return ToxicityModel(chosen, np.frombuffer(learnt["weights"], np.float32), learnt["bias"])


def _learn(chosen: np.ndarray, ratio: np.ndarray, steps: int, penalty: float):
    """One row: the weight of each chosen feature, multiplied with its log-count ratio, and the bias."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        label = rows["label"].to_numpy()
        lists = rows["features"].combine_chunks()
        slot = np.searchsorted(chosen, lists.flatten().to_numpy()).astype(np.int32)
        row = np.repeat(np.arange(len(label), dtype=np.int32), pc.list_value_length(lists).to_numpy())
        weights, bias = _logistic(row, slot, ratio, label, steps, penalty)
        weights = (weights * ratio).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])

    return learn


def _logistic(row, slot, ratio, label, steps, penalty) -> tuple[np.ndarray, float]:
    """Logistic regression with both labels weighing alike, by Adam over all rows at once."""
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    w = np.zeros(len(ratio) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(row, (ratio * w[:-1]).astype(np.float32)[slot], len(label)) + w[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label)
        slope = np.append(ratio * np.bincount(slot, error.astype(np.float32)[row], len(ratio)) + penalty * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


# Production settings: labelled rows to learn from at most, and the score that counts as toxic.
MAX_TRAINING_ROWS = 10_000
TOXIC_FROM = 0.7


def _model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit(training_texts(docs, labels, "toxic", fold(F.col("doc_id"), 3) != 1, MAX_TRAINING_ROWS))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learnt from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = _model(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    model = _model(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)
