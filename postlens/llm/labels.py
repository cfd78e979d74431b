"""Rows to learn labels from: a fixed hash fold is held out, the rest may train."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int, inputs: tuple[str, ...] = ("text",)) -> DataFrame:
    """The ``inputs`` and ``label`` of at most ``max_rows`` labelled documents for which ``usable`` holds.

    The choice is by hash of the id, so it is random but the same in every run.
    Only this sample is bounded; whole texts are kept.
    """
    chosen = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows pairs of an id and a label.
    return docs.select("doc_id", *inputs).join(F.broadcast(chosen), "doc_id").select(*inputs, "label")
