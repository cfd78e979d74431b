"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are shuffled and cut into blocks, and time into slots of
one block.  The ``j``-th block of a source with the share ``w`` is released at
``floor(j / w)`` and due by ``ceil((j + 1) / w)``.  Serving the released block with
the earliest deadline meets all of them, so at any time each source is less than
one block away from its share, however long the mixture is.

The schedule depends on the weights and the numbers of blocks alone.  It is planned
and written in stretches of bounded size, and every block finds its slot by a join.

All documents are returned: when a source has run out, its slots stay empty.
``on_target`` marks the slots before the first source runs out.  A null source is
a source of its own.  Repeated rows are separate documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.session import read_table

BLOCK = 16
ROWS_PER_PART = 50_000
STRETCH = 500_000
# Keeps a quotient that should be whole from being rounded past it.
_TINY = 1e-9


def schedule(shares: list[float], blocks: list[int], served: list[int], slot: int = 0) -> Iterator[tuple[int, int, int]]:
    """``(slot, source, j)`` in order of slots, from ``slot`` on, when each source has had ``served`` blocks; updates ``served``.

    The block after a source's last one is served too, as the first slot that stays empty.
    """
    waiting = [(floor(j / w + _TINY), i) for i, (w, n, j) in enumerate(zip(shares, blocks, served, strict=True)) if j <= n]
    heapq.heapify(waiting)
    released: list[tuple[int, int]] = []
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(released, (ceil((served[i] + 1) / shares[i] - _TINY), i))
        i = heapq.heappop(released)[1]
        j = served[i]
        served[i] += 1
        if j < blocks[i]:
            heapq.heappush(waiting, (floor((j + 1) / shares[i] + _TINY), i))
        yield slot, i, j
        slot += 1


def _plan(spark: SparkSession, names: list[str], shares: list[float], blocks: list[int]) -> tuple[DataFrame, int]:
    """``(_mix_source, _mix_turn, _mix_slot)``, the slot of each source's ``_mix_turn``-th block; and the first slot that stays empty."""
    steps, labels = schedule(shares, blocks, [0] * len(shares)), pa.array(names, pa.string())
    plan, first_gap = spark.createDataFrame([], "_mix_source string, _mix_turn long, _mix_slot long"), None
    while some := list(islice(steps, STRETCH)):
        slot, i, j = np.array(some, np.int64).T
        gap = j == np.array(blocks)[i]
        if first_gap is None and gap.any():
            first_gap = int(slot[gap][0])
        table = pa.table({"_mix_source": labels.take(pa.array(i[~gap])), "_mix_turn": j[~gap], "_mix_slot": slot[~gap]})
        plan = plan.union(spark.createDataFrame(table).checkpoint())
    return plan, first_gap or 0


def _source_key(source: str | None) -> str:
    return "null" if source is None else f"={source}"


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", block: int = BLOCK) -> DataFrame:
    """All ``docs`` with ``mix_slot``, ``mix_rank`` (the place in the slot) and ``on_target``; sorting by the first two gives the mixture.

    Without ``weights``, a source's weight is the square root of its number of
    documents, which lifts small sources.  A source without a weight is an error.
    """
    spark = docs.sparkSession
    key = F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind))
    # A source is numbered in parts of bounded size, so that a large one is not sorted in one task.
    parts = max(1, docs.count() // ROWS_PER_PART)
    rows = docs.withColumns({
        "_mix_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")), "_mix_key": key,
    }).withColumn("_mix_part", F.pmod(F.xxhash64("_mix_key"), F.lit(parts)))
    counts = rows.groupBy("_mix_source", "_mix_part").agg(F.count("*").alias("n")).checkpoint()
    sizes = {r["_mix_source"]: r["n"] for r in counts.groupBy("_mix_source").agg(F.sum("n").alias("n")).orderBy("_mix_source").collect()}
    if weights is None:
        weights = {s: n**0.5 for s, n in sizes.items()}
    else:
        weights = {_source_key(s): w for s, w in weights.items()}
        if missing := sizes.keys() - weights.keys():
            raise ValueError(f"no weight for {sorted(missing)}")
    if any(weights[s] <= 0 for s in sizes):
        raise ValueError("weights must be positive")
    total = sum(weights[s] for s in sizes)
    shares, blocks = [weights[s] / total for s in sizes], [-(-n // block) for n in sizes.values()]
    plan, first_gap = _plan(spark, list(sizes), shares, blocks)

    before = W.partitionBy("_mix_source").orderBy("_mix_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.withColumn("_mix_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    turns = F.sequence(F.floor(F.col("_mix_before") / block), F.floor((F.col("_mix_before") + F.col("n") - 1) / block))
    # The slots of a part's blocks, in order: later blocks have later slots.
    slots = offsets.withColumn("_mix_turn", F.explode(turns)).join(plan, ["_mix_source", "_mix_turn"]).groupBy(
        "_mix_source", "_mix_part", "_mix_before"
    ).agg(F.array_sort(F.collect_list("_mix_slot")).alias("_mix_slots"))
    in_part = W.partitionBy("_mix_source", "_mix_part").orderBy("_mix_key")
    numbered = rows.withColumn("_mix_row", F.row_number().over(in_part) - 1).join(slots, ["_mix_source", "_mix_part"])
    number = F.col("_mix_row") + F.col("_mix_before")
    nth = F.floor(number / block) - F.floor(F.col("_mix_before") / block)
    slot = F.get("_mix_slots", nth.cast("int"))
    placed = numbered.select(*docs.columns, slot.alias("mix_slot"), (number % block).alias("mix_rank"))
    return placed.withColumn("on_target", F.col("mix_slot") < first_gap)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix(docs)


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` with their place in the mixture, sorted by it."""
    return mix(docs).orderBy("mix_slot", "mix_rank")
