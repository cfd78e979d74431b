"""Rows together with what an aggregation finds in the elements of one of their arrays, in a single pass.

Exploding an array and joining the aggregate back to the rows would read and
shuffle the rows twice.  Instead the first exploded element carries its row's
other columns, and the aggregation brings row and totals together again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELEMENT, CARRIER = "_element", "_carrier"


def with_element_totals(
    df: DataFrame, keys: Sequence[str], array: Column, find: Callable[[DataFrame], DataFrame], totals: Sequence[Column]
) -> DataFrame:
    """``df`` with aggregates over the elements of ``array``; ``df`` is read once.

    ``find`` gets one row per element (column ``_element``) and may join to it and
    drop rows, but must keep those where ``_carrier`` is true; of these there is
    one for each row of ``df``, with a null element for a null or empty array.
    ``keys`` must identify a row of ``df``.  Input that is partitioned by them is
    not shuffled.  Columns that nobody reads later are not carried.
    """
    others = [c for c in df.columns if c not in keys]
    elements = df.select("*", F.posexplode_outer(array).alias("_position", ELEMENT))
    carrier = F.coalesce(F.col("_position"), F.lit(0)) == 0
    elements = elements.select(*keys, *[F.when(carrier, F.col(c)).alias(c) for c in others], carrier.alias(CARRIER), ELEMENT)
    rows = find(elements).groupBy(*keys).agg(*[F.any_value(c, F.lit(True)).alias(c) for c in others], *totals)
    return rows.select(*df.columns, *[c for c in rows.columns if c not in df.columns])
