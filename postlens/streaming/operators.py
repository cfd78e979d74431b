"""Stateful stream operators: first deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, NumericType

EVENT_TIME = "_event_time"
_GROUP = "_group"
# With ten million keys in the horizon, a group holds a few thousand.
GROUPS = 4096


def event_time(c: str) -> Column:
    """A TIMESTAMP event-time column from a TIMESTAMP_NTZ wall-time column, for watermarks.

    The cast reads the wall time in the session time zone; a fixed zone shift
    changes neither order nor a multi-day horizon.
    """
    return F.col(c).cast("timestamp")


def _earliest(rows: pd.DataFrame, key: str, version: str) -> pd.DataFrame:
    """Each key's earliest delivery; ties broken on the other columns so a retry picks the same row."""
    rows = rows.sort_values([key, version], na_position="last", ignore_index=True)
    tied = rows.duplicated([key, version], keep=False)
    if tied.any():
        others = [c for c in rows.columns if c not in (EVENT_TIME, _GROUP, key, version)]
        rows = pd.concat([rows[~tied], rows[tied].sort_values([key, version, *others], na_position="last").drop_duplicates([key, version])])
        rows = rows.sort_values([key, version], na_position="last")
    return rows.drop_duplicates(key)


def _first_delivery(key: str, version: str, horizon_ms: int):
    def keep_first(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Keys delivered so far, and when each may be forgotten.
        seen, until = map(list, state.get) if state.exists else ([], [])
        now = state.getCurrentWatermarkMs()
        kept = [(k, t) for k, t in zip(seen, until, strict=True) if t > now]
        firsts = None
        if not state.hasTimedOut:
            known = [k for k, _ in kept]
            for rows in batches:
                # A null key is a key like any other.
                new = rows[~(rows[key].isin(known) | rows[key].isna() & (None in known))]
                firsts = _earliest(new if firsts is None else pd.concat([firsts, new], ignore_index=True), key, version)
        if firsts is not None and len(firsts):
            times = firsts[EVENT_TIME].astype("datetime64[ms]").astype("int64") + horizon_ms
            # A post that comes so late needs no memory: its copies are older than the watermark of the next batch.
            kept += [(k, t) for k, t in zip(firsts[key].tolist(), times.tolist(), strict=True) if t > now]
        if kept:
            state.update(tuple(map(list, zip(*kept, strict=True))))
            state.setTimeoutTimestamp(max(t for _, t in kept))
        elif state.exists:
            state.remove()
        if firsts is not None and len(firsts):
            yield firsts

    return keep_first


def first_deliveries(
    stream: DataFrame,
    key: str = "post_id",
    version: str = "ingested_at",
    horizon: str = "3 days",
    groups: int = GROUPS,
    partitions: int | None = None,
) -> DataFrame:
    """Each key's first delivery (smallest ``version``) in a stream, later copies and edits dropped.

    Spark's ``dropDuplicatesWithinWatermark`` keeps whichever copy it meets
    first inside a micro-batch; this keeps the earliest delivery even when
    several arrive together.  Keys are dealt by hash to ``groups`` groups, since a
    call for each key would cost far more than its rows.  A group's state is its keys, each
    forgotten once the ingest-time watermark passes ``horizon`` after the first
    delivery.  A running query keeps the number of groups that it began with.
    With ``partitions``, the number that the query deals its state to, rows are shuffled
    before they take the wider form that pandas needs; any other number costs a second shuffle.
    """
    days = int(horizon.split()[0]) if horizon.endswith("days") else None
    if days is None:
        raise ValueError("horizon must be given in days, e.g. '3 days'")
    horizon_ms = days * 86_400_000
    timed = stream.withColumn(EVENT_TIME, event_time(version)).withWatermark(EVENT_TIME, horizon)
    dealt = timed.withColumn(_GROUP, F.pmod(F.xxhash64(key), F.lit(groups)))
    if partitions:
        dealt = dealt.repartition(partitions, _GROUP)
    # pandas turns whole numbers into floats where some are null, so it gets them as text.
    plain = {f.name: f.dataType for f in stream.schema if isinstance(f.dataType, (NumericType, BooleanType)) or f.name == key}
    rows = dealt.withColumns({c: F.col(c).cast("string") for c in plain})
    return (
        rows.groupBy(_GROUP)
        .applyInPandasWithState(
            _first_delivery(key, version, horizon_ms),
            rows.schema,
            "keys array<string>, until array<bigint>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(*[F.col(c).cast(plain[c]) if c in plain else c for c in stream.columns])
    )
