"""Reducing a feed with repeats, redeliveries and edits to one row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fifteen columns of a delivered post.
POST_COLUMNS = [
    "post_id",
    "created_at",
    "ingested_at",
    "author_id",
    "author",
    "text",
    "lang",
    "conversation_id",
    "reply_to",
    "is_retweet",
    "is_reply",
    "is_quote",
    "is_verified",
    "has_media",
    "has_links",
]


def _tie_breakers(columns: list[str], exclude: set[str]) -> list[Column]:
    # Order the remaining columns too, so that a retried task picks the same
    # row among deliveries that tie on ingest time.
    return [F.col(c).desc_nulls_last() for c in columns if c not in exclude]


def current_posts(feed: DataFrame, key: str = "post_id", version: str = "ingested_at") -> DataFrame:
    """The latest delivery of each post: redeliveries vanish and edits win.

    One hash shuffle on ``key``; ``row_number() == 1`` lets Spark keep only the
    best row per key in each map task before the shuffle.  The result stays
    hash-partitioned by ``key``, so per-post work downstream (scoring, rule
    matching) runs without another exchange.
    """
    order = [F.col(version).desc_nulls_last()] + _tie_breakers(feed.columns, {key, version})
    w = Window.partitionBy(key).orderBy(*order)
    return feed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_deliveries(feed: DataFrame, key: str = "post_id", version: str = "ingested_at") -> DataFrame:
    """The first delivery of each post (smallest ``version``), ignoring later edits."""
    order = [F.col(version).asc_nulls_last()] + _tie_breakers(feed.columns, {key, version})
    w = Window.partitionBy(key).orderBy(*order)
    return feed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
