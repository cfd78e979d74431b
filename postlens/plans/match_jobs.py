"""One job per rule term kind: delivered posts that pass a single predicate.

Each job is a filter over ``feed_posts`` with the term's default parameter;
repeats in the feed are kept.  Text terms tokenise the lower-cased raw text
inside the JVM; attribute terms are plain column comparisons that Parquet can
often push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import predicates as P
from postlens.session import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def match_keyword(spark: SparkSession, tables_dir: str, word: str = "python") -> DataFrame:
    """Posts with ``word`` as a whole token."""
    return _posts(spark, tables_dir).filter(P.match_keyword(word)).select("post_id", "ingested_at", "text")


def match_phrase(spark: SparkSession, tables_dir: str, phrase: str = "night ferry") -> DataFrame:
    """Posts with the phrase's tokens next to each other, in order."""
    return _posts(spark, tables_dir).filter(P.match_phrase(phrase)).select("post_id", "ingested_at", "text")


def match_hashtag(spark: SparkSession, tables_dir: str, tag: str = "programming") -> DataFrame:
    """Posts carrying the whole hashtag."""
    return _posts(spark, tables_dir).filter(P.match_hashtag(tag)).select("post_id", "ingested_at", "text")


def match_all(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("coffee", "good")) -> DataFrame:
    """Posts where every word is a token."""
    pred = P.match_all(*[P.match_keyword(w) for w in words])
    return _posts(spark, tables_dir).filter(pred).select("post_id", "ingested_at", "text")


def match_any(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("coffee", "tea")) -> DataFrame:
    """Posts where at least one word is a token."""
    pred = P.match_any(*[P.match_keyword(w) for w in words])
    return _posts(spark, tables_dir).filter(pred).select("post_id", "ingested_at", "text")


def match_not(spark: SparkSession, tables_dir: str, word: str = "coffee", without: str = "good") -> DataFrame:
    """Posts with ``word`` as a token but not ``without``."""
    pred = P.match_all(P.match_keyword(word), P.match_not(P.match_keyword(without)))
    return _posts(spark, tables_dir).filter(pred).select("post_id", "ingested_at", "text")


def match_from(spark: SparkSession, tables_dir: str, name: str = "trendrelay") -> DataFrame:
    """Posts written by an account, ignoring case."""
    return _posts(spark, tables_dir).filter(P.match_from(name)).select("post_id", "ingested_at", "author")


def match_to(spark: SparkSession, tables_dir: str, name: str = "harbordesk") -> DataFrame:
    """Replies to an account, ignoring case."""
    return _posts(spark, tables_dir).filter(P.match_to(name)).select("post_id", "ingested_at", "reply_to")


def match_conversation(
    spark: SparkSession, tables_dir: str, conversation_id: int = 1599999999999999777
) -> DataFrame:
    """Posts of one thread."""
    return (
        _posts(spark, tables_dir)
        .filter(P.match_conversation(conversation_id))
        .select("post_id", "ingested_at", "conversation_id")
    )


def match_language(spark: SparkSession, tables_dir: str, languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Posts in one of the listed languages."""
    return _posts(spark, tables_dir).filter(P.match_language(languages)).select("post_id", "ingested_at", "lang")


def match_has(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with media or links: ``(has:media OR has:links)``."""
    pred = P.match_any(P.match_has("media"), P.match_has("links"))
    return _posts(spark, tables_dir).filter(pred).select("post_id", "ingested_at", "has_media", "has_links")


def match_is(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that are neither retweets nor replies: ``-is:retweet -is:reply``."""
    pred = P.match_all(P.match_not(P.match_is("retweet")), P.match_not(P.match_is("reply")))
    return _posts(spark, tables_dir).filter(pred).select("post_id", "ingested_at", "is_retweet", "is_reply")


