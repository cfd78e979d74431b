"""One job per text cleaner: every delivered post with its text and the cleaned ``out``.

Rows are neither filtered nor shuffled: each job is a single projection over
``feed_posts`` that runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.session import read_table


def _clean(spark: SparkSession, tables_dir: str, cleaner: Callable[[Column], Column]) -> DataFrame:
    posts = read_table(spark, tables_dir, "feed_posts")
    return posts.select("post_id", "text", cleaner(F.col("text")).alias("out"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete web links: 'http' up to the next whitespace."""
    return _clean(spark, tables_dir, T.strip_urls)


def strip_short_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete shortened links of the form bit?ly/... up to the next whitespace."""
    return _clean(spark, tables_dir, T.strip_short_links)


def trim_link_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim the characters of '[link]' from both ends of the text."""
    return _clean(spark, tables_dir, T.trim_link_marker)


def strip_retweet_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete retweet markers 'RT @handle' anywhere in the text."""
    return _clean(spark, tables_dir, T.strip_retweet_marker)


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete @mentions with ASCII handles of two or more characters."""
    return _clean(spark, tables_dir, T.strip_mentions)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each run of the scoring cleaner's punctuation characters with one space."""
    return _clean(spark, tables_dir, T.strip_punctuation)


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete ASCII digits."""
    return _clean(spark, tables_dir, T.strip_digits)


def strip_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete hashtags with ASCII tags of two or more characters."""
    return _clean(spark, tables_dir, T.strip_hashtags)


def delete_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete line feeds, joining neighbouring words."""
    return _clean(spark, tables_dir, T.delete_newlines)


def replace_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the HTML entity stems &amp, &lt and &gt, leaving any semicolon."""
    return _clean(spark, tables_dir, T.replace_entities)


def replace_nbsp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace no-break spaces with plain spaces."""
    return _clean(spark, tables_dir, T.replace_nbsp)


def flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each run of carriage returns and line feeds with one space."""
    return _clean(spark, tables_dir, T.flatten_newlines)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each run of whitespace with one space, without trimming."""
    return _clean(spark, tables_dir, T.collapse_whitespace)


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case the text by Unicode rules."""
    return _clean(spark, tables_dir, T.lowercase)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring cleaner, applied before scoring."""
    return _clean(spark, tables_dir, T.clean_text)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message normaliser, applied to keyed message bodies."""
    return _clean(spark, tables_dir, T.normalize_text)
