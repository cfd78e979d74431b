"""Post-level jobs over the delivered feed: current posts, scoring, rule matching and reports.

Each job takes a SparkSession and the folder holding the tables
(``feed_posts``, ``search_rules``, ``lexicon_entries`` ...) and returns a
DataFrame.  They share one plan shape: the feed is reduced to current posts
with a single shuffle on ``post_id``; cleaning, scoring (broadcast lexicon)
and rule matching (broadcast rules) then run partition-locally on that
layout; reports aggregate the small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.sentiment import sentiment_label as label_column
from postlens.operators import reports, rules, wordings
from postlens.operators.dedupe import POST_COLUMNS, current_posts
from postlens.operators.influence import rank_accounts
from postlens.operators.scoring import lexicon_coverage as coverage
from postlens.operators.scoring import score
from postlens.session import new_work_dir, read_table

SCORED_COLUMNS = ["post_id", "text", "processed_text", "polarity", "subjectivity", "sentiment"]


def load_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of every post in ``feed_posts``."""
    return current_posts(read_table(spark, tables_dir, "feed_posts"))


def load_scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts with ``processed_text``, ``polarity``, ``subjectivity`` and ``sentiment``."""
    return score(load_current_posts(spark, tables_dir), read_table(spark, tables_dir, "lexicon_entries"))


def load_scored_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored current posts, one row per (post, matching rule), with ``rule_id`` and ``tag``."""
    return rules.tag_matching_rules(load_scored_posts(spark, tables_dir), read_table(spark, tables_dir, "search_rules"))


def load_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts, one row per (post, matching rule), with ``rule_id`` and ``tag``."""
    return rules.tag_matching_rules(load_current_posts(spark, tables_dir), read_table(spark, tables_dir, "search_rules"))


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts written as a table keyed by post_id, then read back.

    Files are sorted by post_id within each task, so Parquet statistics let
    lookups by post_id skip row groups.
    """
    out = new_work_dir(spark, "current_posts")
    load_current_posts(spark, tables_dir).select(*POST_COLUMNS).sortWithinPartitions("post_id").write.parquet(out)
    return spark.read.parquet(out)


def tag_matching_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (current post, rule that holds): post_id, rule_id, tag."""
    return load_matches(spark, tables_dir).select("post_id", "rule_id", "tag")


def filter_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts matched by at least one rule, each once, all fifteen columns."""
    posts = load_current_posts(spark, tables_dir)
    return rules.filter_by_rules(posts, read_table(spark, tables_dir, "search_rules")).select(*POST_COLUMNS)


def posts_without_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts no rule matches: post_id, author, text."""
    posts = load_current_posts(spark, tables_dir)
    return rules.posts_without_rule(posts, read_table(spark, tables_dir, "search_rules")).select(
        "post_id", "author", "text"
    )


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matched by both rules of each pair (rule_a < rule_b)."""
    return rules.rule_overlap(load_matches(spark, tables_dir))


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current post cleaned, scored against the lexicon and labelled."""
    return load_scored_posts(spark, tables_dir).select(*SCORED_COLUMNS)


def polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current post's polarity in [-1, 1]."""
    return load_scored_posts(spark, tables_dir).select("post_id", "polarity")


def subjectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current post's subjectivity in [0, 1]."""
    return load_scored_posts(spark, tables_dir).select("post_id", "subjectivity")


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current post's polarity and its label."""
    scored = load_scored_posts(spark, tables_dir)
    return scored.select("post_id", "polarity", label_column("polarity").alias("sentiment"))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: posts, posts with a hit, tokens and hits - how much text the lexicon covers."""
    posts = load_current_posts(spark, tables_dir)
    return coverage(posts, read_table(spark, tables_dir, "lexicon_entries")).select(
        "lang", "n_posts", "n_scored", "n_tokens", "n_hits"
    )


def sentiment_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current posts about each search rule feel: posts per (rule, sentiment)."""
    return reports.sentiment_by_rule(load_scored_matches(spark, tables_dir))


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean polarity per (language, sentiment)."""
    return reports.sentiment_by_language(load_scored_posts(spark, tables_dir)).select(
        "lang", "sentiment", "n_posts", "avg_polarity"
    )


def hourly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean polarity per (creation hour, sentiment)."""
    return reports.hourly_sentiment_trend(load_scored_posts(spark, tables_dir)).select(
        "window_start", "sentiment", "n_posts", "avg_polarity"
    )


def daily_rule_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (creation day, rule, sentiment) - the table behind a per-term dashboard."""
    return reports.daily_rule_sentiment(load_scored_matches(spark, tables_dir)).select(
        "day", "rule_id", "sentiment", "n_posts"
    )


def rule_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each rule's positive and negative share, to flag sudden swings."""
    return reports.rule_sentiment_shift(load_scored_matches(spark, tables_dir)).select(
        "rule_id", "day", "n_posts", "positive_share", "negative_share", "positive_change", "negative_change"
    )


def rule_sentiment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that make posts about each search rule positive or negative."""
    return reports.rule_sentiment_drivers(load_matches(spark, tables_dir), read_table(spark, tables_dir, "lexicon_entries"))


def thread_reply_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each thread's replies compared with the post they answer."""
    return reports.thread_reply_sentiment(load_scored_posts(spark, tables_dir))


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, posts per label and mean polarity."""
    return reports.author_sentiment(load_scored_posts(spark, tables_dir)).select(
        "author_id", "n_posts", "n_negative", "n_neutral", "n_positive", "avg_polarity"
    )


def conversation_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: size, authors, time span and mean polarity."""
    return reports.conversation_sentiment(load_scored_posts(spark, tables_dir)).select(
        "conversation_id", "n_posts", "n_authors", "first_at", "last_at", "avg_polarity"
    )


def top_posts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's five most positive current posts."""
    return reports.top_posts_by_rule(load_scored_matches(spark, tables_dir), k=5)


def top_hashtags_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's ten most used hashtags."""
    return reports.top_hashtags_by_rule(load_matches(spark, tables_dir), k=10)


def approx_distinct_authors_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per rule."""
    return reports.approx_distinct_authors_by_rule(load_matches(spark, tables_dir))


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of polarity per rule."""
    return reports.approx_polarity_quantiles(load_scored_matches(spark, tables_dir))


def trending_hashtags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's hashtags carried by at least 1% of that day's current posts."""
    return reports.trending_hashtags(load_current_posts(spark, tables_dir), min_share=0.01)


def copied_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wordings that several accounts posted, so that copied opinions don't pass for independent ones."""
    return wordings.copied_posts(load_current_posts(spark, tables_dir))


def suggest_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most typical of each rule's posts, as suggestions for the rule."""
    folder = new_work_dir(spark, "token_counts")
    wordings.token_counts(load_matches(spark, tables_dir), load_current_posts(spark, tables_dir)).write.parquet(folder)
    return wordings.typical_tokens(spark.read.parquet(folder), read_table(spark, tables_dir, "search_rules"))


def rank_mentioned_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by how much the conversation turns to them."""
    return rank_accounts(load_current_posts(spark, tables_dir), new_work_dir(spark, "account_ranks"))
