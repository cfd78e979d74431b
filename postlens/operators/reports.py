"""Reports over scored and rule-matched posts.

All of these are aggregations with small outputs (per rule, label, day, hour,
language, author or thread).  Spark combines them map-side before the
shuffle, so a hot key - one account or one thread holding a large share of
the posts - collapses to one partial row per task instead of overloading a
reducer.  Per-group top-k lists use ``row_number() <= k``, which Spark turns
into a partial group limit before the shuffle, so no task sorts a whole hot
group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from postlens.functions.text import clean_text, match_hashtags, score_tokens
from postlens.operators.scoring import Lexicon, token_hits
from postlens.session import bounded_broadcast


def _count_label(label: str) -> Column:
    return F.count(F.when(F.col("sentiment") == label, 1)).alias(f"n_{label.lower()}")


def sentiment_by_rule(scored_matches: DataFrame) -> DataFrame:
    """Posts per (rule, sentiment) with the rule's tag; null sentiment is its own group."""
    return scored_matches.groupBy("rule_id", "tag", "sentiment").agg(F.count("*").alias("n_posts"))


def sentiment_by_language(scored: DataFrame) -> DataFrame:
    """Posts and mean polarity per (lang, sentiment), nulls as their own groups."""
    return scored.groupBy("lang", "sentiment").agg(
        F.count("*").alias("n_posts"), F.avg("polarity").alias("avg_polarity")
    )


def hourly_sentiment_trend(scored: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Posts and mean polarity per (hour of ``time_col``, sentiment)."""
    # window() keeps the input's timestamp type (TIMESTAMP_NTZ stays NTZ).
    hour = F.window(time_col, "1 hour")["start"].alias("window_start")
    return scored.groupBy(hour, "sentiment").agg(
        F.count("*").alias("n_posts"), F.avg("polarity").alias("avg_polarity")
    )


def daily_rule_sentiment(scored_matches: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Posts per (calendar day of ``time_col``, rule, sentiment)."""
    return scored_matches.groupBy(F.to_date(time_col).alias("day"), "rule_id", "sentiment").agg(
        F.count("*").alias("n_posts")
    )


def rule_sentiment_shift(scored_matches: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Per rule and calendar day: the share of positive and negative posts, and its change from the day before.

    Posts without a sentiment are left out.  Changes are null where the rule has no
    post on the calendar day before, so a gap never compares distant days.
    """
    share = lambda label: F.avg((F.col("sentiment") == label).cast("double"))
    daily = (
        scored_matches.filter(F.col("sentiment").isNotNull())
        .groupBy("rule_id", F.to_date(time_col).alias("day"))
        .agg(F.count("*").alias("n_posts"), share(POSITIVE).alias("positive_share"), share(NEGATIVE).alias("negative_share"))
    )
    # A frame of exactly one day: days are numbered, and rows are one for each rule and day.
    day_before = Window.partitionBy("rule_id").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    change = lambda column: F.col(column) - F.max(column).over(day_before)
    return daily.withColumns({"positive_change": change("positive_share"), "negative_change": change("negative_share")})


def rule_sentiment_drivers(matches: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """Per rule and lexicon word: the matched posts that use it, its uses, and the polarity they add.

    ``matches`` has a row for each post and rule it matches, with the post's ``text``.
    """
    # A post of several rules is cleaned and searched for words once.
    posts = matches.groupBy("post_id").agg(F.any_value("text").alias("text"), F.collect_list("rule_id").alias("rules"))
    hits = token_hits(posts.select("post_id", "rules", score_tokens(clean_text("text")).alias("_tokens")), ["post_id", "rules"], lexicon)
    by_post = hits.groupBy("post_id", "_token").agg(
        F.any_value("rules").alias("rules"), F.count("*").alias("n_hits"), F.sum("hit_polarity").alias("polarity_sum")
    )
    by_rule = by_post.select(F.explode("rules").alias("rule_id"), F.col("_token").alias("word"), "n_hits", "polarity_sum")
    return by_rule.groupBy("rule_id", "word").agg(
        F.count("*").alias("n_posts"), F.sum("n_hits").alias("n_hits"), F.sum("polarity_sum").cast("double").alias("polarity_sum")
    )


def author_sentiment(scored: DataFrame) -> DataFrame:
    """Per author_id: posts, posts per label and mean polarity."""
    return scored.groupBy("author_id").agg(
        F.count("*").alias("n_posts"),
        _count_label(NEGATIVE),
        _count_label(NEUTRAL),
        _count_label(POSITIVE),
        F.avg("polarity").alias("avg_polarity"),
    )


def conversation_sentiment(scored: DataFrame) -> DataFrame:
    """Per non-null conversation_id: size, distinct authors, time span and mean polarity."""
    return (
        scored.filter(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.avg("polarity").alias("avg_polarity"),
        )
    )


def thread_reply_sentiment(scored: DataFrame) -> DataFrame:
    """Per thread with replies: the root post's sentiment, the replies' mean polarity, and how many share the root's sentiment.

    A thread's root is the post whose ``post_id`` is the ``conversation_id``.  Its
    columns are null when the root is missing or has no sentiment.

    Each post gives a part to its own thread as a root and to the thread it replies
    in, so one aggregation joins both sides.  It is combined before the shuffle,
    and a thread with a large share of all replies is a few counts by then.
    """
    is_reply = F.col("is_reply") & F.col("conversation_id").isNotNull() & (F.col("conversation_id") != F.col("post_id"))
    part = lambda thread, root: F.struct(thread.alias("conversation_id"), F.lit(root).alias("root"))
    parts = F.array_compact(F.array(part(F.col("post_id"), True), F.when(is_reply, part(F.col("conversation_id"), False))))
    posts = scored.select("polarity", "sentiment", F.inline(parts))
    reply = lambda value: F.when(~F.col("root"), value)
    of_root = lambda column: F.max(F.when(F.col("root"), F.col(column))).alias(f"root_{column}")
    labels = [NEGATIVE, NEUTRAL, POSITIVE]
    threads = posts.groupBy("conversation_id").agg(
        of_root("polarity"),
        of_root("sentiment"),
        F.count(reply(F.lit(1))).alias("n_replies"),
        F.avg(reply(F.col("polarity"))).alias("avg_reply_polarity"),
        *[F.count(reply(F.when(F.col("sentiment") == label, 1))).alias(label) for label in labels],
    )
    agree = F.coalesce(*[F.when(F.col("root_sentiment") == label, F.col(label)) for label in labels])
    return threads.filter(F.col("n_replies") > 0).select(
        "conversation_id", "root_polarity", "root_sentiment", "n_replies", agree.alias("n_agree"), "avg_reply_polarity"
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_posts_by_rule(scored_matches: DataFrame, k: int = 5) -> DataFrame:
    """Each rule's ``k`` most positive posts, ties by post_id."""
    ranked = top_k_per_group(
        scored_matches.filter(F.col("polarity").isNotNull()),
        "rule_id",
        [F.col("polarity").desc(), F.col("post_id").asc()],
        k,
    )
    return ranked.select("rule_id", F.col("rank").cast("int").alias("rank"), "post_id", "polarity")


def rule_hashtag_counts(matches: DataFrame) -> DataFrame:
    """Distinct matched posts per (rule, hashtag); a post counts once per hashtag."""
    tagged = matches.select("rule_id", F.explode(F.array_distinct(match_hashtags("text"))).alias("hashtag"))
    return tagged.groupBy("rule_id", "hashtag").agg(F.count("*").alias("n_posts"))


def top_hashtags_by_rule(matches: DataFrame, k: int = 10) -> DataFrame:
    """Each rule's ``k`` most used hashtags, ties by hashtag in code-point order."""
    counts = rule_hashtag_counts(matches)
    ranked = top_k_per_group(counts, "rule_id", [F.col("n_posts").desc(), F.col("hashtag").asc()], k)
    return ranked.select("rule_id", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")


def approx_distinct_authors_by_rule(matches: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per rule, from a mergeable HLL sketch.

    The sketch counts exactly while it holds few values (coupon mode), so
    small counts come out exact; with ``lg_config_k=14`` larger estimates have
    a relative standard error of about 0.8%.
    """
    return matches.groupBy("rule_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k)).alias("n_authors")
    )


def approx_polarity_quantiles(scored_matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of polarity per rule from a mergeable quantile summary.

    The returned values are actual polarities whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return (
        scored_matches.filter(F.col("polarity").isNotNull())
        .groupBy("rule_id")
        .agg(q.alias("_q"))
        .select("rule_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def trending_hashtags(posts: DataFrame, min_share: float = 0.01, time_col: str = "created_at") -> DataFrame:
    """Per calendar day, hashtags carried by at least ``min_share`` of that day's posts.

    Counts are per (day, hashtag), combined map-side; each post counts once
    per hashtag.  Day totals are a per-day aggregate joined back as a
    size-checked broadcast.
    """
    days = posts.select(F.to_date(time_col).alias("day"), "text")
    totals = days.groupBy("day").agg(F.count("*").alias("_n_day"))
    tags = days.select("day", F.explode(F.array_distinct(match_hashtags("text"))).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count("*").alias("n_posts"))
    joined = counts.join(bounded_broadcast(totals), "day")
    threshold = F.col("_n_day") * F.lit(Decimal(str(min_share)))
    return joined.filter(F.col("n_posts") >= threshold).select("day", "hashtag", "n_posts")
