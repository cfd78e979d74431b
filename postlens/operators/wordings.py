"""What posts have in common: copied wordings, and words that set a rule's posts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.patterns import WORD_RUN
from postlens.functions.text import clean_text, collapse_whitespace, lowercase, match_tokens
from postlens.operators.reports import top_k_per_group


def copied_posts(posts: DataFrame) -> DataFrame:
    """Wordings that several accounts posted, with their reach and time span.

    A wording is the cleaned text in lower case, so links, mentions, punctuation and
    digits don't tell two posts apart.
    """
    wording = F.btrim(collapse_whitespace(lowercase(clean_text("text"))))
    return (
        posts.select("*", wording.alias("wording"))
        .filter(F.col("wording") != "")
        .groupBy("wording")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.count_if("is_retweet").alias("n_retweets"),
            F.min_by("post_id", F.struct("created_at", "post_id")).alias("first_post_id"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(F.col("n_authors") > 1)
    )


def token_counts(matches: DataFrame, posts: DataFrame) -> DataFrame:
    """``n`` posts for each ``rule_id`` and ``token``; a null rule stands for all posts, an empty token for any text."""
    token = F.explode(F.concat(F.array(F.lit("")), F.array_distinct(match_tokens("text")))).alias("token")
    rows = matches.select("rule_id", "text").unionByName(posts.select(F.lit(None).cast("long").alias("rule_id"), "text"))
    return rows.filter(F.col("text").isNotNull()).select("rule_id", token).groupBy("rule_id", "token").agg(F.count("*").alias("n"))


def _surprise(observed: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def typical_tokens(counts: DataFrame, rules: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens most typical of each rule's posts, by log-likelihood ratio; the rule's own words are left out.

    ``counts`` is the result of :func:`token_counts`; it is read several times, so store it first.
    """
    of_rule, of_all = counts.filter("rule_id is not null"), counts.filter("rule_id is null")
    n_posts = of_all.filter("token = ''").select(F.col("n").cast("double").alias("all"))
    sizes = of_rule.filter("token = ''").select("rule_id", F.col("n").alias("matched")).crossJoin(F.broadcast(n_posts))
    terms = rules.select("rule_id", F.explode(F.flatten("clauses")).alias("term")).filter(F.lower("term.kind").isin("keyword", "phrase", "hashtag"))
    own = terms.select("rule_id", F.explode(F.regexp_extract_all(F.lower("term.value"), F.lit(WORD_RUN), 0)).alias("token"))
    cells = (
        of_rule.filter("token <> ''").withColumnRenamed("n", "n_matched")
        .join(of_all.select("token", F.col("n").alias("with_token")), "token")
        .join(F.broadcast(sizes), "rule_id")
        .join(own, ["rule_id", "token"], "left_anti")
        .filter(F.col("n_matched") * F.col("all") > F.col("matched") * F.col("with_token"))
        .withColumn("n_other", F.col("with_token") - F.col("n_matched"))
    )
    yes, no, rest, total = F.col("n_matched"), F.col("n_other"), F.col("all") - F.col("matched"), F.col("all")
    with_token, without = F.col("with_token"), total - F.col("with_token")
    strength = 2 * (
        _surprise(yes, F.col("matched"), with_token, total)
        + _surprise(F.col("matched") - yes, F.col("matched"), without, total)
        + _surprise(no, rest, with_token, total)
        + _surprise(rest - no, rest, without, total)
    )
    ranked = top_k_per_group(cells.withColumn("strength", strength), "rule_id", [F.desc("strength"), F.asc("token")], k)
    return ranked.select("rule_id", F.col("rank").cast("int").alias("rank"), "token", "n_matched", "n_other", "strength")
