"""Learning a sentiment lexicon from labelled posts, for scoring in languages or fields that have none.

A word's weight compares how often it occurs in positive and in negative posts.
Occurrences after a negator count for the other side, as they do in scoring.
Only words whose preference is significant are kept, so that most texts without
an opinion have no hit and stay neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.sentiment import NEGATIVE, POSITIVE
from postlens.functions.text import clean_text, score_tokens
from postlens.operators.scoring import prepare_lexicon, tokens_in_context, with_modifiers

LEXICON_COLUMNS = ["word", "kind", "polarity", "subjectivity", "intensity"]

# Occurrences added to each side, so that rare words get small weights.
PRIOR = 0.5
# Least distance from no preference, in standard errors.
SIGNIFICANT = 3.0


def learn_lexicon(labelled: DataFrame, base: DataFrame) -> DataFrame:
    """A lexicon with the modifiers and negators of ``base`` and terms learned from ``labelled``.

    ``labelled`` has ``post_id``, ``text`` and ``label``; rows without text or label are
    ignored.  A term's polarity is the difference of its shares among positive and
    negative posts, over their sum; its subjectivity is the part of its posts that
    are not neutral.
    """
    function_words = base.filter(F.lower("kind").isin("modifier", "negator")).select(*LEXICON_COLUMNS)
    posts = labelled.filter(F.col("text").isNotNull() & F.col("label").isNotNull()).select("post_id", "label", score_tokens(clean_text("text")).alias("_tokens"))
    words = with_modifiers(tokens_in_context(posts, ["post_id", "label"]), prepare_lexicon(base))
    negated = F.col("_negator").isNotNull()
    once = words.groupBy("post_id", "_token", "label", negated.alias("negated")).agg(F.lit(1).alias("one"))
    for_side = lambda side, other: F.count_if(F.col("label") == F.when(F.col("negated"), other).otherwise(side)).cast("double")
    counts = once.groupBy(F.col("_token").alias("word")).agg(
        for_side(POSITIVE, NEGATIVE).alias("positive"), for_side(NEGATIVE, POSITIVE).alias("negative"), F.count("*").alias("n")
    )
    # One row of totals, joined to every word.
    totals = posts.agg(F.count_if(F.col("label") == POSITIVE).alias("n_positive"), F.count_if(F.col("label") == NEGATIVE).alias("n_negative"))
    up, down = F.col("positive") + PRIOR, F.col("negative") + PRIOR
    preference = F.log(up / (F.col("n_positive") + 1)) - F.log(down / (F.col("n_negative") + 1))
    weight = lambda value: value.cast("decimal(3,2)")
    terms = (
        counts.crossJoin(F.broadcast(totals))
        .filter(F.abs(preference) >= SIGNIFICANT * F.sqrt(1 / up + 1 / down))
        .select(
            "word",
            F.lit("term").alias("kind"),
            weight(F.tanh(preference / 2)).alias("polarity"),
            weight((F.col("positive") + F.col("negative")) / F.col("n")).alias("subjectivity"),
            weight(F.lit(1)).alias("intensity"),
        )
    )
    return function_words.unionByName(terms.join(function_words, "word", "left_anti"))
