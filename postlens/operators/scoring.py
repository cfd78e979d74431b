"""Lexicon-based polarity and subjectivity scoring.

Scoring rule, for a text cleaned by :func:`postlens.functions.text.clean_text`:

1. Tokens are the runs of Unicode letters in the lower-cased cleaned text.
2. Each token equal to a lexicon word of kind ``term`` is a hit with that
   word's polarity ``p`` and subjectivity ``s``.
3. If the token just before it is a ``modifier``, ``p`` and ``s`` are
   multiplied by its intensity and clamped to [-1, 1] and [0, 1].
4. If the token before the term - or before its modifier, when there is one -
   is a ``negator``, ``p`` is multiplied by -0.5.
5. Each score is the exact decimal sum over hits, divided by the number of
   hits; text without hits scores 0.0 and null text scores null.

Execution: every token is paired with its two predecessors inside the row
(array functions, no ``lag`` and so no shuffle), exploded, and joined to the
lexicon as a size-checked broadcast; only hits survive, and the row itself, which
travels with its first token.  Hits are summed per row key - decimals, so the sum
does not depend on order and an exact zero stays ``Neutral``.  The input is read
once, and when it is already hash-partitioned by the key (current posts are), the
aggregation adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from postlens.functions.sentiment import sentiment_label
from postlens.functions.text import clean_text, score_tokens
from postlens.operators.elements import CARRIER, ELEMENT, with_element_totals
from postlens.session import is_bounded

_NEGATION = Decimal("-0.5")


def _decimal(c: str, lexicon: DataFrame) -> Column:
    if isinstance(lexicon.schema[c].dataType, DecimalType):
        return F.col(c)
    return F.col(c).cast("decimal(18,8)")


@dataclass(frozen=True)
class Lexicon:
    """A lexicon split by kind, ready to join: terms, modifiers and negators."""

    terms: DataFrame
    modifiers: DataFrame
    negators: DataFrame


def prepare_lexicon(lexicon: DataFrame | Lexicon) -> Lexicon:
    """Split a lexicon table (word, kind, polarity, subjectivity, intensity) by kind.

    The size check behind the broadcast runs once, on the whole table.
    """
    if isinstance(lexicon, Lexicon):
        return lexicon
    lex = lexicon.select(
        F.col("word"),
        F.lower("kind").alias("kind"),
        _decimal("polarity", lexicon).alias("p"),
        _decimal("subjectivity", lexicon).alias("s"),
        _decimal("intensity", lexicon).alias("i"),
    )
    hint = F.broadcast if is_bounded(lex) else (lambda d: d)
    return Lexicon(
        terms=hint(lex.filter(F.col("kind") == "term").select(F.col("word").alias("_token"), "p", "s")),
        modifiers=hint(lex.filter(F.col("kind") == "modifier").select(F.col("word").alias("_prev1"), "i")),
        negators=hint(lex.filter(F.col("kind") == "negator").select(F.col("word").alias("_negator"))),
    )


def _in_context(tokens: str) -> Column:
    """Each token with the two before it."""
    arr = F.col(tokens)
    return F.transform(
        arr,
        lambda t, i: F.struct(t.alias("_token"), F.get(arr, i - 1).alias("_prev1"), F.get(arr, i - 2).alias("_prev2")),
    )


def tokens_in_context(tokens: DataFrame, keys: Sequence[str], tokens_col: str = "_tokens") -> DataFrame:
    """One row per token with its row's ``keys`` and the two tokens before it."""
    return tokens.select(*keys, F.explode(_in_context(tokens_col)).alias("_c")).select(*keys, "_c.*")


def with_modifiers(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokens in context with the intensity ``i`` of their modifier and the ``_negator`` before it, where there are any."""
    modified = tokens.join(lexicon.modifiers, "_prev1", "left")
    before = F.when(F.col("i").isNotNull(), F.col("_prev2")).otherwise(F.col("_prev1"))
    return modified.withColumn("_neg_at", before).join(lexicon.negators, F.col("_neg_at") == F.col("_negator"), "left")


def _with_hits(tokens: DataFrame, lexicon: DataFrame | Lexicon, how: str = "inner") -> DataFrame:
    """Join tokens in context to the lexicon: ``hit_polarity`` and ``hit_subjectivity`` of each hit."""
    lex = prepare_lexicon(lexicon)
    hits = with_modifiers(tokens.join(lex.terms, "_token", how), lex)

    def scaled(score: str, least: int) -> Column:
        # greatest() and least() skip nulls, so a token that is no hit is left out here.
        changed = F.col("i").isNotNull() & F.col(score).isNotNull()
        return F.when(changed, F.least(F.greatest(F.col(score) * F.col("i"), F.lit(least)), F.lit(1))).otherwise(F.col(score))

    polarity = F.when(F.col("_negator").isNotNull(), scaled("p", -1) * F.lit(_NEGATION)).otherwise(scaled("p", -1))
    return hits.withColumns({"hit_polarity": polarity, "hit_subjectivity": scaled("s", 0)})


def token_hits(
    tokens: DataFrame, keys: Sequence[str], lexicon: DataFrame | Lexicon, tokens_col: str = "_tokens"
) -> DataFrame:
    """One row per lexicon hit: the row key, the token and its adjusted ``hit_polarity`` and ``hit_subjectivity``."""
    return _with_hits(tokens_in_context(tokens, keys, tokens_col), lexicon).select(*keys, "_token", "hit_polarity", "hit_subjectivity")


def with_hit_totals(
    df: DataFrame, keys: Sequence[str], lexicon: DataFrame | Lexicon, tokens_col: str = "_tokens"
) -> DataFrame:
    """``df`` with exact decimal sums of hit polarity and subjectivity, and the number of hits (0 without any)."""

    def find(elements: DataFrame) -> DataFrame:
        hits = _with_hits(elements.select("*", f"{ELEMENT}.*").drop(ELEMENT), lexicon, "left")
        return hits.filter(F.col(CARRIER) | F.col("hit_polarity").isNotNull())

    totals = [
        F.sum("hit_polarity").alias("_sum_p"),
        F.sum("hit_subjectivity").alias("_sum_s"),
        F.count("hit_polarity").alias("_hits"),
    ]
    return with_element_totals(df, keys, _in_context(tokens_col), find, totals)


def score(
    df: DataFrame,
    lexicon: DataFrame | Lexicon,
    keys: Sequence[str] = ("post_id",),
    text: str = "text",
    cleaned: Column | None = None,
) -> DataFrame:
    """Add ``processed_text``, ``polarity``, ``subjectivity`` and ``sentiment`` to ``df``.

    ``keys`` must identify a row of ``df``.  ``cleaned`` overrides the cleaner
    (default: :func:`clean_text` of ``text``).
    """
    processed = cleaned if cleaned is not None else clean_text(text)
    tokens = df.withColumn("processed_text", processed).withColumn("_tokens", score_tokens("processed_text"))
    totals = with_hit_totals(tokens, list(keys), lexicon).drop("_tokens")

    def mean(total: str) -> Column:
        return (
            F.when(F.col("processed_text").isNull(), F.lit(None).cast("double"))
            .when(F.col("_hits") == 0, F.lit(0.0))
            .otherwise(F.col(total).cast("double") / F.col("_hits"))
        )

    out = totals.withColumn("polarity", mean("_sum_p")).withColumn("subjectivity", mean("_sum_s"))
    out = out.withColumn("sentiment", sentiment_label("polarity"))
    return out.drop("_sum_p", "_sum_s", "_hits")


def lexicon_coverage(posts: DataFrame, lexicon: DataFrame | Lexicon, key: str = "post_id", group: str = "lang") -> DataFrame:
    """Per ``group`` value: posts, posts with at least one hit, tokens and hits."""
    tokens = posts.select(key, group, score_tokens(clean_text("text")).alias("_tokens"))
    per_post = with_hit_totals(tokens.withColumn("_n_tokens", F.size("_tokens")), [key], lexicon)
    return per_post.groupBy(group).agg(
        F.count("*").alias("n_posts"),
        F.count(F.when(F.col("_hits") > 0, 1)).alias("n_scored"),
        F.coalesce(F.sum(F.greatest("_n_tokens", F.lit(0))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.sum("_hits").cast("bigint").alias("n_hits"),
    )
