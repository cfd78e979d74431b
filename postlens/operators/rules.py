"""Applying a table of search rules to posts.

A rule is an AND of OR-groups of terms (``clauses``: an array of arrays of
``struct<kind, value, negated>``).  A term's ``kind`` is ``keyword``, ``phrase``,
``hashtag``, ``from``, ``to``, ``conversation_id``, ``has``, ``is`` or ``lang``.
A term on a null column, or of unknown kind or value, is false; a negated term
holds when the plain term is false; a rule holds when every group has a
holding term.

A rule is tested only against posts that can match it.  Every match must
satisfy each OR-group, so one group without negated terms gives the rule's
anchors: a word, hashtag, account, thread, language or flag of which a matching
post has at least one.  Posts find their candidate rules by an equi-join on
anchors, whose cost grows with the candidates and not with posts times rules.
Rules without such a group are candidates for every post.

Anchors and rules are joined as broadcasts whose size is checked, so posts keep
their partitioning and later per-post work on a post-partitioned input needs no
further exchange.  Beyond that size Spark shuffles for the same joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.patterns import WORD_RUN
from postlens.functions.predicates import HAS_FLAGS, IS_FLAGS, padded
from postlens.functions.text import match_hashtags, match_tokens
from postlens.session import bounded_broadcast

# Feature columns added to posts for matching.
_TOKENS, _TAGS, _PADDED = "_m_tokens", "_m_tags", "_m_padded"
_AUTHOR, _REPLY_TO, _LANG = "_m_author", "_m_reply_to", "_m_lang"
_KEYS, _KEY = "_m_keys", "_m_key"
_FEATURES = [_TOKENS, _TAGS, _PADDED, _AUTHOR, _REPLY_TO, _LANG, _KEYS]

# What rule terms read of a post besides its text.
_POST_FIELDS = {"author": "string", "reply_to": "string", "lang": "string", "conversation_id": "long"} | dict.fromkeys(
    [*HAS_FLAGS.values(), *IS_FLAGS.values()], "boolean"
)

# The anchor of rules that any post may match.
_ANY = "*"
# Kinds of terms by how many posts have one of them, fewest first; their position is the first letter of an anchor.
_RARITY = ["conversation_id", "from", "to", "hashtag", "keyword", "has", "is", "lang"]


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalise rule terms once: lower-case values, strip a hashtag's ``#``, pad phrases."""

    def term(t: Column) -> Column:
        kind = F.lower(t["kind"])
        value = F.lower(t["value"])
        phrase_tokens = F.regexp_extract_all(value, F.lit(WORD_RUN), 0)
        return F.struct(
            kind.alias("kind"),
            F.when(kind == "hashtag", F.regexp_replace(value, "^#", "")).otherwise(value).alias("value"),
            F.when(F.size(phrase_tokens) > 0, padded(phrase_tokens)).alias("phrase"),
            F.when(kind == "conversation_id", value.try_cast("bigint")).alias("conv"),
            F.coalesce(t["negated"], F.lit(False)).alias("negated"),
        )

    terms = F.transform("clauses", lambda c: F.transform(c, term))
    return rules.select("rule_id", "tag", terms.alias("terms")).withColumn("anchors", _anchors())


def _anchor(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{_RARITY.index(kind)} "), value)


def _anchors() -> Column:
    """The anchors of the most selective group that has some, else the one that every post has."""

    def of_term(t: Column) -> Column:
        # A phrase is found by its longest word; terms of unknown kind match nothing and have no anchor.
        words = F.split(F.btrim(t["phrase"]), " ")
        longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
        anchor = F.when(t["kind"] == "phrase", _anchor("keyword", longest))
        for kind in _RARITY:
            value = t["conv"].cast("string") if kind == "conversation_id" else t["value"]
            anchor = anchor.when(t["kind"] == kind, _anchor(kind, value))
        return anchor

    usable = F.filter("terms", lambda group: ~F.exists(group, lambda t: t["negated"]))
    groups = F.transform(usable, lambda group: F.array_distinct(F.array_compact(F.transform(group, of_term))))
    ranked = F.transform(groups, lambda g: F.struct(F.array_max(g).alias("commonest"), F.size(g).alias("n"), g.alias("anchors")))
    return F.coalesce(F.array_min(ranked)["anchors"], F.array(F.lit(_ANY)))


def _post_keys() -> Column:
    """All anchors that a post has."""
    single = {"conversation_id": F.col("conversation_id").cast("string"), "from": F.col(_AUTHOR), "to": F.col(_REPLY_TO), "lang": F.col(_LANG)}
    keys = [F.lit(_ANY), *[_anchor(kind, value) for kind, value in single.items()]]
    for kind, flags in (("has", HAS_FLAGS), ("is", IS_FLAGS)):
        keys += [F.when(F.col(column), _anchor(kind, F.lit(value))) for value, column in flags.items()]

    def each(kind: str, values: str) -> Column:
        return F.coalesce(F.transform(values, lambda value: _anchor(kind, value)), F.array().cast("array<string>"))

    return F.array_distinct(F.array_compact(F.concat(F.array(*keys), each("keyword", _TOKENS), each("hashtag", _TAGS))))


def with_match_features(posts: DataFrame, text: str = "text") -> DataFrame:
    """Add the per-post columns rule terms are tested against (computed once per post).

    Columns that ``posts`` lacks, such as flags that a feed does not carry, count as null.
    """
    posts = posts.withColumns({c: F.lit(None).cast(kind) for c, kind in _POST_FIELDS.items() if c not in posts.columns})
    return posts.withColumns(
        {
            _TOKENS: match_tokens(text),
            _TAGS: match_hashtags(text),
            _AUTHOR: F.lower("author"),
            _REPLY_TO: F.lower("reply_to"),
            _LANG: F.lower("lang"),
        }
    ).withColumns({_PADDED: padded(F.col(_TOKENS)), _KEYS: _post_keys()})


def _term_holds(t: Column) -> Column:
    kind, value = t["kind"], t["value"]
    plain = (
        F.when(kind == "keyword", F.array_contains(F.col(_TOKENS), value))
        .when(kind == "phrase", F.col(_PADDED).contains(t["phrase"]))
        .when(kind == "hashtag", F.array_contains(F.col(_TAGS), value))
        .when(kind == "from", F.col(_AUTHOR) == value)
        .when(kind == "to", F.col(_REPLY_TO) == value)
        .when(kind == "conversation_id", F.col("conversation_id") == t["conv"])
        .when(
            kind == "has",
            F.when(value == "media", F.col("has_media")).when(value == "links", F.col("has_links")),
        )
        .when(
            kind == "is",
            F.when(value == "retweet", F.col("is_retweet"))
            .when(value == "reply", F.col("is_reply"))
            .when(value == "quote", F.col("is_quote"))
            .when(value == "verified", F.col("is_verified")),
        )
        .when(kind == "lang", F.col(_LANG) == value)
    )
    return F.coalesce(plain, F.lit(False)) != t["negated"]


def rule_holds(terms: str = "terms") -> Column:
    """True when every OR-group of ``terms`` has a holding term."""
    return F.coalesce(
        F.forall(terms, lambda group: F.coalesce(F.exists(group, _term_holds), F.lit(False))),
        F.lit(False),
    )


def _candidates(posts: DataFrame, rules: DataFrame, how: str, text: str) -> DataFrame:
    """Posts with their candidate rules, one row per anchor in common, and whether this row proves a match.

    A post and a rule may share several anchors; only the first one counts.
    """
    prepared = prepare_rules(rules)
    index = bounded_broadcast(prepared.select("rule_id", F.explode("anchors").alias(_KEY)))
    # Every post has a key, so none gets a null one; a plain explode() would make Spark compute the keys twice, once to filter out empty arrays.
    keyed = with_match_features(posts, text).select("*", F.explode_outer(_KEYS).alias(_KEY))
    found = keyed.join(index, _KEY, how).join(bounded_broadcast(prepared), "rule_id", how)
    first = F.get(F.array_intersect("anchors", _KEYS), F.lit(0)) == F.col(_KEY)
    return found.withColumn("_matched", F.coalesce(first & rule_holds(), F.lit(False)))


def tag_matching_rules(posts: DataFrame, rules: DataFrame, text: str = "text") -> DataFrame:
    """One row per (post, rule) where the rule holds: the post's columns plus ``rule_id`` and ``tag``."""
    return _candidates(posts, rules, "inner", text).filter("_matched").select(*posts.columns, "rule_id", "tag")


def filter_by_rules(posts: DataFrame, rules: DataFrame, text: str = "text", keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """Posts for which at least one rule holds, each exactly once; ``keys`` must identify a post."""
    return tag_matching_rules(posts, rules, text).drop("rule_id", "tag").dropDuplicates(list(keys))


def posts_without_rule(posts: DataFrame, rules: DataFrame, text: str = "text", keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """Posts for which no rule holds; ``keys`` must identify a post."""
    # Every post has the anchor of rules for any post, so it keeps a row.
    rows = _candidates(posts, rules, "left", text).filter(F.col("_matched") | (F.col(_KEY) == _ANY))
    others = [F.any_value(c).alias(c) for c in posts.columns if c not in keys]
    judged = rows.groupBy(*keys).agg(*others, F.bool_or("_matched").alias("_matched"))
    return judged.filter(~F.col("_matched")).select(*posts.columns)


def rules_on(rules: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """The rules whose terms are all of the given ``kinds``."""
    return rules.filter(F.forall("clauses", lambda group: F.forall(group, lambda t: F.lower(t["kind"]).isin(*kinds))))


def compare_matches(rules: DataFrame, ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Per rule, how many posts both sets of matches hold, only ``theirs`` and only ``ours``; also for rules without any.

    Both have ``post_id`` and ``rule_id``, in any number of rows.
    """
    side = lambda df, is_ours: df.select("post_id", "rule_id", F.lit(is_ours).alias("ours"), F.lit(not is_ours).alias("theirs"))
    pairs = side(ours, True).unionByName(side(theirs, False)).groupBy("rule_id", "post_id").agg(F.bool_or("ours").alias("ours"), F.bool_or("theirs").alias("theirs"))
    counts = pairs.groupBy("rule_id").agg(
        F.count_if(F.col("ours") & F.col("theirs")).alias("n_both"),
        F.count_if(~F.col("ours")).alias("n_theirs_only"),
        F.count_if(~F.col("theirs")).alias("n_ours_only"),
    )
    return rules.select("rule_id", "tag").join(counts, "rule_id", "left").fillna(0, ["n_both", "n_theirs_only", "n_ours_only"])


def rule_overlap(matches: DataFrame) -> DataFrame:
    """For each pair of rules (``rule_a < rule_b``), the number of distinct posts both match.

    ``matches`` holds rows of (post_id, rule_id) and is computed once: pairs are
    formed from the rules of one post, so their number per post is bounded by the
    size of the rule table.  Matches without a post or a rule count for no pair.
    """
    per_post = matches.filter(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.collect_set("rule_id").alias("rule_ids"))
    firsts = per_post.select("rule_ids", F.explode("rule_ids").alias("rule_a"))
    pairs = firsts.select("rule_a", F.explode("rule_ids").alias("rule_b")).filter(F.col("rule_a") < F.col("rule_b"))
    return pairs.groupBy("rule_a", "rule_b").agg(F.count("*").alias("n_posts"))
