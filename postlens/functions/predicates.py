"""Search-rule terms as boolean ``Column`` predicates for ``DataFrame.filter``.

Matching ignores case and runs on the raw post text, before cleaning.  Text
terms look at *tokens* (maximal runs of Unicode letters, numbers and ``_`` in
the lower-cased text) and *hashtags* (such runs right after ``#``), so
``python`` matches ``Python 3`` and ``#python`` but not ``pythonic``.

Every predicate turns a null input into ``False`` before any negation, so
``match_not(p)`` keeps rows where ``p`` is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import match_hashtags, match_tokens

# Python spelling of the word-character run, used only to split literal
# phrase parameters into tokens.
_PY_WORD_RUN = re.compile(r"\w+")

# Flags named by ``has:`` and ``is:`` terms, and the columns that carry them.
HAS_FLAGS = {"media": "has_media", "links": "has_links"}
IS_FLAGS = {"retweet": "is_retweet", "reply": "is_reply", "quote": "is_quote", "verified": "is_verified"}


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def phrase_words(phrase: str) -> list[str]:
    """The tokens of a literal phrase, lower-cased."""
    return _PY_WORD_RUN.findall(phrase.lower())


def padded(tokens: Column) -> Column:
    """Tokens joined by single spaces with a space at each end, for consecutive-token tests."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def match_keyword(word: str, text: str | Column = "text") -> Column:
    """Keep posts where ``word`` is a whole token."""
    return _false_if_null(F.array_contains(match_tokens(text), word.lower()))


def match_phrase(phrase: str, text: str | Column = "text") -> Column:
    """Keep posts where the phrase's tokens occur consecutively, in order."""
    words = phrase_words(phrase)
    if not words:
        return F.lit(False)
    needle = " " + " ".join(words) + " "
    return _false_if_null(padded(match_tokens(text)).contains(needle))


def match_hashtag(tag: str, text: str | Column = "text") -> Column:
    """Keep posts carrying the whole hashtag (one leading ``#`` in ``tag`` is ignored)."""
    value = tag.lower()
    if value.startswith("#"):
        value = value[1:]
    return _false_if_null(F.array_contains(match_hashtags(text), value))


def match_all(*predicates: Column) -> Column:
    """AND of terms: every predicate holds."""
    out = F.lit(True)
    for p in predicates:
        out = out & _false_if_null(p)
    return out


def match_any(*predicates: Column) -> Column:
    """OR group: at least one predicate holds."""
    out = F.lit(False)
    for p in predicates:
        out = out | _false_if_null(p)
    return out


def match_not(predicate: Column) -> Column:
    """Negation of a term; null counts as false before negating."""
    return ~_false_if_null(predicate)


def match_from(name: str, author: str | Column = "author") -> Column:
    """Keep posts whose author handle equals ``name``, ignoring case."""
    a = F.col(author) if isinstance(author, str) else author
    return _false_if_null(F.lower(a) == name.lower())


def match_to(name: str, reply_to: str | Column = "reply_to") -> Column:
    """Keep replies to the account ``name``, ignoring case."""
    r = F.col(reply_to) if isinstance(reply_to, str) else reply_to
    return _false_if_null(F.lower(r) == name.lower())


def match_conversation(conversation_id: int, column: str = "conversation_id") -> Column:
    """Keep posts of one thread, compared as 64-bit integers."""
    return _false_if_null(F.col(column) == F.lit(int(conversation_id)).cast("bigint"))


def match_has(what: str) -> Column:
    """Keep posts with media (``what='media'``) or links (``what='links'``)."""
    return _false_if_null(F.col(HAS_FLAGS[what.lower()]))


def match_is(what: str) -> Column:
    """Keep retweets, replies, quotes or posts by verified authors."""
    return _false_if_null(F.col(IS_FLAGS[what.lower()]))


def match_language(languages: Iterable[str], column: str = "lang") -> Column:
    """Keep posts whose language code, lower-cased, is one of ``languages``."""
    return _false_if_null(F.lower(F.col(column)).isin([lang.lower() for lang in languages]))
