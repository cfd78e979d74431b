"""Text cleaners for post text, as ``Column -> Column`` functions.

Every function takes and returns a string ``Column`` and runs inside the JVM
(``regexp_replace``, ``replace``, ``btrim``, ``lower``), so a chain of them
compiles into one projection with no Python in the hot path.  Null in gives
null out.

Two cleaners are composed from the steps:

* :func:`clean_text` - the scoring cleaner used before scoring.  It keeps case
  and repeated spaces and keeps these behaviours on purpose: the
  ``[link]`` marker is trimmed as a character set (a leading ``nice`` loses
  ``ni``), punctuation and digits go before hashtags (``#v2`` leaves ``#v``),
  and line feeds are deleted, joining neighbouring words.
* :func:`normalize_text` - the message normaliser applied to keyed messages.
  It keeps punctuation and digits, collapses whitespace and lower-cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.patterns import (
    ASCII_HANDLE,
    LETTER_RUN,
    NOT_WHITESPACE_RUN,
    PUNCTUATION_RUN,
    WHITESPACE,
    WHITESPACE_RUN,
    WORD,
    WORD_RUN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete ``http`` followed by one or more non-whitespace characters (case-sensitive)."""
    return F.regexp_replace(_col(c), "http" + NOT_WHITESPACE_RUN, "")


def strip_web_links(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` followed by one or more non-whitespace characters."""
    return F.regexp_replace(_col(c), "https?://" + NOT_WHITESPACE_RUN, "")


def strip_short_links(c: Column | str) -> Column:
    """Delete ``bit?ly/...`` where ``?`` is any character but a line feed."""
    return F.regexp_replace(_col(c), "bit[^\\n]ly/" + NOT_WHITESPACE_RUN, "")


def trim_link_marker(c: Column | str, literal: bool = False) -> Column:
    """Trim the characters of ``[link]`` from both ends, as a set.

    With ``literal=True`` only whole ``[link]`` markers are removed from the ends.
    """
    if literal:
        return F.regexp_replace(_col(c), r"^(\[link\])+|(\[link\])+$", "")
    return F.btrim(_col(c), F.lit("[link]"))


def strip_retweet_marker(c: Column | str) -> Column:
    """Delete ``RT``, one whitespace character, ``@`` and an ASCII handle (case-sensitive)."""
    return F.regexp_replace(_col(c), f"RT[{WHITESPACE}]@" + ASCII_HANDLE, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete ``@`` followed by an ASCII handle of two or more characters."""
    return F.regexp_replace(_col(c), "@" + ASCII_HANDLE, "")


def strip_word_mentions(c: Column | str) -> Column:
    """Delete ``@`` followed by one or more Unicode word characters."""
    return F.regexp_replace(_col(c), "@" + WORD_RUN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Replace each run of the scoring cleaner's punctuation characters with one space."""
    return F.regexp_replace(_col(c), PUNCTUATION_RUN, " ")


def strip_digits(c: Column | str) -> Column:
    """Delete ASCII digits; other Unicode digits stay."""
    return F.regexp_replace(_col(c), "[0-9]+", "")


def strip_hashtags(c: Column | str) -> Column:
    """Delete ``#`` followed by an ASCII tag of two or more characters."""
    return F.regexp_replace(_col(c), "#" + ASCII_HANDLE, "")


def strip_word_hashtags(c: Column | str) -> Column:
    """Delete ``#`` followed by one or more Unicode word characters."""
    return F.regexp_replace(_col(c), "#" + WORD_RUN, "")


def delete_newlines(c: Column | str) -> Column:
    """Delete line feeds; carriage returns and other breaks stay."""
    return F.replace(_col(c), F.lit("\n"), F.lit(""))


def replace_entities(c: Column | str, consume_semicolon: bool = False) -> Column:
    """Replace ``&amp``, ``&lt`` and ``&gt`` with ``and``, ``<`` and ``>``, in that order.

    By default a following ``;`` stays, as in the message normaliser; with
    ``consume_semicolon=True`` an optional ``;`` is replaced too.
    """
    out = _col(c)
    if consume_semicolon:
        for stem, repl in (("&amp", "and"), ("&lt", "<"), ("&gt", ">")):
            out = F.regexp_replace(out, stem + ";?", repl)
        return out
    for stem, repl in (("&amp", "and"), ("&lt", "<"), ("&gt", ">")):
        out = F.replace(out, F.lit(stem), F.lit(repl))
    return out


def replace_nbsp(c: Column | str) -> Column:
    """Replace U+00A0 no-break spaces with U+0020."""
    return F.translate(_col(c), "\u00a0", " ")


def flatten_newlines(c: Column | str) -> Column:
    """Replace each run of carriage returns and line feeds with one space."""
    return F.regexp_replace(_col(c), "[\\r\\n]+", " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of whitespace with one space, without trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def lowercase(c: Column | str) -> Column:
    """Unicode default lower-casing with the final-sigma rule and no locale."""
    return F.lower(_col(c))


def clean_text(
    c: Column | str,
    literal_link_marker: bool = False,
    flatten_line_breaks: bool = False,
) -> Column:
    """The scoring cleaner: links, markers, mentions, punctuation, digits, hashtags, line feeds.

    Steps run in this order: :func:`strip_urls`, :func:`strip_short_links`,
    :func:`trim_link_marker`, :func:`strip_retweet_marker`,
    :func:`strip_mentions`, :func:`strip_punctuation`, :func:`strip_digits`,
    :func:`strip_hashtags`, :func:`delete_newlines`.  Case and repeated spaces
    are kept.  ``literal_link_marker`` removes only whole ``[link]`` markers and
    ``flatten_line_breaks`` turns line-break runs into a space instead of
    deleting line feeds.
    """
    out = strip_urls(c)
    out = strip_short_links(out)
    out = trim_link_marker(out, literal=literal_link_marker)
    out = strip_retweet_marker(out)
    out = strip_mentions(out)
    out = strip_punctuation(out)
    out = strip_digits(out)
    out = strip_hashtags(out)
    return flatten_newlines(out) if flatten_line_breaks else delete_newlines(out)


def normalize_text(c: Column | str, consume_entity_semicolons: bool = False) -> Column:
    """The message normaliser: links, entities, line breaks, mentions, hashtags, spaces, case.

    Steps: :func:`strip_web_links`, :func:`strip_urls`, :func:`replace_entities`,
    :func:`replace_nbsp`, :func:`flatten_newlines`, :func:`strip_word_mentions`,
    :func:`strip_word_hashtags`, :func:`collapse_whitespace`, :func:`lowercase`.
    Punctuation and digits are kept.
    """
    out = strip_web_links(c)
    out = strip_urls(out)
    out = replace_entities(out, consume_semicolon=consume_entity_semicolons)
    out = replace_nbsp(out)
    out = flatten_newlines(out)
    out = strip_word_mentions(out)
    out = strip_word_hashtags(out)
    out = collapse_whitespace(out)
    return lowercase(out)


def match_tokens(c: Column | str) -> Column:
    """Tokens used for rule matching: runs of word characters in the lower-cased raw text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RUN), 0)


def match_hashtags(c: Column | str) -> Column:
    """Hashtags used for rule matching: word-character runs right after ``#``, lower-cased."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(f"#([{WORD}]+)"), 1)


def score_tokens(c: Column | str) -> Column:
    """Tokens used for scoring: runs of Unicode letters in the lower-cased cleaned text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(LETTER_RUN), 0)


# Name -> cleaner, for jobs that apply one step chosen by name.
CLEANERS = {
    "strip_urls": strip_urls,
    "strip_short_links": strip_short_links,
    "trim_link_marker": trim_link_marker,
    "strip_retweet_marker": strip_retweet_marker,
    "strip_mentions": strip_mentions,
    "strip_punctuation": strip_punctuation,
    "strip_digits": strip_digits,
    "strip_hashtags": strip_hashtags,
    "delete_newlines": delete_newlines,
    "replace_entities": replace_entities,
    "replace_nbsp": replace_nbsp,
    "flatten_newlines": flatten_newlines,
    "collapse_whitespace": collapse_whitespace,
    "lowercase": lowercase,
    "clean_text": clean_text,
    "normalize_text": normalize_text,
}
