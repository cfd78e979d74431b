"""Broker message codecs and JSON helpers, as ``Column`` functions.

Keyed messages carry the post id as the key and, as the value, a JSON
*string* holding ``<id> | Tweet: <text>``.  Raw messages carry no key and the
feed's JSON object as the value.  Everything here is a built-in Spark
expression; JSON is parsed once per value into a ``VARIANT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.patterns import WHITESPACE

# The delimiter between the id and the body in a keyed message's value.
BODY_DELIMITER = " | Tweet: "
_DELIMITER_PATTERN = r" \| Tweet: "

# A JSON string appended after a value to prove the value ended where it
# should: only a complete single value leaves exactly two elements with this
# one last.
_END_MARK = "\u0000end-of-value"
_END_MARK_JSON = '"\\u0000end-of-value"'

# What raw messages are read for.
_RAW_MEMBERS = "data struct<text variant>, text variant"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def cast_value(c: Column | str = "value") -> Column:
    """The value's bytes as a string, JSON quotes and escapes left in."""
    return _col(c).cast("string")


def parse_single_json(c: Column | str) -> Column:
    """``VARIANT`` of a text that is exactly one JSON value (whitespace around allowed), else null.

    Spark's JSON parser stops after the first value, so the text is parsed
    inside an array followed by an end mark: junk after the value, a second
    value or a truncated value all break the array's shape.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("\n," + _END_MARK_JSON + "]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    ok = (F.size(elements) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def _first_char(c: Column) -> Column:
    return F.substring(F.regexp_replace(c, "^[ \\t\\n\\r]+", ""), 1, 1)


def json_object(c: Column | str, members: str) -> Column:
    """``VARIANT`` of a text that is exactly one JSON object, else null.

    A ``VARIANT`` cannot hold an object that repeats a member name.  Of such an
    object only ``members``, a struct schema with ``variant`` leaves, are read; the
    last of equal names counts.
    """
    text = _col(c)
    # The end mark proves that the object is complete and alone.
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("\n," + _END_MARK_JSON + "]")), "array<string>")
    complete = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == F.lit(_END_MARK))
    repeating = F.when(complete, F.to_variant_object(F.from_json(text, members)))
    return F.when(_first_char(text) == "{", F.coalesce(parse_single_json(text), repeating))


def json_string_content(c: Column | str) -> Column:
    """Content of a text that is exactly one JSON string, escapes resolved; else null."""
    text = _col(c)
    return F.when(_first_char(text) == '"', F.try_variant_get(parse_single_json(text), "$", "string"))


def decode_key(c: Column | str = "key") -> Column:
    """A message key as UTF-8 text (null if null or invalid)."""
    return utf8_text(c)


def decode_value(c: Column | str = "value") -> Column:
    """A keyed message's value: the content of its JSON string, or null."""
    return json_string_content(utf8_text(c))


def extract_body(c: Column | str) -> Column:
    """The text after the first ``' | Tweet: '`` and before any second one; null without one."""
    return F.get(F.split(_col(c), _DELIMITER_PATTERN), 1)


def _top_level_text(text: Column, obj: Column) -> Column:
    member = F.try_variant_get(obj, "$.text", "variant")
    # A variant keeps a number's value but not its spelling (17.0, 1e3).
    number = F.schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    parsed = F.from_json(text, "text string")["text"]
    written = F.regexp_extract(text, r'"text"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    spelled = F.when(written.try_cast("double") == parsed.try_cast("double"), written).otherwise(parsed)
    return F.when(number, spelled).otherwise(F.try_variant_get(member, "$", "string"))


def json_text(c: Column | str = "value") -> Column:
    """Top-level ``text`` of a value that is one JSON object (numbers give their JSON text)."""
    text = utf8_text(c)
    return _top_level_text(text, json_object(text, _RAW_MEMBERS))


def raw_message_text(c: Column | str = "value") -> Column:
    """``data.text`` of a raw message's JSON object when present, else its top-level ``text``."""
    text = utf8_text(c)
    obj = json_object(text, _RAW_MEMBERS)
    return F.coalesce(F.try_variant_get(obj, "$.data.text", "string"), _top_level_text(text, obj))


def encode_key(post_id: Column | str = "post_id") -> Column:
    """The post id in decimal as UTF-8 bytes."""
    return F.encode(_col(post_id).cast("string"), "UTF-8")


def encode_value(post_id: Column | str = "post_id", text: Column | str = "text") -> Column:
    """UTF-8 bytes of a JSON string holding ``<id> | Tweet: <text>``."""
    body = F.concat(_col(post_id).cast("string"), F.lit(BODY_DELIMITER), _col(text))
    return F.encode(F.to_json(body.cast("variant")), "UTF-8")


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only text."""
    return F.regexp_like(_col(c), F.lit(f"^[{WHITESPACE}]*$"))


def digits_to_long(c: Column) -> Column:
    """A string of ASCII digits as a 64-bit integer, exactly; null otherwise or on overflow."""
    return F.when(F.regexp_like(c, F.lit("^[0-9]+$")), c.try_cast("bigint"))
