"""Column expressions for the wire form of messages: JSON keys and 8-byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import is_json_blank, utf8_text


def key_text(key: Column) -> Column:
    """Key bytes as text; NULL when the key is NULL, empty or only JSON white space."""
    text = utf8_text(key)
    return F.when(key.isNull() | is_json_blank(text), F.lit(None).cast("string")).otherwise(text)


def parse_key(key: Column) -> Column:
    """Key bytes as VARIANT, NULL for a missing or blank key, and NULL for bytes that are
    not JSON (see :func:`checked_key` for the failing form)."""
    return F.try_parse_json(key_text(key))


def checked_key(key: Column) -> Column:
    """Key bytes as VARIANT; a key that is not JSON raises an error and fails the job."""
    text = key_text(key)
    return F.when(text.isNull(), F.lit(None).cast("variant")).otherwise(F.parse_json(text))


def key_is_valid(key: Column) -> Column:
    """True when the key is missing, blank or starts with a JSON value, in valid UTF-8."""
    text = key_text(key)
    return text.isNull() | (F.is_valid_utf8(key.cast("string")) & F.try_parse_json(text).isNotNull())


def is_one_value(key: Column) -> Column:
    """True when the key is one JSON value in valid UTF-8 with nothing after it.

    The parser ignores text after a value, so the key is read as a field with another behind it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"key":'), key_text(key), F.lit(',"end":true}')))
    return F.is_valid_utf8(key.cast("string")) & F.try_variant_get(wrapped, "$.end", "boolean").isNotNull()


def encode_key(decoded: Column) -> Column:
    """Wire bytes of a decoded key: its JSON text, or the four bytes ``null`` for NULL."""
    return F.coalesce(F.to_json(decoded), F.lit("null")).cast("binary")


def count_bytes(count: Column) -> Column:
    """A BIGINT count as 8 big-endian bytes (two's complement)."""
    return F.unhex(count_hex(count))


def count_hex(count: Column) -> Column:
    """A BIGINT count as 16 upper-case hex digits, big-endian two's complement."""
    return F.lpad(F.hex(count), 16, "0")


def text_hex(text: Column) -> Column:
    """Upper-case hex of the UTF-8 bytes of a string ('' for the empty string)."""
    return F.hex(text.cast("binary"))
