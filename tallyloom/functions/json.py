"""Column expressions over schema-free JSON payloads held as VARIANT.

A message value is parsed once with ``try_parse_json`` (strict JSON, text after the first
value ignored, the last of duplicate field names kept) and navigated with typed
``try_variant_get`` calls, which give NULL instead of failing on an unexpected shape.
A typed ``from_json`` is not used: it nulls a whole mixed array, merges JSON null with an
absent field and renders nested values as text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Field names read from an item.  They are matched exactly, case included.
BODY = "Body"
COMMENT_BODY = "Comment Body"
COMMENTER = "Commenter"

# An item as a struct of its three text fields, each still a VARIANT.  Casting an item
# to this type is NULL for anything but an object; an absent field is SQL NULL while a
# JSON null stays a variant null.
ITEM_TYPE = f"struct<{BODY}: variant, `{COMMENT_BODY}`: variant, {COMMENTER}: variant>"

# The last of duplicate field names wins, as in the usual tree-model JSON readers.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# VARIANT forgets how a number was written: -0.0 becomes 0, the fraction of 1234567890123456789.0
# goes, and integers of over 38 digits turn into doubles.  Such numbers are wrapped before the parse,
# in an object with this one field that holds them as text.
WRITTEN = "number as written"
_WRITTEN_KIND = f"OBJECT<`{WRITTEN}`: STRING>"
_SUCH_NUMBER = r"(?:-0\.0++|-?[1-9][0-9]{18}[0-9]*+(?:\.[0-9]++)?+)(?![0-9.eE])"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def use_json_settings(spark: SparkSession) -> None:
    """Pin the parser settings the payload rules depend on (duplicate names: last wins)."""
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


def _wrap_numbers(text: Column, before: str) -> Column:
    """JSON text in which numbers that VARIANT would change are wrapped, where they follow a mark of ``before``.

    Each match goes on where the last one ended and steps over whole strings.
    """
    wanted = rf"(?s)\G((?:[^\"{before}]++|{_STRING}|[{before}](?!\s*+{_SUCH_NUMBER}))*+[{before}]\s*+)({_SUCH_NUMBER})"
    wrapped = F.regexp_replace(text, wanted, f'$1{{"{WRITTEN}":"$2"}}')
    # Two plain searches are faster than one for either.
    return F.when(text.rlike(rf"[{before}]\s*+-?[0-9]{{19}}"), wrapped).when(text.contains("-0.0"), wrapped).otherwise(text)


def parse_payload(text: Column) -> Column:
    """Parse message text to VARIANT; NULL for NULL, blank or malformed text.

    Read numbers in fields with the functions of this module, which know them as they were written.
    """
    return F.try_parse_json(_wrap_numbers(text, ":"))


def compact_json(text: Column) -> Column:
    """JSON text parsed and written back, with all numbers kept; NULL for NULL, blank or malformed text."""
    return F.regexp_replace(F.to_json(F.try_parse_json(_wrap_numbers(text, r":,\["))), rf'\{{"{WRITTEN}":"([^"]*)"\}}', "$1")


def records_array(payload: Column) -> Column:
    """The root object's ``records`` field as ARRAY<VARIANT>, or NULL if it is not an array."""
    return F.try_variant_get(payload, "$.records", "array<variant>")


def record_groups(payload: Column) -> Column:
    """The root object's ``records`` field as ARRAY<ARRAY<item struct>>, or NULL if it is not an array.

    Entries that are not arrays are NULL, and so are entries of a group that are not objects.  One
    navigation copies each field once; going down level by level copies it at each.
    """
    return F.try_variant_get(payload, "$.records", f"array<array<{ITEM_TYPE}>>")


def as_array(value: Column) -> Column:
    """A VARIANT as ARRAY<VARIANT>, or NULL when it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_item(value: Column) -> Column:
    """A VARIANT object as the item struct, or NULL when it is not an object."""
    return F.try_variant_get(value, "$", ITEM_TYPE)


def envelope_items(groups: Column) -> Column:
    """All items of a records envelope given its :func:`record_groups`, in order, as ARRAY<item struct>.

    Items sit exactly two levels down: entries of ``records`` that are not arrays are
    skipped, and so are entries of a group that are not objects.
    """
    items = F.flatten(F.filter(groups, lambda g: g.isNotNull()))
    return F.filter(items, lambda item: item.isNotNull())


def _variant_kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _written(value: Column) -> Column:
    return F.try_variant_get(value, f"$['{WRITTEN}']", "string")


def _is_whole(written: Column) -> Column:
    return ~F.contains(written, F.lit("."))


def text_of_kind(value: Column, kind: Column) -> Column:
    """Text of one item field given its ``schema_of_variant`` kind, as a tree-model JSON
    reader renders it.

    Absent gives NULL; JSON null gives ``'null'``; objects and arrays give ``''``;
    strings as they are; booleans and integers as written; other numbers as Java's
    ``Double.toString`` prints them (1.50 -> 1.5, 1e3 -> 1000.0, 12345678.9 -> 1.23456789E7).  Strings, by far the
    most common, are tested first.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", value.cast("string"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == _WRITTEN_KIND, F.when(_is_whole(_written(value)), _written(value)).otherwise(_written(value).cast("double").cast("string")))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), value.cast("double").cast("string"))
        .otherwise(value.cast("string"))
    )


def field_text(value: Column) -> Column:
    """Text of one item field (see :func:`text_of_kind`)."""
    return text_of_kind(value, _variant_kind(value))


def _kinded(value: Column) -> Column:
    return F.struct(value.alias("value"), _variant_kind(value).alias("kind"))


def _texts(fields: Column) -> Column:
    """Texts of an array of (value, kind) structs, absent fields dropped."""
    texts = F.transform(fields, lambda f: text_of_kind(f["value"], f["kind"]))
    return F.filter(texts, lambda piece: piece.isNotNull())


def field_kind(value: Column) -> Column:
    """JSON kind of one item field: string, empty_string, null, boolean, integer, decimal,
    object or array; NULL when the field is absent.  ``decimal`` is a number written with
    a fraction or an exponent."""
    kind = _variant_kind(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(kind == _WRITTEN_KIND, F.when(_is_whole(_written(value)), F.lit("integer")).otherwise(F.lit("decimal")))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.when(value.cast("string") == "", F.lit("empty_string")).otherwise(F.lit("string")))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .otherwise(F.lower(kind))
    )


def integer(value: Column) -> Column:
    """A JSON integer as BIGINT; NULL for any other value and for integers out of range."""
    kind, written = _variant_kind(value), _written(value)
    plain = F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), value.try_cast("bigint"))
    return F.when(kind == _WRITTEN_KIND, F.when(_is_whole(written), written.try_cast("bigint"))).otherwise(plain)


def value_kind(value: Column) -> Column:
    """JSON kind of a whole parsed value: object, array, string, number, boolean or json_null."""
    kind = _variant_kind(value)
    return (
        F.when(F.is_variant_null(value), F.lit("json_null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def body_pieces(items: Column) -> Column:
    """Body then Comment Body text of every item, absent fields dropped (ARRAY<STRING>).

    Each field's kind is computed once, in the first pass, and read by the second.
    """
    pairs = F.transform(items, lambda it: F.array(_kinded(it[BODY]), _kinded(it[COMMENT_BODY])))
    return _texts(F.flatten(pairs))


def commenter_pieces(items: Column) -> Column:
    """Commenter text of every item that has the field (ARRAY<STRING>)."""
    return _texts(F.transform(items, lambda it: _kinded(it[COMMENTER])))


def has_text_field(items: Column) -> Column:
    """True when some item has a Body or Comment Body field, whatever its value."""
    return F.exists(items, lambda it: it[BODY].isNotNull() | it[COMMENT_BODY].isNotNull())
