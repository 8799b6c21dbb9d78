"""Column expressions for message text: UTF-8 repair, lower-casing and the two tokenizers.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; no row ever reaches a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The counts split text the way java.lang.String#split does, with Java regex classes:
#   words:       \W+  where a word character is ASCII [A-Za-z0-9_]
#   commenters:  \s   where white space is [ \t\n\x0B\f\r]
# Java drops trailing empty pieces and keeps leading and interior ones; Spark's split
# keeps trailing ones, so the trailing separator run is removed first.  The look-behind
# and the possessive quantifier keep that removal linear on long separator runs.
_TRAILING_NON_WORD = r"(?<!\W)\W++\z"
_ASCII_NON_WORD = "".join(c for c in map(chr, range(128)) if not (c.isalnum() or c == "_"))
_TRAILING_SPACE = r"(?<!\s)\s++\z"
_WORD_SEPARATOR = r"\W+"
_NAME_SEPARATOR = r"\s"

# JSON white space: space, tab, LF and CR.  A value of only these parses to nothing.
_JSON_BLANK = r"^[ \t\n\r]*\z"

UNICODE_REPLACEMENT = "�"
BYTE_ORDER_MARK = "﻿"


def utf8_text(raw: Column) -> Column:
    """Decode a BINARY column as UTF-8, each maximal invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def invalid_utf8_sequences(raw: Column) -> Column:
    """Number of invalid UTF-8 sequences in a BINARY column (NULL for NULL input).

    The repaired text holds one U+FFFD per invalid sequence plus every U+FFFD that was
    already encoded validly; the latter are counted on the raw bytes, where ``replace``
    matches the three-byte encoding exactly.
    """
    raw_text = raw.cast("string")
    repaired = F.make_valid_utf8(raw_text)
    replacement_bytes = len(UNICODE_REPLACEMENT.encode("utf-8"))
    marks_after = F.octet_length(repaired) - F.octet_length(F.replace(repaired, F.lit(UNICODE_REPLACEMENT), F.lit("")))
    marks_before = F.octet_length(raw_text) - F.octet_length(F.replace(raw_text, F.lit(UNICODE_REPLACEMENT), F.lit("")))
    return ((marks_after - marks_before) / replacement_bytes).cast("int")


def is_json_blank(text: Column) -> Column:
    """True when text is empty or holds only JSON white space."""
    return text.rlike(_JSON_BLANK)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading U+FEFF, leaving the rest of the line unchanged."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2147483647)).otherwise(text)


def lower_text(text: Column) -> Column:
    """Full Unicode lower-casing without locale rules, including the final-sigma form."""
    return F.lower(text)


def strip_trailing_non_word(lowered: Column) -> Column:
    """Lower-cased text without its trailing run of non-word characters ('' if it has no
    word character at all).

    Most texts end in ASCII, for which no pattern has to search the whole text."""
    trimmed = F.rtrim(lowered, F.lit(_ASCII_NON_WORD))
    return F.when(F.right(trimmed, F.lit(1)).rlike(r"\W"), F.regexp_replace(trimmed, _TRAILING_NON_WORD, "")).otherwise(trimmed)


def strip_trailing_space(lowered: Column) -> Column:
    """Lower-cased text without its trailing white space ('' if it is all white space)."""
    return F.regexp_replace(lowered, _TRAILING_SPACE, "")


def words_of(text: Column, core: Column) -> Column:
    """Words of a text, as ARRAY<STRING>, given ``core`` = :func:`strip_trailing_non_word`
    of its lower-cased form; NULL text gives NULL.

    Empty text gives one empty word; text without a word character gives no words; a
    leading separator run gives a leading empty word.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(core == "", F.array().cast("array<string>"))
        .otherwise(F.split(core, _WORD_SEPARATOR))
    )


def names_of(text: Column, core: Column) -> Column:
    """Name tokens of a text, split at every single white-space character, given
    ``core`` = :func:`strip_trailing_space` of its lower-cased form.

    Empty text gives one empty token; text of only white space gives none; adjacent
    white space gives empty tokens.  Punctuation, brackets and accents stay in tokens.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(core == "", F.array().cast("array<string>"))
        .otherwise(F.split(core, _NAME_SEPARATOR))
    )


def lower_words_text(text: Column) -> Column:
    """Lower-casing for the word tokenizer.  The final-sigma form is skipped: sigma is not
    an ASCII word character, so its form never changes a word."""
    return F.lower(text)


def word_core(text: Column) -> Column:
    """Lower-cased text without its trailing non-word run, ready for :func:`words_of`."""
    return strip_trailing_non_word(lower_words_text(text))


def name_core(text: Column) -> Column:
    """Lower-cased text without its trailing white space, ready for :func:`names_of`."""
    return strip_trailing_space(lower_text(text))


def split_words(text: Column) -> Column:
    """Lower-case words of a text (see :func:`words_of`)."""
    return words_of(text, word_core(text))


def split_names(text: Column) -> Column:
    """Lower-case commenter name tokens of a text (see :func:`names_of`)."""
    return names_of(text, name_core(text))
