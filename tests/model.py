"""A plain-Python model of the counting rules, used by the tests as a brute-force oracle.

It reads whole test tables into memory, so it is only for small test data.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal

_JSON_SPACE = " \t\n\r"
_WORD_SPLIT = re.compile(r"\W+", re.ASCII)
_NAME_SPLIT = re.compile(r"[ \t\n\x0b\f\r]")
_HAS_WORD = re.compile(r"\w", re.ASCII)
_HAS_NON_SPACE = re.compile(r"[^ \t\n\x0b\f\r]")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def parse(text: str | None):
    """Strict JSON; text after the first value ignored; last duplicate name wins.
    Returns (ok, value)."""
    if text is None:
        return False, None
    stripped = text.lstrip(_JSON_SPACE)
    if not stripped:
        return False, None
    try:
        value, _ = _DECODER.raw_decode(stripped)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def java_double(d: float) -> str:
    """Java's Double.toString for a finite or infinite double (shortest digits)."""
    if d != d:
        return "NaN"
    if d in (float("inf"), float("-inf")):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if str(d).startswith("-") else "0.0"
    if 1e-3 <= abs(d) < 1e7:
        text = repr(d)
        if "e" in text or "E" in text:
            text = format(Decimal(text), "f")
        return text if "." in text else text + ".0"
    sign, digits, exponent = Decimal(repr(d)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    sci_exponent = exponent + len(Decimal(repr(d)).as_tuple().digits) - 1
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return ("-" if sign else "") + mantissa + "E" + str(sci_exponent)


def field_text(present: bool, value) -> str | None:
    if not present:
        return None
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return java_double(value)
    if isinstance(value, (dict, list)):
        return ""
    return value


def records_of(value):
    if isinstance(value, dict) and isinstance(value.get("records"), list):
        return value["records"]
    return None


def items_of(records) -> list[tuple[int, int, dict]]:
    found = []
    for g, group in enumerate(records or []):
        if isinstance(group, list):
            for i, item in enumerate(group):
                if isinstance(item, dict):
                    found.append((g, i, item))
    return found


def texts_of(text: str | None) -> tuple[str | None, str | None]:
    """(body text, commenter text) of one message value, NULL where a branch rejects it."""
    ok, value = parse(text)
    records = records_of(value) if ok else None
    if records is None:
        return None, None
    items = [item for _, _, item in items_of(records)]
    pieces = []
    for item in items:
        for name in ("Body", "Comment Body"):
            if name in item:
                pieces.append(field_text(True, item[name]))
    body = " ".join(pieces) if pieces else None
    names = [field_text(True, item["Commenter"]) for item in items if "Commenter" in item]
    return body, " ".join(names)


def _java_split(text: str, pattern: re.Pattern) -> list[str]:
    if not pattern.search(text):
        return [text]
    parts = pattern.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words(text: str | None) -> list[str]:
    if text is None:
        return []
    lowered = text.lower()
    if lowered == "":
        return [""]
    if not _HAS_WORD.search(lowered):
        return []
    return _java_split(lowered, _WORD_SPLIT)


def names(text: str | None) -> list[str]:
    if text is None:
        return []
    lowered = text.lower()
    if lowered == "":
        return [""]
    if not _HAS_NON_SPACE.search(lowered):
        return []
    return _java_split(lowered, _NAME_SPLIT)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def dual_counts(values) -> Counter:
    """Counter of (metric, token) over an iterable of decoded message texts."""
    totals = Counter()
    for text in values:
        body, commenters = texts_of(text)
        for w in words(body):
            totals[("word", w)] += 1
        for n in names(commenters):
            totals[("commenter", n)] += 1
    return totals


def message_items(text: str | None) -> list[tuple[int, int, str | None, str | None, str | None]]:
    ok, value = parse(text)
    records = records_of(value) if ok else None
    rows = []
    for g, i, item in items_of(records):
        rows.append((
            g, i,
            field_text("Body" in item, item.get("Body")),
            field_text("Comment Body" in item, item.get("Comment Body")),
            field_text("Commenter" in item, item.get("Commenter")),
        ))
    return rows


def reject_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    text = decode(value)
    if text.strip(_JSON_SPACE) == "":
        return "blank_value"
    ok, parsed = parse(text)
    if not ok:
        return "unparseable"
    if records_of(parsed) is None:
        return "no_records"
    return None


def key_kind(key: bytes | None) -> str:
    if key is None:
        return "null"
    text = decode(key)
    if text.strip(_JSON_SPACE) == "":
        return "blank"
    ok, value = parse(text)
    if not ok:
        return "invalid"
    if value is None:
        return "json_null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "object" if isinstance(value, dict) else "array"


def bad_utf8_sequences(value: bytes) -> int:
    """Number of U+FFFD a replacing decoder inserts, not counting encoded U+FFFD."""
    return value.decode("utf-8", "replace").count("�") - value.count("�".encode("utf-8"))


def field_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "decimal"
    if isinstance(value, str):
        return "empty_string" if value == "" else "string"
    return "object" if isinstance(value, dict) else "array"


def whole_number(value) -> int | None:
    """A JSON integer that fits a BIGINT."""
    fits = isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    return value if fits else None


def key_issue(key: bytes | None) -> int | None:
    """The issue number in a message key: {"id":N}, N or "N"."""
    ok, value = parse(decode(key))
    if not ok:
        return None
    if isinstance(value, dict):
        value = value.get("id")
    elif isinstance(value, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)", value):
        value = int(value)
    return whole_number(value)


def item_versions(record: dict) -> list[tuple[tuple, tuple, tuple]]:
    """((kind, id), place in time, content) of every issue and comment in one stored record."""
    ok, value = parse(decode(record["value"]))
    found = []
    for g, i, item in items_of(records_of(value) if ok else None):
        comment, number = whole_number(item.get("Comment Id")), whole_number(item.get("Issue Number"))
        if comment is None and number is None:
            continue
        body, author = ("Body", "Author") if comment is None else ("Comment Body", "Commenter")
        identity = ("issue", number) if comment is None else ("comment", comment)
        issue = number if comment is None else key_issue(record["key"])
        texts = [field_text(name in item, item.get(name)) for name in ("Title", body, author, "State", "Created At")]
        place = (record["timestamp"], record["topic"], record["partition"], record["offset"], g, i)
        found.append((identity, place, (issue, *texts)))
    return found


def latest_versions(records) -> dict[tuple, tuple]:
    """(kind, id) to (issue, title, text, author, state, created_at, updated_at)."""
    latest = {}
    for record in records:
        for identity, place, content in item_versions(record):
            if identity not in latest or place > latest[identity][0]:
                latest[identity] = (place, content)
    return {identity: (*content, place[0]) for identity, (place, content) in latest.items()}


def person(name: str | None) -> str:
    return (name or "").lower().strip(" \t\n\x0b\f\r")
