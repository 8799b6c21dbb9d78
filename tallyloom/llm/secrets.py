"""Secret scanning with linked parts of multipart credentials.

Three kinds of span are secrets on their own: assignments to password-like names, access key
identifiers and long hexadecimal runs.  Weaker parts (an account identifier, a random-looking
value, a service endpoint, the user and password in an address) say little alone, and are reported only when a complementary part
lies within the same scope, which is found by joining the parts' widened intervals.  An access
key identifier is such a part for the value next to it, too.

Everything is computed inside the row with built-in functions, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import free_name, let


@dataclass(frozen=True)
class Kind:
    """A kind of span: where it may lie, and which of the matches count.

    ``hint`` is a cheaper pattern that every text with a match contains.  ``group`` is the
    part of the match whose length must reach ``at_least``.
    """

    name: str
    pattern: str
    hint: str
    group: int = 0
    at_least: int = 1


ASSIGN = Kind(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    r"[DdTtNnYy][\"']?\x20*[:=]",
    group=1,
    at_least=6,
)
# A shorter run can never hold a longer match, so the length may stand in the pattern.
ACCESS = Kind("access", r"AKIA[A-Z0-9]{16,}", "AKIA")
HEX = Kind("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}")
BASE_KINDS = (ASSIGN, ACCESS, HEX)

IDENTIFIER = Kind(
    "identifier",
    r"(?i)(?<![\p{L}\p{N}])(?:access_?key_?id|client_?id|account_?id|user_?name|login)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9_.@-]{3,}",
    r"(?i)(?:id|name|login)[\"']?\x20*[:=]",
)
VALUE = Kind(
    "value",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_=-])",
    r"[A-Za-z0-9+/_-]{32}",
)
# What may stand for a user or password in an address.
_PART = r"""[^\s:/@"'<>]"""
ENDPOINT = Kind("endpoint", rf"\b[a-z][a-z0-9+]{{1,9}}://(?:(?:{_PART}|:)*+@)?[A-Za-z0-9.-]+(?::[0-9]+)?", "://")
LOGIN = Kind("login", rf"(?<=://){_PART}++(?=:(?:{_PART}|:)++@)", "://[^\\s/@]*:[^\\s/@]*@")
PASSWORD = Kind("password", rf"(?<=://{_PART}{{0,200}}:)(?:{_PART}|:)++(?=@)", LOGIN.hint)
WEAK_KINDS = (IDENTIFIER, VALUE, ENDPOINT, LOGIN, PASSWORD)
# A part is reported if one of the parts named here is near.
COMPLEMENTS = {
    "identifier": ("value",),
    "value": ("identifier", "endpoint", "access"),
    "endpoint": ("value", "password"),
    "login": ("password",),
    "password": ("endpoint",),
}
PARTNER_KINDS = (*WEAK_KINDS, ACCESS)

SCOPE_CHARS = 200
# Positions are sums over at most this many earlier pieces, plus one sum per full block.
BLOCK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _spans(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end) of the leftmost non-overlapping matches, in order.

    The text between matches and the matches themselves are cut by one pattern, so a match
    starts where everything before it ends.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else matches

    def located(m: Column) -> Column:
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda piece: F.length(piece))
        steps = let(gaps, lambda gap: F.transform(m, lambda s, i: F.length(s) + F.get(gap, i)))
        return let(steps, lambda step: let(_block_sums(step), lambda block: _placed(m, step, block)))

    def _placed(m: Column, step: Column, block: Column) -> Column:
        def span(s: Column, i: Column) -> Column:
            full = (i / BLOCK).cast("int")
            end = _sum(F.slice(block, 1, full)) + _sum(F.slice(step, full * BLOCK + 1, i % BLOCK + 1))
            return F.struct(F.lit(kind.name).alias("kind"), (end - F.length(s)).alias("start"), end.alias("end"))

        return F.transform(m, span)

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    found = let(matches, located)
    if kind.at_least > 1:
        long_enough = lambda spans: let(
            values, lambda v: F.filter(spans, lambda span, i: F.length(F.get(v, i)) >= kind.at_least)
        )
        found = let(found, long_enough)
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def _block_sums(steps: Column) -> Column:
    blocks = F.sequence(F.lit(0), (F.size(steps) / BLOCK).cast("int"))
    return F.transform(blocks, lambda b: _sum(F.slice(steps, b * BLOCK + 1, BLOCK)))


def _blocks(spans: Column) -> Column:
    """Ordered spans of one kind in blocks of (start, end, spans), so that a search can pass over whole blocks."""

    def block(own: Column) -> Column:
        last = F.get(own, F.size(own) - 1)
        return F.struct(F.get(own, 0)["start"].alias("start"), last["end"].alias("end"), own.alias("spans"))

    numbers = F.sequence(F.lit(0), (F.size(spans) / BLOCK).cast("int"))
    return F.transform(numbers, lambda b: let(F.slice(spans, b * BLOCK + 1, BLOCK), block))


def _linked(found: Column, scope: int) -> Column:
    """The weak parts that have a complementary part within ``scope`` characters.

    ``found`` is a struct with the parts of each kind, which are in order and do not overlap.
    """

    def near(x: Column, y: Column) -> Column:
        return (y["start"] < x["end"] + scope) & (x["start"] < y["end"] + scope)

    def partners(blocks: Column) -> Column:
        def has_partner(x: Column, kind: str) -> Column:
            return F.exists(blocks[kind], lambda b: near(x, b) & F.exists(b["spans"], lambda y: near(x, y)))

        def any_partner(x: Column, kinds: tuple[str, ...]) -> Column:
            return reduce(or_, [has_partner(x, kind) for kind in kinds])

        return F.concat(*[F.filter(found[kind], lambda x: any_partner(x, others)) for kind, others in COMPLEMENTS.items()])

    return let(F.struct(*[_blocks(found[kind.name]).alias(kind.name) for kind in PARTNER_KINDS]), partners)


def secret_spans(text: Column, scope: int = SCOPE_CHARS) -> Column:
    """Array of (kind, start, end), ordered by start and then by kind as listed above.

    Positions count code points and ends are exclusive.  A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    weak = let(F.struct(*[_spans(text, kind).alias(kind.name) for kind in PARTNER_KINDS]), lambda found: _linked(found, scope))
    order = F.array(*[F.lit(kind.name) for kind in BASE_KINDS + WEAK_KINDS])
    ranked = F.transform(
        F.concat(*[_spans(text, kind) for kind in BASE_KINDS], weak),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span")),
    )
    return F.transform(F.sort_array(ranked), lambda s: s["span"])


def find_secrets(documents: DataFrame, text: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """``documents`` with ``secret_spans``, an array of (kind, start, end).

    Null and empty texts get an empty array; repeated rows each get theirs.  An existing column
    of that name is replaced.
    """
    return documents.withColumn("secret_spans", secret_spans(F.col(text), scope))


def is_base(span: Column) -> Column:
    """Whether a span is a secret on its own."""
    return span["kind"].isin(*[kind.name for kind in BASE_KINDS])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret span of the text replaced by ``mask``, endpoints excepted.

    Overlapping spans become one mask.  Texts without secrets, null ones included, stay as they are.
    """
    name = free_name(documents, "secret_spans")
    content = F.col(text)

    def cut(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        before = lambda i: F.coalesce(F.array_max(F.slice(ends, 1, i)), F.lit(0))
        pieces = F.transform(
            spans,
            lambda s, i: F.when(
                (i == 0) | (s["start"] > before(i)),
                F.concat(F.substring(content, before(i) + 1, s["start"] - before(i)), F.lit(mask)),
            ).otherwise(""),
        )
        return F.concat(F.array_join(pieces, ""), F.substring(content, F.array_max(ends) + 1, F.length(content)))

    hidden = F.filter(secret_spans(content), lambda s: s["kind"] != ENDPOINT.name)
    found = documents.withColumn(name, hidden)
    return found.withColumn(text, F.when(F.size(name) > 0, cut(F.col(name))).otherwise(content)).drop(name)
