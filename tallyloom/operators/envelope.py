"""Envelope operators: parse message values once and derive items, filters and texts.

A message value is ``{"records": [[item, ...], [item, ...], ...]}``.  Two branches read it:

* the text branch keeps messages with at least one item holding a ``Body`` or
  ``Comment Body`` field and joins those values with one space;
* the commenter branch keeps every message whose root has a ``records`` array and joins
  the ``Commenter`` values with one space (no commenter at all gives the empty text).

Filters are expressed as NULL texts rather than ``where`` clauses: Catalyst copies a
projected expression into any filter pushed beneath it, which would parse every payload
twice, whereas a NULL text simply yields no tokens further down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import json as J
from tallyloom.functions.text import is_json_blank, utf8_text
from tallyloom.functions.wire import key_is_valid
from tallyloom.sources.topics import LINEAGE

REJECT_REASONS = ("null_value", "blank_value", "unparseable", "no_records")


def pin_columns(df: DataFrame) -> DataFrame:
    """The same rows, with every column produced by a one-row generator.

    Catalyst pushes a filter below the projection that computes the columns it tests,
    copying their expressions into it; a filter on a column derived from the payload would
    parse the payload again.  Filters on generator output stay above the generator, so
    filtering after this step keeps a single parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def require_valid_keys(messages: DataFrame) -> DataFrame:
    """Fail the job if any message key is not JSON; missing and blank keys pass.

    The check runs as a filter that keeps every row, so it cannot be pruned away with
    the otherwise unused key column.
    """
    return messages.where(F.assert_true(key_is_valid(F.col("key")), "message key is not JSON").isNull())


def body_text(items: Column) -> Column:
    """Joined Body and Comment Body text, NULL for a message without such a field."""
    pieces = J.body_pieces(items)
    return F.when(F.size(pieces) > 0, F.array_join(pieces, " "))


def commenter_text(records: Column, items: Column) -> Column:
    """Joined Commenter text, ``''`` when there is none, NULL without a records array."""
    return F.when(records.isNotNull(), F.array_join(J.commenter_pieces(items), " "))


def message_texts(
    messages: DataFrame,
    *,
    keep: list[str] | None = None,
    text_column: str | None = None,
    flags: bool = False,
) -> DataFrame:
    """Per message: ``body_text`` and ``commenter_text`` (NULL where a branch rejects it).

    ``messages`` holds either a binary ``value`` or, when ``text_column`` is given, an
    already decoded text column.  Columns in ``keep`` are carried through unchanged.
    With ``flags``, the boolean columns ``null_value``, ``parsed``, ``with_records``,
    ``with_text`` and ``rejected`` describe each message from the same single parse.
    """
    keep = list(LINEAGE if keep is None else keep)
    text = F.col(text_column) if text_column else utf8_text(F.col("value"))
    raw = F.col(text_column) if text_column else F.col("value")
    null_value = [raw.isNull().alias("null_value")] if flags else []
    parsed = messages.select(*keep, *null_value, J.parse_payload(text).alias("payload"))
    parsed_flag = [F.col("null_value"), F.col("payload").isNotNull().alias("parsed")] if flags else []
    enveloped = parsed.select(*keep, *parsed_flag, J.record_groups(F.col("payload")).alias("records"))
    carried = keep + (["null_value", "parsed"] if flags else [])
    itemised = enveloped.select(*carried, "records", J.envelope_items(F.col("records")).alias("items"))
    texts = itemised.select(
        *carried,
        F.col("records").isNotNull().alias("with_records"),
        body_text(F.col("items")).alias("body_text"),
        commenter_text(F.col("records"), F.col("items")).alias("commenter_text"),
    )
    if not flags:
        return texts.select(*keep, "body_text", "commenter_text")
    return texts.select(
        *carried, "with_records", "body_text", "commenter_text",
        F.col("body_text").isNotNull().alias("with_text"),
        (~F.col("with_records")).alias("rejected"),
    )


def message_texts_by_event(messages: DataFrame) -> DataFrame:
    """Per message, from one parse: its ``event`` (the payload's string field of that name, NULL
    when absent or not a string), ``event_text`` (the field as text, whatever its kind),
    ``body_text`` and ``commenter_text``."""
    parsed = messages.select(J.parse_payload(utf8_text(F.col("value"))).alias("payload"))
    event = F.try_variant_get(F.col("payload"), "$.event", "variant")
    enveloped = parsed.select(
        F.when(F.schema_of_variant(event) == "STRING", event.cast("string")).alias("event"),
        J.field_text(event).alias("event_text"),
        J.record_groups(F.col("payload")).alias("records"),
    )
    itemised = enveloped.select("event", "event_text", "records", J.envelope_items(F.col("records")).alias("items"))
    return itemised.select(
        "event", "event_text",
        body_text(F.col("items")).alias("body_text"),
        commenter_text(F.col("records"), F.col("items")).alias("commenter_text"),
    )


def message_shape(messages: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Per message: what its value is and what each branch makes of it.

    Adds ``value_text``, ``parsed`` (the value parsed), ``has_records``, ``item_count``,
    ``text_fields`` (items' Body plus Comment Body fields present) and
    ``commenter_fields`` (items with a Commenter field).
    """
    keep = list(LINEAGE if keep is None else keep)
    decoded = messages.select(*keep, "value", utf8_text(F.col("value")).alias("value_text"))
    parsed = decoded.select(*keep, "value", "value_text", J.parse_payload(F.col("value_text")).alias("payload"))
    enveloped = parsed.select(
        *keep, "value", "value_text", F.col("payload").isNotNull().alias("parsed"),
        J.record_groups(F.col("payload")).alias("records"),
    )
    itemised = enveloped.select(
        *keep, "value", "value_text", "parsed", F.col("records").isNotNull().alias("has_records"),
        J.envelope_items(F.col("records")).alias("items"),
    )

    def present(field: str) -> Column:
        return F.size(F.filter(F.col("items"), lambda it: it[field].isNotNull()))

    return pin_columns(itemised.select(
        *keep, "value", "value_text", "parsed", "has_records",
        F.coalesce(F.size(F.col("items")), F.lit(0)).alias("item_count"),
        F.coalesce(present(J.BODY) + present(J.COMMENT_BODY), F.lit(0)).alias("text_fields"),
        F.coalesce(present(J.COMMENTER), F.lit(0)).alias("commenter_fields"),
    ))


def reject_reason(value: Column, value_text: Column, parsed: Column, has_records: Column) -> Column:
    """Why a message feeds neither count, or NULL when it has a records array."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(is_json_blank(value_text), F.lit("blank_value"))
        .when(~parsed, F.lit("unparseable"))
        .when(~has_records, F.lit("no_records"))
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages with no records array, with the reason: the quarantine of the counting jobs."""
    shape = message_shape(messages)
    reason = reject_reason(F.col("value"), F.col("value_text"), F.col("parsed"), F.col("has_records"))
    return (
        shape.select(*LINEAGE, reason.alias("reason"), "value_text")
        .where(F.col("reason").isNotNull())
    )


def body_messages(messages: DataFrame) -> DataFrame:
    """Messages with at least one item holding a Body or Comment Body field."""
    shape = message_shape(messages)
    return shape.where(F.col("text_fields") > 0).select(
        *LINEAGE, F.col("item_count").cast("int"), F.col("text_fields").cast("int")
    )


def record_messages(messages: DataFrame) -> DataFrame:
    """Messages whose root object has a ``records`` array, possibly empty."""
    shape = message_shape(messages)
    return shape.where(F.col("has_records")).select(
        *LINEAGE, F.col("item_count").cast("int"), F.col("commenter_fields").cast("int")
    )


def message_items(messages: DataFrame) -> DataFrame:
    """One row per item, with its position and its three text fields as text.

    ``group_pos`` and ``item_pos`` are positions in ``records`` and in the group,
    counting the entries that are skipped for not being arrays or objects.
    """
    parsed = messages.select(*LINEAGE, J.records_array(J.parse_payload(utf8_text(F.col("value")))).alias("records"))
    # Outer generators: an inner explode makes Catalyst infer a non-empty filter and push
    # it below the parse, parsing the payload twice; empty rows are dropped further up.
    groups = parsed.select(*LINEAGE, F.posexplode_outer("records").alias("group_pos", "group"))
    entries = groups.select(*LINEAGE, "group_pos", F.posexplode_outer(J.as_array(F.col("group"))).alias("item_pos", "entry"))
    items = entries.select(*LINEAGE, "group_pos", "item_pos", J.as_item(F.col("entry")).alias("item"))
    return items.where(F.col("item").isNotNull()).select(
        *LINEAGE,
        F.col("group_pos").cast("int"),
        F.col("item_pos").cast("int"),
        J.field_text(F.col("item")[J.BODY]).alias("body"),
        J.field_text(F.col("item")[J.COMMENT_BODY]).alias("comment_body"),
        J.field_text(F.col("item")[J.COMMENTER]).alias("commenter"),
    )


def field_kinds(messages: DataFrame) -> DataFrame:
    """One row per present text field of every item: (topic, field, kind)."""
    texts = messages.select("topic", J.envelope_items(J.record_groups(J.parse_payload(utf8_text(F.col("value"))))).alias("items"))
    items = texts.select("topic", F.explode_outer("items").alias("item"))
    fields = items.select(
        "topic",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), J.field_kind(F.col("item")[name]).alias("kind"))
            for name in (J.BODY, J.COMMENT_BODY, J.COMMENTER)
        ])),
    )
    return fields.where(F.col("kind").isNotNull())


def parsed_payloads(messages: DataFrame) -> DataFrame:
    """Each value parsed once and written back as compact JSON text (NULL if unparseable)."""
    return messages.select(*LINEAGE, J.compact_json(utf8_text(F.col("value"))).alias("payload_json"))
