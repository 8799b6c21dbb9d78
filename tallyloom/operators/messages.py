"""Message-table operators: decoding, re-encoding, key checks and redelivery accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import json as J
from tallyloom.functions.text import invalid_utf8_sequences, utf8_text
from tallyloom.functions.wire import checked_key, encode_key, is_one_value, key_text
from tallyloom.operators.envelope import require_valid_keys
from tallyloom.sources.topics import LINEAGE


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Keys as compact JSON text and values as repaired UTF-8 text.

    A key that is not JSON fails the job, whichever columns are read afterwards.
    """
    return require_valid_keys(messages).select(
        *LINEAGE,
        F.to_json(checked_key(F.col("key"))).alias("key_json"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def encoded_keys(messages: DataFrame) -> DataFrame:
    """Decoded keys written back as wire text; a missing or blank key becomes ``null``."""
    wire = encode_key(checked_key(F.col("key")))
    return messages.select(*LINEAGE, wire.cast("string").alias("key_text"))


def key_kinds(messages: DataFrame) -> DataFrame:
    """Rows per (topic, key kind): null, blank, invalid, or the JSON kind of the key.

    Broken bytes and text after the first value make a key invalid here, although the
    counting jobs accept such text.
    """
    text = key_text(F.col("key"))
    parsed = F.when(is_one_value(F.col("key")), F.try_parse_json(text))
    keys = messages.select("topic", "key", text.alias("text"), parsed.alias("parsed"))
    text, parsed = F.col("text"), F.col("parsed")
    kind = (
        F.when(F.col("key").isNull(), F.lit("null"))
        .when(text.isNull(), F.lit("blank"))
        .when(parsed.isNull(), F.lit("invalid"))
        .otherwise(J.value_kind(parsed))
    )
    return keys.groupBy("topic", kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def invalid_utf8_values(messages: DataFrame) -> DataFrame:
    """Messages whose value is not valid UTF-8, with the number of bad sequences and the
    repaired text the counting jobs read."""
    bad = messages.where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    return bad.select(
        *LINEAGE,
        invalid_utf8_sequences(F.col("value")).alias("bad_sequences"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def repeated_records(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, copies) of every record stored more than once.

    Only the record identity is shuffled, never the payload.
    """
    identities = messages.groupBy(*LINEAGE).agg(F.count(F.lit(1)).alias("copies"))
    return identities.where(F.col("copies") > 1)


def with_copies(messages: DataFrame, repeated: DataFrame, max_broadcast_records: int) -> DataFrame | None:
    """Messages with a ``copies`` column, or None when too many records repeat.

    ``repeated`` is :func:`repeated_records` of the same messages.  It is materialised
    and counted first; when it holds at most ``max_broadcast_records`` records it is
    broadcast and joined to every message without moving the messages.  Otherwise the
    caller needs another way (deduplicating by a shuffle), since the table would not
    fit a broadcast.
    """
    repeated = repeated.checkpoint(eager=True)
    if repeated.count() > max_broadcast_records:
        return None
    joined = messages.join(F.broadcast(repeated), LINEAGE, "left")
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1)).cast("bigint"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct records, re-landed copies, and messages sent again.

    A record is one (partition, offset).  Copies of a record carry identical bytes, so
    distinct records are found on the identity alone; resent messages are distinct
    records whose (key, value) bytes repeat.  Values are compared through SHA-256
    digests so that the shuffle moves 64 bytes per record instead of whole payloads.
    """
    digests = messages.select(
        "topic", "partition", "offset",
        F.sha2(F.col("key"), 256).alias("key_digest"),
        F.sha2(F.col("value"), 256).alias("value_digest"),
    )
    per_record = digests.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("key_digest").alias("key_digest"),
        F.first("value_digest").alias("value_digest"),
    )
    # NULL digests (missing keys) group together, so missing keys compare equal.
    per_pair = per_record.groupBy("topic", "key_digest", "value_digest").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
    )
    per_topic = per_pair.groupBy("topic").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("records").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("value_digest").isNotNull(), F.col("records"))), F.lit(0)).alias("with_value"),
        F.count(F.col("value_digest")).alias("pairs"),
    )
    return per_topic.select(
        "topic", "rows", "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        (F.col("with_value") - F.col("pairs")).cast("bigint").alias("resent"),
    )
