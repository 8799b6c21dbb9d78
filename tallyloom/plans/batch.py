"""Batch jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

The counting jobs read both issue topics, parse every value once and derive the two
metrics; the other jobs expose the intermediate stages, diagnostics and variants of the
counts that the team uses to check and explain them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.wire import count_hex, text_hex
from tallyloom.operators import counts as C
from tallyloom.operators import diagnostics as D
from tallyloom.operators import envelope as E
from tallyloom.operators import messages as M
from tallyloom.operators import offsets as O
from tallyloom.operators import updates as U
from tallyloom.operators.tokens import COMMENTER, WORD, commenter_tokens, metric_tokens, word_tokens
from tallyloom.plans.tables import (
    COUNTING_GROUP,
    dump_lines,
    feeds,
    feeds_for_parsing,
    offset_commits,
)
from tallyloom.sources.dump import dump_values
from tallyloom.sources.topics import LINEAGE, spread_for_parsing
from tallyloom.streaming.sinks import OUTPUT_TOPICS, run_folder


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message texts of both topics, after checking that every key is JSON."""
    return E.message_texts(E.require_valid_keys(feeds_for_parsing(spark, tables_dir)))


# ---- the counting jobs -------------------------------------------------------------


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count): all-time occurrences of every word of issue and comment text."""
    return C.word_counts(_texts(spark, tables_dir))


def commenter_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(commenter, count): all-time occurrences of every commenter-name token."""
    return C.commenter_counts(_texts(spark, tables_dir))


def dual_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(metric, token, count): both metrics from one read and one parse of the topics."""
    return C.dual_counts(_texts(spark, tables_dir))


def word_counts_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event, word, count): word totals split by the payload's ``event`` field (for example
    issue snapshots against comment batches), to compare issue text with comment text."""
    texts = E.message_texts_by_event(E.require_valid_keys(feeds_for_parsing(spark, tables_dir)))
    tokens = word_tokens(texts, ["event"])
    return tokens.groupBy("event", "word").agg(F.count(F.lit(1)).alias("count"))


def commenter_counts_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event, commenter, count): commenter-token totals split by the payload's ``event`` field,
    to compare who appears in issue snapshots and in comment batches."""
    texts = E.message_texts_by_event(E.require_valid_keys(feeds_for_parsing(spark, tables_dir)))
    tokens = commenter_tokens(texts, ["event_text"])
    return tokens.groupBy(F.col("event_text").alias("event"), "commenter").agg(F.count(F.lit(1)).alias("count"))


def dual_counts_for(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Both metrics over any message table with the archive's columns."""
    return C.dual_counts(E.message_texts(E.require_valid_keys(messages)))


def word_counts_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, word, count): word totals kept apart per input topic, to compare the feeds."""
    return C.counts_per_topic(_texts(spark, tables_dir), WORD, "word")


def commenter_counts_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, commenter, count): commenter-token totals kept apart per input topic."""
    return C.counts_per_topic(_texts(spark, tables_dir), COMMENTER, "commenter")


def dual_counts_without_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics without the empty token, the clean-up analysts usually want."""
    return C.drop_empty_tokens(dual_count_job(spark, tables_dir))


# Repeated records are broadcast up to this many; beyond it copies are dropped by a shuffle.
MAX_BROADCAST_REPEATS = 1_000_000


def dual_counts_exactly_once(spark: SparkSession, tables_dir: str, max_broadcast_records: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Both metrics over distinct (topic, partition, offset) records."""
    return counts_once_per_record(feeds_for_parsing(spark, tables_dir), max_broadcast_records)


def counts_once_per_record(raw: DataFrame, max_broadcast_records: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Both metrics counting each stored record once, for inputs of any size.

    Re-landed copies are a small share of an archive, so the records stored more than
    once are found from the record identities alone (a scan of three columns and a
    shuffle of small rows) and, once their number is known to fit, broadcast to every task;
    each token is then counted once per record without moving any payload.  When too many
    records repeat, copies are dropped by a shuffle of the extracted texts instead.
    """
    messages = E.require_valid_keys(raw)
    tagged = M.with_copies(messages, M.repeated_records(raw), max_broadcast_records)
    if tagged is not None:
        return C.dual_counts_once_per_record(E.message_texts(tagged, keep=["copies"]))
    return C.dual_counts(E.message_texts(messages).dropDuplicates(LINEAGE))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked by count, ties by word in code-point order."""
    return C.ranked(word_count_job(spark, tables_dir), "word", k).select("rank", "word", "count")


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most active commenter tokens, with ('all') and without ('named') the empty one.

    The empty token holds at most one place, so the top k + 1 of all tokens contain the
    top k named ones: one aggregation and one top-k of k + 1 rows serve both rankings.
    """
    top = C.ranked(commenter_count_job(spark, tables_dir), "commenter", k + 1)
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    empty_before = F.coalesce(F.sum(F.when(F.col("commenter") == "", 1).otherwise(0)).over(before), F.lit(0))
    both = top.select("rank", "commenter", "count", (F.col("rank") - empty_before).cast("int").alias("named_rank"))
    variants = both.select(F.inline(F.array(
        F.struct(F.lit("all").alias("variant"), F.col("rank"), F.col("commenter"), F.col("count"), F.lit(True).alias("keep")),
        F.struct(F.lit("named").alias("variant"), F.col("named_rank").alias("rank"), F.col("commenter"), F.col("count"),
                 (F.col("commenter") != "").alias("keep")),
    )))
    return variants.where(F.col("keep") & (F.col("rank") <= k)).select("variant", "rank", "commenter", "count")


def count_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: distinct tokens, occurrences, empty-token occurrences and the top count,
    as anchors for comparing runs."""
    return C.count_summary(dual_count_job(spark, tables_dir))


def publish_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final totals as output messages: topic per metric, hex of the UTF-8 key and of the
    8-byte big-endian count."""
    dual = dual_count_job(spark, tables_dir)
    topic = F.when(F.col("metric") == WORD, F.lit(OUTPUT_TOPICS[WORD])).otherwise(F.lit(OUTPUT_TOPICS[COMMENTER]))
    return dual.select(topic.alias("topic"), text_hex(F.col("token")).alias("key_hex"), count_hex(F.col("count")).alias("value_hex"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric, the number of distinct tokens estimated by HyperLogLog++ (1% error)."""
    tokens = metric_tokens(_texts(spark, tables_dir))
    return C.approx_distinct_tokens(tokens, relative_error=0.01)


def approx_frequent_words(spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, counted within
    ``error`` of all occurrences, from one mergeable sketch."""
    tokens = metric_tokens(_texts(spark, tables_dir), metrics=(WORD,))
    return C.frequent_tokens(tokens, support, error).select(F.col("token").alias("word"), "estimate")


# ---- stages of the pipeline ----------------------------------------------------------


MERGED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", key, value FROM issue_feed_a
UNION ALL
SELECT topic, "partition", "offset", key, value FROM issue_feed_b
"""


def merged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics as one message table with lineage, every record kept (UNION ALL)."""
    return feeds(spark, tables_dir).select(*LINEAGE, "key", "value")


def parsed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value parsed once and written back as compact JSON text; NULL if it does not parse."""
    return E.parsed_payloads(feeds_for_parsing(spark, tables_dir))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys as JSON text and values as repaired UTF-8 text; a key that is not JSON fails the job."""
    return M.decoded_messages(feeds(spark, tables_dir))


def encoded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded keys written back to their wire text; a missing or blank key becomes ``null``."""
    return M.encoded_keys(feeds(spark, tables_dir))


def key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (topic, key kind), so keys that would stop the counting jobs show up first."""
    return M.key_kinds(feeds(spark, tables_dir))


def invalid_utf8_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is not valid UTF-8, with the repaired text the jobs read."""
    return M.invalid_utf8_values(feeds(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that feeds neither count, with the reason: the quarantine."""
    return E.rejected_messages(feeds_for_parsing(spark, tables_dir))


def body_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with at least one item holding a Body or Comment Body field."""
    return E.body_messages(feeds_for_parsing(spark, tables_dir))


def record_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose root object has a records array: the input of the commenter metric."""
    return E.record_messages(feeds_for_parsing(spark, tables_dir))


def message_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every message, with positions and its three fields as text."""
    return E.message_items(feeds_for_parsing(spark, tables_dir))


def body_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined Body and Comment Body text of every message that has such a field."""
    texts = E.pin_columns(E.message_texts(feeds_for_parsing(spark, tables_dir)))
    return texts.where(F.col("body_text").isNotNull()).select(*LINEAGE, F.col("body_text").alias("text"))


def commenter_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined Commenter text of every message with a records array."""
    texts = E.pin_columns(E.message_texts(feeds_for_parsing(spark, tables_dir)))
    return texts.where(F.col("commenter_text").isNotNull()).select(*LINEAGE, F.col("commenter_text").alias("text"))


def word_tokens_of_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence, with its message and position."""
    texts = E.message_texts(feeds_for_parsing(spark, tables_dir))
    return word_tokens(texts, LINEAGE).select(*LINEAGE, F.col("pos").cast("int"), "word")


def commenter_tokens_of_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commenter-name token occurrence, with its message and position."""
    texts = E.message_texts(feeds_for_parsing(spark, tables_dir))
    return commenter_tokens(texts, LINEAGE).select(*LINEAGE, F.col("pos").cast("int"), "commenter")


def field_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per (topic, field, JSON kind), showing which values become 'null', '' or number text."""
    kinds = E.field_kinds(feeds_for_parsing(spark, tables_dir))
    return kinds.groupBy("topic", "field", "kind").agg(F.count(F.lit(1)).alias("items"))


# ---- diagnostics -----------------------------------------------------------------------


def input_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages read, null values, parsed, with records, with text and rejected."""
    return D.input_diagnostics(feeds_for_parsing(spark, tables_dir))


def tokens_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct record: copies and the tokens one copy contributes, to find dominant messages."""
    return D.tokens_per_message(feeds_for_parsing(spark, tables_dir))


REDELIVERY_REPORT_SQL = """
WITH feed AS (
    SELECT topic, "partition", "offset", key, value FROM issue_feed_a
    UNION ALL SELECT topic, "partition", "offset", key, value FROM issue_feed_b
), records AS (
    SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value, count(*) AS copies
    FROM feed GROUP BY topic, "partition", "offset"
), pairs AS (
    SELECT topic, count(*) AS pairs
    FROM (SELECT DISTINCT topic, key, value FROM records WHERE value IS NOT NULL)
    GROUP BY topic
)
SELECT r.topic, sum(r.copies)::BIGINT AS rows, count(*)::BIGINT AS records,
       (sum(r.copies) - count(*))::BIGINT AS copies,
       (count(r.value) - coalesce(any_value(p.pairs), 0))::BIGINT AS resent
FROM records r LEFT JOIN pairs p ON r.topic = p.topic
GROUP BY r.topic
"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, distinct records, re-landed copies and messages sent again."""
    return M.redelivery_report(feeds(spark, tables_dir))


# ---- consumer positions ------------------------------------------------------------------

LATEST_COMMITTED_OFFSETS_SQL = """
WITH commits AS (
    SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_time FROM consumer_offsets
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn,
           count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
    FROM commits
)
SELECT group_id, topic, "partition", committed_offset, (commit_time AT TIME ZONE 'UTC') AS commit_time, commits
FROM ranked WHERE rn = 1
"""


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group stopped: its latest commit per topic and partition."""
    return O.latest_commits(offset_commits(spark, tables_dir))


PENDING_RECORDS_SQL = """
WITH commits AS (
    SELECT DISTINCT topic, "partition", committed_offset, commit_time FROM consumer_offsets
    WHERE group_id = 'issue-counts'
), positions AS (
    SELECT topic, "partition", committed_offset AS position FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM commits) WHERE rn = 1
), feed AS (
    SELECT topic, "partition", "offset" FROM issue_feed_a
    UNION ALL SELECT topic, "partition", "offset" FROM issue_feed_b
)
SELECT f.topic, f."partition", any_value(p.position) AS position, max(f."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE p.position IS NULL OR f."offset" >= p.position) AS pending
FROM feed f LEFT JOIN positions p ON f.topic = p.topic AND f."partition" = p."partition"
GROUP BY f.topic, f."partition"
"""


def pending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: the counting group's position, the end offset and the records still to read."""
    positions = O.group_positions(offset_commits(spark, tables_dir), COUNTING_GROUP)
    return O.pending_per_partition(feeds(spark, tables_dir), positions)


def resume_counting(spark: SparkSession, tables_dir: str, counts_path: str, commits_path: str,
                    group_id: str = COUNTING_GROUP) -> None:
    """Count the records ``group_id`` has not processed yet, write the counts, then commit
    the new positions.

    The commits are appended only after the counts are written, so a failure in between
    leaves the old positions and the next run counts the same records again.
    """
    positions = O.group_positions(offset_commits(spark, tables_dir), group_id)
    pending = O.pending_messages(feeds(spark, tables_dir), positions)
    counts = C.dual_counts(E.message_texts(E.require_valid_keys(spread_for_parsing(pending))))
    counts.write.mode("overwrite").parquet(counts_path)
    O.next_commits(pending.select("topic", "partition", "offset"), group_id).write.mode("append").parquet(commits_path)


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics over the records group ``issue-counts`` has not processed yet, written
    before the group's new positions are committed."""
    folder = run_folder(spark, "resume")
    resume_counting(spark, tables_dir, f"{folder}/counts", f"{folder}/commits")
    return spark.read.parquet(f"{folder}/counts")


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in the archived offsets of a partition, with the record times around it."""
    return O.offset_gaps(feeds(spark, tables_dir))


# ---- the JSON-lines backfill ------------------------------------------------------------------


def _dump_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.message_texts(dump_values(dump_lines(spark, tables_dir)), keep=[], text_column="value_text")


def backfill_dump_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics over every line of the archived JSON-lines files."""
    return C.dual_counts(_dump_texts(spark, tables_dir))


def backfill_and_live_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics over the live topics plus the backfill files, counted in one aggregation."""
    live = _texts(spark, tables_dir).select("body_text", "commenter_text")
    backfill = _dump_texts(spark, tables_dir).select("body_text", "commenter_text")
    return C.dual_counts(live.unionByName(backfill))


def dump_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the JSON-lines backfill as message values with their lineage and a status."""
    status = D.dump_line_status(dump_lines(spark, tables_dir))
    return status.select("path", "line_no", "value_text", "status")


def dump_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill file: lines, blank, marked, CR-ended, unparseable and usable lines."""
    return D.dump_line_checks(dump_lines(spark, tables_dir))


def dump_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines that are not blank and do not parse, with their path and line number."""
    return D.quarantined_lines(dump_lines(spark, tables_dir))


# ---- the update stream by day ---------------------------------------------------------------


def count_updates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update stream of running totals with one batch per UTC day of record time."""
    daily = U.daily_counts(feeds_for_parsing(spark, tables_dir))
    return U.running_totals(daily)


def commenter_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, commenter, count): occurrences of each commenter token per UTC day of record
    time, to see who is active when."""
    daily = U.daily_counts(feeds_for_parsing(spark, tables_dir), metrics=(COMMENTER,))
    return daily.select(
        F.col("batch_day").alias("day"), F.col("token").alias("commenter"), "count"
    )


def update_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day batch and metric: keys updated and occurrences added."""
    return U.update_audit(U.daily_counts(feeds_for_parsing(spark, tables_dir)))
