"""Checkpointed streaming jobs over message streams.

Each ``start_*`` function takes a streaming DataFrame of message records (from a broker
or a folder of archived files), starts one query and returns its ``StreamingQuery``.
The running totals are ordinary streaming aggregations in update mode: every
micro-batch emits the new total of each key it changed.  Offsets and totals live in
the checkpoint, so a restart on the same checkpoint continues where the last run
stopped, and a new checkpoint recounts everything the source still holds.  Totals
never expire: record time plays no part, so there is no watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.json import use_json_settings
from tallyloom.operators import envelope as E
from tallyloom.operators import tracker
from tallyloom.operators.diagnostics import DIAGNOSTIC_COUNTERS
from tallyloom.operators.tokens import METRICS, metric_token_arrays, metric_tokens
from tallyloom.operators.updates import utc_date
from tallyloom.sources.dump import dump_values
from tallyloom.sources.topics import LINEAGE
from tallyloom.streaming.keyed_table import KeyedTable
from tallyloom.streaming.sinks import write_batch
from tallyloom.streaming.update_log import UpdateLog, current_totals, update_writer

# State of the running totals grows with the vocabulary and never expires, so it is
# kept in RocksDB, which spills to local disk and snapshots to the checkpoint.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch then saves only the totals it changed; snapshots follow in the background.
CHANGELOG_SETTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Settings the streaming jobs rely on; the state store is fixed when a checkpoint is
    first created, so this must run before the first start."""
    use_json_settings(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(CHANGELOG_SETTING, "true")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def spread(messages: DataFrame, tasks: int | None) -> DataFrame:
    """Hash-partition each micro-batch's messages over ``tasks`` tasks before parsing.

    For sources whose splits are few and large, such as archived files of one row group;
    a broker source splits its partitions instead (``minPartitions``) and needs no
    shuffle.  ``None`` leaves the source's partitioning alone.
    """
    if not tasks:
        return messages
    return messages.repartition(tasks, "topic", "partition", "offset")


def count_updates(messages: DataFrame, metrics: Iterable[str] = METRICS, *, strict_keys: bool = True) -> DataFrame:
    """Streaming (metric, token, count) totals for the chosen metrics, one parse per message."""
    checked = E.require_valid_keys(messages) if strict_keys else messages
    tokens = metric_tokens(E.message_texts(checked, keep=[]), metrics=tuple(metrics))
    return tokens.groupBy("metric", "token").agg(F.count(F.lit(1)).alias("count"))


def start_counts(
    messages: DataFrame,
    *,
    checkpoint: str,
    updates_path: str | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
    metrics: Iterable[str] = METRICS,
    query_name: str | None = None,
    trigger: dict | None = None,
    tasks: int | None = None,
    files: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the running-totals job: update mode, written per micro-batch by ``writer``
    (by default the update log at ``updates_path``, one output per metric).
    ``tasks`` spreads each micro-batch before parsing (see :func:`spread`).  ``files`` limits the
    files that a batch adds to each output of the log, and ``compact_every`` compacts the log after
    so many batches (see :class:`~tallyloom.streaming.update_log.UpdateLog`)."""
    prepare_session(messages.sparkSession)
    messages = spread(messages, tasks)
    if writer is None:
        if updates_path is None:
            raise ValueError("either updates_path or writer is required")
        writer = update_writer(messages.sparkSession, updates_path, files, compact_every)
    stream = (
        count_updates(messages, metrics)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
    )
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


INPUT = "input"


def _input_counters() -> Column:
    """For a message with flags, the counters that it adds to, as ``<topic>/<counter>``."""
    flags = [F.lit(True), *[F.col(name) for name in ("null_value", "parsed", "with_records", "with_text", "rejected")]]
    named = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for flag, name in zip(flags, DIAGNOSTIC_COUNTERS, strict=True)]))
    return F.transform(named, lambda name: F.concat(F.col("topic"), F.lit("/"), name))


def start_counts_with_diagnostics(
    messages: DataFrame,
    *,
    checkpoint: str,
    updates_path: str,
    diagnostics_path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
    tasks: int | None = None,
) -> StreamingQuery:
    """The running-totals job with running input counters per topic, logged at ``diagnostics_path``.

    The counters are totals of the same aggregation, from the same single parse, so a restart or a
    repeated stage counts no message twice.  The published totals are unchanged.  See
    :func:`input_counters`.
    """
    prepare_session(messages.sparkSession)
    texts = E.message_texts(E.require_valid_keys(spread(messages, tasks)), keep=["topic"], flags=True)
    flags = [name for name in texts.columns if name not in ("body_text", "commenter_text")]
    counters = F.struct(F.lit(INPUT).alias("metric"), _input_counters().alias("tokens"))
    totals = metric_tokens(texts, keep=flags, more=[counters]).groupBy("metric", "token").agg(F.count(F.lit(1)).alias("count"))
    updates, diagnostics = (UpdateLog(messages.sparkSession, path) for path in (updates_path, diagnostics_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            updates.append(batch.where(F.col("metric") != INPUT), batch_id)
            diagnostics.append(batch.where(F.col("metric") == INPUT), batch_id)
        finally:
            batch.unpersist()

    stream = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


def input_counters(spark: SparkSession, diagnostics_path: str) -> DataFrame:
    """The input counters of a job, summed over all its batches: one row per topic."""
    parts = current_totals(spark, diagnostics_path).select(F.split("token", "/").alias("name"), "count")
    value = lambda counter: F.coalesce(F.sum(F.when(F.col("name")[1] == counter, F.col("count"))), F.lit(0)).alias(counter)
    return parts.groupBy(F.col("name")[0].alias("topic")).agg(*[value(counter) for counter in DIAGNOSTIC_COUNTERS])


def start_audited_counts(
    messages: DataFrame,
    *,
    checkpoint: str,
    updates_path: str,
    audit_path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
    tasks: int | None = None,
) -> StreamingQuery:
    """The running-totals job with an audit of what each micro-batch emitted.

    The audit table gets one row per (batch_id, metric): how many keys the batch updated, and the
    running number of all occurrences, which is one more total of the same aggregation.  See
    :func:`update_audit`.  The published updates are the same as without the audit.
    """
    prepare_session(messages.sparkSession)
    texts = E.message_texts(E.require_valid_keys(spread(messages, tasks)), keep=[])
    # A null token stands for all tokens of a message.
    weighed = F.concat(
        F.transform("tokens", lambda token: F.struct(token.alias("token"), F.lit(1).alias("n"))),
        F.array(F.struct(F.lit(None).cast("string").alias("token"), F.size("tokens").alias("n"))),
    )
    tokens = metric_token_arrays(texts, []).where(F.size("tokens") > 0).select("metric", F.inline(weighed))
    totals = tokens.groupBy("metric", "token").agg(F.sum("n").alias("count"))
    publish = update_writer(messages.sparkSession, updates_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(batch.where(F.col("token").isNotNull()), batch_id)
            running = F.max(F.when(F.col("token").isNull(), F.col("count")))
            audit = batch.groupBy("metric").agg(F.count("token").alias("updates"), running.alias("occurrences_so_far"))
            write_batch(audit, batch_id, audit_path, ["batch_id"])
        finally:
            batch.unpersist()

    stream = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


def update_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """(batch_id, metric, updates, occurrences): keys that a batch updated and occurrences that it added."""
    audit = spark.read.parquet(audit_path)
    before = F.lag("occurrences_so_far", 1, 0).over(Window.partitionBy("metric").orderBy("batch_id"))
    return audit.select("batch_id", "metric", "updates", (F.col("occurrences_so_far") - before).alias("occurrences"))


def start_quarantine(
    messages: DataFrame,
    *,
    checkpoint: str,
    path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
    tasks: int | None = None,
) -> StreamingQuery:
    """Continuously append messages that feed neither count to a Parquet quarantine folder.

    The file sink records each committed batch in its own log, so a batch retried after
    a failure is not written twice.
    """
    prepare_session(messages.sparkSession)
    rejects = E.rejected_messages(spread(messages, tasks))
    stream = (
        rejects.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


LANDED_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "record_date"]
LANDED_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, timestampType INT, record_date DATE"
)


# Identities of repeated records that are sent to every task; more take a shuffle.
MAX_BROADCAST_REPEATS = 1_000_000


def _landed_before(records: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Identities of ``records`` that an earlier batch has landed, sought in the folders of their dates."""
    days = records.select("topic", "record_date").distinct()
    landed = records.sparkSession.read.schema(f"{LANDED_SCHEMA}, batch_id BIGINT").parquet(path)
    earlier = landed.where(F.col("batch_id") < batch_id).join(F.broadcast(days), ["topic", "record_date"], "left_semi")
    return records.select(*LINEAGE).distinct().join(earlier.select(*LINEAGE), LINEAGE, "left_semi")


def new_records(records: DataFrame, batch_id: int, path: str) -> DataFrame:
    """``records`` without copies of each other or of what earlier batches landed at ``path``.

    Copies are found by the three columns that identify a record, so only records that do repeat are
    shuffled with their content.
    """
    repeated = records.groupBy(*LINEAGE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    marks = repeated.select(*LINEAGE, F.lit(False).alias("landed"))
    if batch_id:
        marks = marks.unionByName(_landed_before(records, batch_id, path).withColumn("landed", F.lit(True)))
    marks = marks.groupBy(*LINEAGE).agg(F.max("landed").alias("landed")).checkpoint(eager=True)
    n_marks = marks.count()
    if not n_marks:
        return records
    marked = records.join(F.broadcast(marks) if n_marks <= MAX_BROADCAST_REPEATS else marks, LINEAGE, "left")
    once = marked.where(~F.col("landed")).dropDuplicates(LINEAGE)
    return marked.where(F.col("landed").isNull()).unionByName(once).drop("landed")


def start_landing(
    messages: DataFrame,
    *,
    checkpoint: str,
    path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land raw records once each into Parquet partitioned by topic and record date.

    Copies of a record share its timestamp, so each micro-batch is compared only with what
    the (topic, record date) folders it touches already hold; nothing is kept as state.
    Records also carry the batch that landed them, and a retried batch replaces its own.
    """
    prepare_session(messages.sparkSession)
    dated = messages.withColumn("record_date", utc_date(F.col("timestamp"))).select(*LANDED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_records(batch, batch_id, path), batch_id, path, ["topic", "record_date", "batch_id"])

    stream = dated.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


def start_dump_counts(
    lines: DataFrame,
    *,
    checkpoint: str,
    updates_path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running totals over JSON-lines files as they land: each line is one message value,
    with one leading U+FEFF removed; blank and unparseable lines count for nothing."""
    prepare_session(lines.sparkSession)
    texts = E.message_texts(dump_values(lines), keep=[], text_column="value_text")
    totals = metric_tokens(texts).groupBy("metric", "token").agg(F.count(F.lit(1)).alias("count"))
    stream = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_writer(lines.sparkSession, updates_path))
    )
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()


def tracker_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The stored table of current issues and comments at ``path``."""
    return KeyedTable(spark, path, tracker.VERSION_SCHEMA, tracker.IDENTITY, tracker.latest_versions, buckets)


def history_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The stored table of all versions of issues and comments at ``path``.

    Versions that change nothing are kept too, since a late one may yet come between them.
    """
    return KeyedTable(spark, path, tracker.VERSION_SCHEMA, [*tracker.IDENTITY, "updated_at"], tracker.versions_by_time, buckets)


def start_tracker_table(
    messages: DataFrame,
    table: KeyedTable,
    *,
    checkpoint: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously merge issues and comments into a table of :func:`tracker_table` or :func:`history_table`.

    A late older version takes the place that its time gives it, and a batch repeated after a failure
    is merged once.  A new checkpoint needs a new table.
    """
    prepare_session(messages.sparkSession)
    stream = tracker.tracker_versions(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id) and None)
    if query_name:
        stream = stream.queryName(query_name)
    return _trigger(stream, trigger).start()
