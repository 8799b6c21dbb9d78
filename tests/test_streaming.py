"""Streaming jobs: restart and recount on made-up messages, and equality with the batch jobs."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F

from tallyloom.plans import batch
from tallyloom.plans.tables import feeds
from tallyloom.sources.topics import RECORD_SCHEMA, read_topic_stream
from tallyloom.streaming import jobs, runs
from tallyloom.streaming.update_log import UpdateLog, current_totals

# Made-up messages for two topics, delivered in two steps.
STEP_1 = [
    ("A", '{"records":[[{"Body":"Fix the bug"},{"Comment Body":"The bug!","Commenter":"Ann"}]]}'),
    ("B", '{"records":[[{"Comment Body":"fix","Commenter":"Bo"}]]}'),
]
STEP_2 = [
    ("A", "{bad"),
    ("A", '{"records":[]}'),
    ("B", '{"records":[[{"Comment Body":"#bug","Commenter":"ANN"}]]}'),
]


def deliver(spark, folder, step, messages, first_offset):
    stamp = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [
        (bytearray(b'{"id":1}'), bytearray(value.encode("utf-8")), topic, 0, first_offset + i, stamp, 0, None)
        for i, (topic, value) in enumerate(messages)
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/step={step}")


def updates_of(spark, path, batches):
    log = spark.read.parquet(path).where(F.col("batch_id").isin(batches))
    return {(r.metric, r.token): r["count"] for r in log.collect()}


def test_restart_continues_and_new_checkpoint_recounts(spark, tmp_path):
    incoming = str(tmp_path / "incoming")
    deliver(spark, incoming, 1, STEP_1, 0)

    def run(checkpoint, updates):
        query = jobs.start_counts(read_topic_stream(spark, incoming), checkpoint=checkpoint, updates_path=updates, trigger=runs.UNTIL_DONE)
        runs.wait(query)
        return query.lastProgress["batchId"] if query.lastProgress else None

    first = str(tmp_path / "first")
    run(f"{first}/checkpoint", f"{first}/updates")
    batches_1 = {r.batch_id for r in spark.read.parquet(f"{first}/updates").select("batch_id").distinct().collect()}
    assert updates_of(spark, f"{first}/updates", batches_1) == {
        ("word", "fix"): 2, ("word", "the"): 2, ("word", "bug"): 2, ("commenter", "ann"): 1, ("commenter", "bo"): 1,
    }
    deliver(spark, incoming, 2, STEP_2, 10)
    run(f"{first}/checkpoint", f"{first}/updates")
    batches_2 = {r.batch_id for r in spark.read.parquet(f"{first}/updates").select("batch_id").distinct().collect()} - batches_1
    assert updates_of(spark, f"{first}/updates", batches_2) == {
        ("word", ""): 1, ("word", "bug"): 3, ("commenter", ""): 1, ("commenter", "ann"): 2,
    }
    totals = {
        ("word", ""): 1, ("word", "fix"): 2, ("word", "the"): 2, ("word", "bug"): 3,
        ("commenter", ""): 1, ("commenter", "ann"): 2, ("commenter", "bo"): 1,
    }
    assert {(r.metric, r.token): r["count"] for r in current_totals(spark, f"{first}/updates").collect()} == totals
    fresh = str(tmp_path / "fresh")
    run(f"{fresh}/checkpoint", f"{fresh}/updates")
    assert {(r.metric, r.token): r["count"] for r in current_totals(spark, f"{fresh}/updates").collect()} == totals


def counter(rows, *key):
    return Counter({tuple(r[k] for k in key): r["count"] for r in rows})


def test_streaming_totals_equal_batch_totals(spark, small):
    dual = counter(batch.dual_count_job(spark, small).collect(), "metric", "token")
    assert counter(runs.streaming_dual_counts(spark, small).collect(), "metric", "token") == dual
    assert counter(runs.recount_new_checkpoint(spark, small).collect(), "metric", "token") == dual
    words = counter(runs.streaming_word_counts(spark, small).collect(), "word")
    assert words == Counter({(t,): c for (m, t), c in dual.items() if m == "word"})
    names = counter(runs.streaming_commenter_counts(spark, small).collect(), "commenter")
    assert names == Counter({(t,): c for (m, t), c in dual.items() if m == "commenter"})


def test_streaming_diagnostics_and_quarantine(spark, small):
    expected = sorted(tuple(r) for r in batch.input_diagnostics(spark, small).collect())
    assert sorted(tuple(r) for r in runs.streaming_input_diagnostics(spark, small).collect()) == expected
    rejects = Counter(tuple(r) for r in batch.rejected_messages(spark, small).collect())
    assert Counter(tuple(r) for r in runs.streaming_rejects_quarantine(spark, small).collect()) == rejects


def test_landing_writes_each_record_once(spark, small):
    merged = batch.merged_messages(spark, small)
    distinct = merged.dropDuplicates(["topic", "partition", "offset"])
    landed = runs.land_raw_records(spark, small)
    assert landed.count() == distinct.count()
    assert landed.select("topic", "partition", "offset").distinct().count() == distinct.count()
    columns = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
    stored = feeds(spark, small).select(*columns).distinct()
    assert landed.select(*columns).exceptAll(stored).count() == 0
    dates = landed.where(F.col("record_date") != F.to_date(F.col("timestamp"))).count()
    assert dates == 0


def test_update_audit_of_a_streaming_run(spark, small):
    audit = runs.streaming_update_audit(spark, small).collect()
    assert {r.metric for r in audit} == {"word", "commenter"}
    dual = batch.dual_count_job(spark, small)
    occurrences = {r.metric: r.total for r in dual.groupBy("metric").agg(F.sum("count").alias("total")).collect()}
    for metric in ("word", "commenter"):
        assert sum(r.occurrences for r in audit if r.metric == metric) == occurrences[metric]
        # every key is updated at least once, and no batch updates a key twice
        distinct = dual.where(F.col("metric") == metric).count()
        updates = sum(r.updates for r in audit if r.metric == metric)
        assert distinct <= updates <= distinct * len({r.batch_id for r in audit})


def test_tables_of_several_files_are_read_whole(spark, small, tmp_path):
    for name in ("issue_feed_a", "issue_feed_b"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    dual = counter(batch.dual_count_job(spark, small).collect(), "metric", "token")
    assert counter(runs.streaming_dual_counts(spark, folder).collect(), "metric", "token") == dual
    diagnostics = sorted(tuple(r) for r in batch.input_diagnostics(spark, small).collect())
    assert sorted(tuple(r) for r in runs.streaming_input_diagnostics(spark, folder).collect()) == diagnostics
    assert runs.land_raw_records(spark, folder).count() == runs.land_raw_records(spark, small).count()


def test_old_files_that_arrive_late_are_counted(spark, tmp_path):
    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")

    def run():
        stream = read_topic_stream(spark, incoming)
        runs.wait(jobs.start_counts(stream, checkpoint=f"{out}/checkpoint", updates_path=f"{out}/updates", trigger=runs.UNTIL_DONE))
        return {(r.metric, r.token): r["count"] for r in current_totals(spark, f"{out}/updates").collect()}

    deliver(spark, incoming, 1, STEP_1, 0)
    assert run()[("word", "bug")] == 2
    deliver(spark, incoming, 2, STEP_2, 10)
    old = time.time() - 20 * 86_400
    for name in os.listdir(f"{incoming}/step=2"):
        os.utime(f"{incoming}/step=2/{name}", (old, old))
    assert run()[("word", "bug")] == 3


def test_landing_skips_copies_from_earlier_batches(spark, tmp_path):
    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")

    def run():
        runs.wait(jobs.start_landing(read_topic_stream(spark, incoming), checkpoint=f"{out}/checkpoint", path=f"{out}/records", trigger=runs.UNTIL_DONE))
        return sorted((r.topic, r.offset) for r in spark.read.parquet(f"{out}/records").collect())

    deliver(spark, incoming, 1, STEP_1, 0)
    first = run()
    deliver(spark, incoming, 2, STEP_1 + STEP_2, 0)  # the first records again, then new ones
    assert run() == sorted(first + [("A", 2), ("A", 3), ("B", 4)])


def test_update_files_can_be_limited(spark, small, tmp_path):
    def files(name, **options):
        query = jobs.start_counts(runs.feed_stream(spark, small), checkpoint=f"{tmp_path}/{name}/checkpoint", updates_path=f"{tmp_path}/{name}/log", trigger=runs.UNTIL_DONE, **options)
        runs.wait(query)
        found = spark.read.parquet(f"{tmp_path}/{name}/log").select("output", "batch_id", F.input_file_name().alias("file")).distinct()
        return found.groupBy("output", "batch_id").count().agg(F.max("count")).first()[0]

    assert files("one", files=1) == 1
    assert files("all") == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_a_batch_saves_its_changes_and_not_whole_stores(spark, tmp_path):
    deliver(spark, str(tmp_path / "incoming"), 1, STEP_1, 0)
    stream = read_topic_stream(spark, str(tmp_path / "incoming"))
    runs.wait(jobs.start_counts(stream, checkpoint=f"{tmp_path}/checkpoint", updates_path=f"{tmp_path}/log", trigger=runs.UNTIL_DONE))
    stores = [path for path in Path(tmp_path, "checkpoint/state/0").iterdir() if path.name.isdigit()]
    assert stores and all((store / "1.changelog").exists() for store in stores)


def test_payloads_are_shuffled_only_on_request(spark, small, tmp_path, monkeypatch):
    writer = lambda batch, batch_id: batch.write.format("noop").mode("overwrite").save()
    query = jobs.start_counts(runs.feed_stream(spark, small), checkpoint=f"{tmp_path}/counts", writer=writer, trigger=runs.UNTIL_DONE)
    runs.wait(query)
    counting = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    exchanges = [line for line in counting.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "metric" in exchanges[0] and "SinglePartition" not in counting

    # Made-up records of one topic, two of which are there twice.
    rows = [(bytearray(b"1"), bytearray(b"{}"), "A", 0, offset, datetime(2026, 3, 1, tzinfo=timezone.utc), 0, None) for offset in (0, 1, 2, 2, 3, 3)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("record_date", F.to_date("timestamp")).select(*jobs.LANDED_COLUMNS)
    whole = jobs.new_records(records.where("offset < 2"), 0, str(tmp_path / "none"))
    assert "Exchange" not in whole._jdf.queryExecution().executedPlan().toString()
    for limit in (1_000_000, 1):
        monkeypatch.setattr(jobs, "MAX_BROADCAST_REPEATS", limit)
        assert sorted(row.offset for row in jobs.new_records(records, 0, str(tmp_path / "none")).collect()) == [0, 1, 2, 3]


def test_counters_do_not_grow_when_a_stage_is_repeated(spark, tmp_path, monkeypatch):
    incoming, append = str(tmp_path / "incoming"), UpdateLog.append

    def computed_twice(log, updates, batch_id):
        updates.sparkSession.createDataFrame(updates.rdd, updates.schema).count()
        append(log, updates, batch_id)
        append(log, updates, batch_id)

    monkeypatch.setattr(UpdateLog, "append", computed_twice)
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda frame, *level: frame)  # so the batch is computed again each time
    for step, messages in enumerate((STEP_1, STEP_2)):
        deliver(spark, incoming, step, messages, 10 * step)
        query = jobs.start_counts_with_diagnostics(
            read_topic_stream(spark, incoming), checkpoint=f"{tmp_path}/checkpoint", updates_path=f"{tmp_path}/updates",
            diagnostics_path=f"{tmp_path}/diagnostics", trigger=runs.UNTIL_DONE)
        runs.wait(query)
    counters = {tuple(row) for row in jobs.input_counters(spark, f"{tmp_path}/diagnostics").collect()}
    assert counters == {("A", 3, 0, 2, 2, 1, 1), ("B", 2, 0, 2, 2, 2, 0)}
