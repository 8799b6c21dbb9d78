"""The update log: retried batches, compaction of a running job's log, and compactions that break off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from test_streaming import STEP_1, STEP_2, deliver
from tallyloom.sources.topics import read_topic_stream
from tallyloom.streaming import jobs, keyed_table, runs
from tallyloom.streaming.update_log import UpdateLog, current_totals

# Made-up updates of three batches: (metric, token, count).
BATCHES = [
    [("word", "a", 1), ("word", "b", 1), ("commenter", "", 2)],
    [("word", "a", 3), ("commenter", "ann", 1)],
    [("word", "b", 5), ("commenter", "", 4)],
]
TOTALS = {("word", "a"): 3, ("word", "b"): 5, ("commenter", ""): 4, ("commenter", "ann"): 1}


def frame(spark, rows):
    return spark.createDataFrame(rows, "metric STRING, token STRING, count BIGINT")


def content(log):
    return sorted(tuple(row) for row in log.read().collect())


def totals(log):
    return {(row.metric, row.token): row["count"] for row in log.totals().collect()}


def filled(spark, path):
    log = UpdateLog(spark, path, buckets=4)
    for batch_id, rows in enumerate(BATCHES):
        log.append(frame(spark, rows), batch_id)
    return log


def test_a_retried_batch_replaces_itself(spark, tmp_path):
    log = filled(spark, f"{tmp_path}/log")
    before = content(log)
    assert len(before) == sum(map(len, BATCHES)) and totals(log) == TOTALS
    log.append(frame(spark, BATCHES[1]), 1)
    assert content(log) == before


def test_compaction(spark, tmp_path):
    log = filled(spark, f"{tmp_path}/log")
    log.compact(1)
    compacted = content(log)
    assert compacted == sorted([("word", "a", 3, 1), ("word", "b", 1, 1), ("commenter", "", 2, 1), ("commenter", "ann", 1, 1), ("word", "b", 5, 2), ("commenter", "", 4, 2)])
    assert totals(log) == TOTALS
    assert {name for _, names, _ in os.walk(f"{tmp_path}/log") for name in names if name.startswith("batch_id=")} == {"batch_id=2"}
    log.compact(1)
    log.append(frame(spark, BATCHES[0]), 0)  # a batch that the snapshot has replaced
    assert content(log) == compacted
    log.compact(2)
    assert totals(log) == TOTALS and len(content(log)) == len(TOTALS)


def test_batches_of_earlier_runs_are_left_and_listed(spark, tmp_path):
    filled(spark, f"{tmp_path}/log")
    log = UpdateLog(spark, f"{tmp_path}/log", buckets=4)
    log.compact(1)
    assert totals(log) == TOTALS and len(log.replaced_batches()) == 4
    assert all(folder.endswith(("batch_id=0", "batch_id=1")) for folder in log.replaced_batches())


@pytest.mark.parametrize("broken_write", [0, 1])
def test_a_compaction_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch, broken_write):
    log = filled(spark, f"{tmp_path}/log")
    before, writes, write_batch = content(log), [], keyed_table.write_batch

    def fails_once(*args):
        writes.append(args)
        if len(writes) == broken_write + 1:
            raise OSError("made-up failure")
        write_batch(*args)

    monkeypatch.setattr(keyed_table, "write_batch", fails_once)
    with pytest.raises(OSError):
        log.compact(1)
    assert content(log) == before
    log.compact(1)
    assert totals(log) == TOTALS and len(content(log)) == 6


def test_a_compacted_batch_can_be_repeated_by_its_stream(spark, tmp_path):
    incoming, log, tries = str(tmp_path / "incoming"), UpdateLog(spark, f"{tmp_path}/updates"), []
    deliver(spark, incoming, 1, STEP_1, 0)

    def write(batch, batch_id):
        log.append(batch, batch_id)
        log.compact(batch_id)
        tries.append(batch_id)
        if len(tries) == 1:
            raise OSError("made-up failure")

    start = lambda: jobs.start_counts(read_topic_stream(spark, incoming), checkpoint=f"{tmp_path}/checkpoint", writer=write, trigger=runs.UNTIL_DONE)
    with pytest.raises(Exception, match="made-up failure"):
        runs.wait(start())
    before = content(log)
    runs.wait(start())
    assert tries == [0, 0] and content(log) == before and len(before) == 5


def test_a_running_job_goes_on_after_compaction(spark, tmp_path):
    incoming, log = str(tmp_path / "incoming"), f"{tmp_path}/updates"

    def run():
        stream = read_topic_stream(spark, incoming, max_files_per_trigger=1)
        runs.wait(jobs.start_counts(stream, checkpoint=f"{tmp_path}/checkpoint", updates_path=log, compact_every=2, trigger=runs.UNTIL_DONE))
        return {(row.metric, row.token): row["count"] for row in current_totals(spark, log).collect()}

    for step, messages in enumerate((STEP_1, STEP_2[:1], STEP_2[1:])):
        deliver(spark, incoming, step, messages, 10 * step)
        found = run()
    assert found == {
        ("word", ""): 1, ("word", "fix"): 2, ("word", "the"): 2, ("word", "bug"): 3,
        ("commenter", ""): 1, ("commenter", "ann"): 2, ("commenter", "bo"): 1,
    }
    assert UpdateLog(spark, log).read().agg(F.min("batch_id")).first()[0] == 1
