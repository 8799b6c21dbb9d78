"""Consumer positions against DuckDB SQL; update stream, update log and totals table against
the all-time counts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date

import duckdb
import pyarrow.parquet as pq

import model
from tallyloom.plans import batch, incremental
from tallyloom.plans.batch import LATEST_COMMITTED_OFFSETS_SQL, PENDING_RECORDS_SQL


def duckdb_rows(folder, sql, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def test_latest_committed_offsets(spark, small, data_root):
    for folder in (small, os.path.join(data_root, "odd")):
        expected = {(g, t, p): (o, ts, n) for g, t, p, o, ts, n in duckdb_rows(folder, LATEST_COMMITTED_OFFSETS_SQL, ["consumer_offsets"])}
        got = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.commit_time, r.commits)
               for r in batch.latest_committed_offsets(spark, folder).collect()}
        assert got == expected


def test_pending_records(spark, small, data_root):
    for folder in (small, os.path.join(data_root, "odd")):
        expected = {(t, p): (pos, end, n) for t, p, pos, end, n in duckdb_rows(folder, PENDING_RECORDS_SQL, ["consumer_offsets", "issue_feed_a", "issue_feed_b"])}
        got = {(r.topic, r.partition): (r.position, r.end_offset, r.pending) for r in batch.pending_records(spark, folder).collect()}
        assert got == expected


def feed_rows(folder):
    rows = []
    for name in ("issue_feed_a", "issue_feed_b"):
        rows.extend(pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist())
    return rows


def test_resume_counts_only_pending_records(spark, small):
    positions = {(t, p): pos for t, p, pos, _, _ in duckdb_rows(small, PENDING_RECORDS_SQL, ["consumer_offsets", "issue_feed_a", "issue_feed_b"])}
    pending = [r for r in feed_rows(small) if positions.get((r["topic"], r["partition"])) is None or r["offset"] >= positions[(r["topic"], r["partition"])]]
    expected = model.dual_counts(model.decode(r["value"]) for r in pending)
    got = Counter({(r.metric, r.token): r["count"] for r in batch.resume_from_committed_offsets(spark, small).collect()})
    assert got == expected


def test_update_stream_by_day(spark, small):
    rows = feed_rows(small)
    daily = defaultdict(Counter)
    for r in rows:
        day = r["timestamp"].date()
        daily[day] += model.dual_counts([model.decode(r["value"])])
    running = Counter()
    expected = {}
    audit = {}
    for day in sorted(daily):
        for key, n in daily[day].items():
            running[key] += n
            expected[(day, *key)] = running[key]
        for metric in ("word", "commenter"):
            keys = [k for k in daily[day] if k[0] == metric]
            if keys:
                audit[(day, metric)] = (len(keys), sum(daily[day][k] for k in keys))
    got = {(r.batch_day, r.metric, r.token): r.total for r in batch.count_updates_by_day(spark, small).collect()}
    assert got == expected
    got_audit = {(r.batch_day, r.metric): (r.updates, r.occurrences) for r in batch.update_audit(spark, small).collect()}
    assert got_audit == audit


def test_update_log_and_totals_table_equal_all_time_counts(spark, small):
    expected = Counter({(r.metric, r.token): r["count"] for r in batch.dual_count_job(spark, small).collect()})
    log = Counter({(r.metric, r.token): r["count"] for r in incremental.current_totals_from_update_log(spark, small).collect()})
    assert log == expected
    table = Counter({(r.metric, r.token): r["count"] for r in incremental.upsert_count_table(spark, small).collect()})
    assert table == expected


def test_repeated_run_is_a_no_op(spark, small, tmp_path):
    from tallyloom.plans import totals_table
    from tallyloom.plans.tables import feeds_for_parsing

    table = str(tmp_path / "totals")
    messages = feeds_for_parsing(spark, small)
    assert incremental.merge_window(spark, messages, table, "first", None, "2026-03-15")
    before = sorted(totals_table.totals_or_empty(spark, table).collect())
    assert not incremental.merge_window(spark, messages, table, "first", None, "2026-03-15")
    assert sorted(totals_table.totals_or_empty(spark, table).collect()) == before
    assert totals_table.merged_runs(spark, table) == {"first": 1}


def test_merged_messages_and_redelivery_match_sql(spark, small, data_root):
    from tallyloom.plans.batch import MERGED_MESSAGES_SQL, REDELIVERY_REPORT_SQL

    for folder in (small, os.path.join(data_root, "odd")):
        tables = ["issue_feed_a", "issue_feed_b"]
        expected = Counter(duckdb_rows(folder, MERGED_MESSAGES_SQL, tables))
        got = Counter(
            (r.topic, r.partition, r.offset, None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
            for r in batch.merged_messages(spark, folder).collect()
        )
        assert got == expected
        expected = sorted(duckdb_rows(folder, REDELIVERY_REPORT_SQL, tables))
        got = sorted(tuple(r) for r in batch.redelivery_report(spark, folder).collect())
        assert got == expected


def test_commenter_activity_by_day(spark, small):
    expected = Counter()
    for r in feed_rows(small):
        _, names = model.texts_of(model.decode(r["value"]))
        for n in model.names(names):
            expected[(r["timestamp"].date(), n)] += 1
    got = Counter({(r.day, r.commenter): r["count"] for r in batch.commenter_activity_by_day(spark, small).collect()})
    assert got == expected


def test_resume_commits_new_positions_after_writing(spark, small, tmp_path):
    counts, commits = str(tmp_path / "counts"), str(tmp_path / "commits")
    batch.resume_counting(spark, small, counts, commits)
    positions = {(t, p): (pos, end, n) for t, p, pos, end, n in duckdb_rows(small, PENDING_RECORDS_SQL, ["consumer_offsets", "issue_feed_a", "issue_feed_b"])}
    committed = {(r.topic, r.partition): r.committed_offset for r in spark.read.parquet(commits).collect()}
    assert committed == {key: end for key, (_, end, n) in positions.items() if n > 0}
    assert {r.group_id for r in spark.read.parquet(commits).collect()} == {"issue-counts"}
    assert spark.read.parquet(counts).count() > 0


def test_missing_offsets(spark, small, data_root):
    for folder in (small, os.path.join(data_root, "odd")):
        seen = defaultdict(dict)
        for r in feed_rows(folder):
            seen[r["topic"], r["partition"]][r["offset"]] = r["timestamp"]
        expected = set()
        for key, times in seen.items():
            offsets = sorted(times)
            expected |= {(*key, a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1}
        got = batch.missing_offsets(spark, folder).collect()
        assert {tuple(r)[:5] for r in got} == expected and len(got) == len(expected)
        assert all(r.before_time.timestamp() == seen[r.topic, r.partition][r.first_missing - 1].timestamp() for r in got)


def test_gaps_across_blocks(spark, monkeypatch):
    from tallyloom.operators import offsets

    monkeypatch.setattr(offsets, "GAP_BLOCK", 10)
    rows = spark.range(60).where("id in (3, 4, 9, 10, 35, 36, 38)").selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp")
    got = sorted((r.first_missing, r.last_missing, r.missing) for r in offsets.offset_gaps(rows).collect())
    assert got == [(5, 8, 4), (11, 34, 24), (37, 37, 1)]


def test_compaction_by_day(spark, small):
    cut = date(2026, 4, 30)
    updates = {(row.batch_day, row.metric, row.token): row.total for row in batch.count_updates_by_day(spark, small).collect()}
    snapshot = {}
    for (day, *key), total in sorted(updates.items()):
        if day <= cut:
            snapshot[cut, *key] = total
    expected = snapshot | {key: total for key, total in updates.items() if key[0] > cut}
    rows = incremental.compact_update_log(spark, small).collect()
    assert {(row.batch_day, row.metric, row.token): row.total for row in rows} == expected and len(rows) == len(expected)


def test_commenter_counts_by_event_sum_to_all_counts(spark, small):
    from pyspark.sql import functions as F

    split = batch.commenter_counts_by_event(spark, small)
    summed = split.groupBy("commenter").agg(F.sum("count").alias("count"))
    total = batch.commenter_count_job(spark, small)
    assert summed.exceptAll(total).count() == 0 and summed.count() == total.count()
    assert split.select("event").distinct().count() > 1
