"""Incremental batch jobs: runs merged into a totals table, and a replayable update log."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import counts as C
from tallyloom.operators import envelope as E
from tallyloom.operators import updates as U
from tallyloom.plans import totals_table as T
from tallyloom.plans.tables import feeds_for_parsing
from tallyloom.streaming.sinks import run_folder
from tallyloom.streaming.update_log import UpdateLog


def _utc(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=timezone.utc)


# Default schedule of the incremental runs: record-time windows [start, end) in UTC.
RUN_WINDOWS = (
    ("run-1", None, "2026-03-15"),
    ("run-2", "2026-03-15", "2026-04-15"),
    ("run-3", "2026-04-15", None),
)


def records_between(messages: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Messages whose record time lies in [start, end) UTC; an open end is unbounded."""
    condition = F.lit(True)
    if start:
        condition = condition & (F.col("timestamp") >= F.lit(_utc(start)))
    if end:
        condition = condition & (F.col("timestamp") < F.lit(_utc(end)))
    return messages.where(condition)


def merge_window(spark: SparkSession, messages: DataFrame, table: str, run_id: str, start: str | None, end: str | None) -> bool:
    """Count one window of messages and merge it into the totals table (no-op if merged)."""
    if run_id in T.merged_runs(spark, table):
        return False
    window = records_between(messages, start, end)
    counts = C.dual_counts(E.message_texts(E.require_valid_keys(window)))
    return T.merge_run(spark, table, run_id, counts)


def upsert_count_table(spark: SparkSession, tables_dir: str, windows=RUN_WINDOWS) -> DataFrame:
    """Merge each scheduled run's counts into a fresh totals table, then repeat a run
    to show that a repeated run changes nothing; returns the final table."""
    table = f"{run_folder(spark, 'upsert_count_table')}/totals"
    messages = feeds_for_parsing(spark, tables_dir)
    for run_id, start, end in windows:
        merge_window(spark, messages, table, run_id, start, end)
    repeat_id, repeat_start, repeat_end = windows[len(windows) // 2]
    merge_window(spark, messages, table, repeat_id, repeat_start, repeat_end)
    return T.totals_or_empty(spark, table)


def write_update_log(log: UpdateLog, updates: DataFrame, retried_every: int = 3) -> None:
    """Write per-batch updates to an update log, and then every ``retried_every``-th batch
    again as a retry would, replacing itself."""
    log.append_batches(updates)
    log.append_batches(updates.where(F.col("batch_id") % retried_every == retried_every - 1))


def current_totals_from_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals read back from an update log whose retried batches overwrote
    their own output: the latest batch's total per (metric, token)."""
    daily = U.daily_counts(feeds_for_parsing(spark, tables_dir))
    updates = U.batch_ids(U.running_totals(daily)).select("metric", "token", F.col("total").alias("count"), "batch_id")
    log = UpdateLog(spark, f"{run_folder(spark, 'update_log')}/updates")
    write_update_log(log, updates.checkpoint(eager=True))
    return log.totals()


def compact_update_log(spark: SparkSession, tables_dir: str, up_to: str = "2026-04-30") -> DataFrame:
    """Store the daily running totals as an update log, replace its batches up to a day by one
    snapshot, and return the whole log as it is stored then."""
    daily = U.running_totals(U.daily_counts(feeds_for_parsing(spark, tables_dir)))
    log = UpdateLog(spark, f"{run_folder(spark, 'compact_update_log')}/updates")
    log.append_batches(daily.select("metric", "token", F.col("total").alias("count"), F.unix_date("batch_day").cast("long").alias("batch_id")).checkpoint(eager=True))
    log.compact((date.fromisoformat(up_to) - date(1970, 1, 1)).days)
    day = F.date_from_unix_date(F.col("batch_id").cast("int"))
    return log.read().select(day.alias("batch_day"), "metric", "token", F.col("count").alias("total"))
