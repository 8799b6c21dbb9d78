"""Streaming jobs run over a tables folder until the input is used up.

Each function reads the two archived issue topics as one file stream (all files in
one micro-batch unless a limit is given), runs a job with ``trigger(availableNow=True)`` on a new checkpoint under
the shared checkpoint folder, and returns what the job published.  This is how a
backfill is replayed through exactly the code a live deployment runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.tracker import CONTENT, IDENTITY, version_history
from tallyloom.plans.tables import FEED_TABLES
from tallyloom.sources.topics import SPREAD_SETTING, read_topic_stream
from tallyloom.streaming import jobs
from tallyloom.streaming.keyed_table import KeyedTable
from tallyloom.streaming.sinks import run_folder
from tallyloom.streaming.update_log import current_totals

UNTIL_DONE = {"availableNow": True}


def feed_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Both archived topics of a tables folder as one stream; each may be a file or a folder."""
    tables = f"{tables_dir.rstrip('/')}/{{{','.join(FEED_TABLES)}}}.parquet"
    return read_topic_stream(spark, tables, max_files_per_trigger=files_per_batch)


def tasks(spark: SparkSession) -> int | None:
    """Tasks to spread each micro-batch over, where ``spark.tallyloom.parse.tasks`` asks for it."""
    asked = spark.conf.get(SPREAD_SETTING, None)
    return int(asked) if asked else None


def wait(*queries: StreamingQuery) -> None:
    """Block until every query has stopped; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def run_dual_counts(spark: SparkSession, tables_dir: str, folder: str, metrics=jobs.METRICS, files_per_batch: int | None = None) -> str:
    """Run the running-totals job over the tables once; returns the path of its update log."""
    updates = f"{folder}/updates"
    query = jobs.start_counts(
        feed_stream(spark, tables_dir, files_per_batch), checkpoint=f"{folder}/checkpoint", updates_path=updates,
        metrics=metrics, trigger=UNTIL_DONE, tasks=tasks(spark),
    )
    wait(query)
    return updates


def streaming_dual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published total per (metric, token) of the dual streaming job."""
    folder = run_folder(spark, "dual_counts")
    return current_totals(spark, run_dual_counts(spark, tables_dir, folder))


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published total per word of the streaming word-count job."""
    folder = run_folder(spark, "word_counts")
    totals = current_totals(spark, run_dual_counts(spark, tables_dir, folder, metrics=("word",)))
    return totals.select(F.col("token").alias("word"), "count")


def streaming_commenter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published total per commenter token of the streaming commenter job."""
    folder = run_folder(spark, "commenter_counts")
    totals = current_totals(spark, run_dual_counts(spark, tables_dir, folder, metrics=("commenter",)))
    return totals.select(F.col("token").alias("commenter"), "count")


def recount_new_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first run, then a run on a fresh checkpoint and output: the new run recounts
    everything from the earliest record, and its totals are not added to the old ones."""
    run_dual_counts(spark, tables_dir, run_folder(spark, "dual_counts"))
    fresh = run_dual_counts(spark, tables_dir, run_folder(spark, "dual_counts"))
    return current_totals(spark, fresh)


def streaming_input_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input counters that the counting job keeps with its totals, summed per topic."""
    folder = run_folder(spark, "dual_counts_observed")
    query = jobs.start_counts_with_diagnostics(
        feed_stream(spark, tables_dir), checkpoint=f"{folder}/checkpoint", updates_path=f"{folder}/updates",
        diagnostics_path=f"{folder}/diagnostics", trigger=UNTIL_DONE, tasks=tasks(spark),
    )
    wait(query)
    return jobs.input_counters(spark, f"{folder}/diagnostics")


def streaming_update_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch and metric of the counting job: keys updated and occurrences added,
    recorded alongside the published updates without changing them."""
    folder = run_folder(spark, "audited_counts")
    query = jobs.start_audited_counts(
        feed_stream(spark, tables_dir), checkpoint=f"{folder}/checkpoint", updates_path=f"{folder}/updates",
        audit_path=f"{folder}/audit", trigger=UNTIL_DONE, tasks=tasks(spark),
    )
    wait(query)
    return jobs.update_audit(spark, f"{folder}/audit")


def streaming_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the counting job and the quarantine stream side by side; return the quarantine."""
    folder = run_folder(spark, "quarantine")
    counting = jobs.start_counts(
        feed_stream(spark, tables_dir), checkpoint=f"{folder}/counts-checkpoint",
        updates_path=f"{folder}/updates", trigger=UNTIL_DONE, tasks=tasks(spark),
    )
    quarantine = jobs.start_quarantine(
        feed_stream(spark, tables_dir), checkpoint=f"{folder}/quarantine-checkpoint",
        path=f"{folder}/rejects", trigger=UNTIL_DONE, tasks=tasks(spark),
    )
    wait(counting, quarantine)
    return spark.read.parquet(f"{folder}/rejects").select("topic", "partition", "offset", "reason", "value_text")


def land_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both topics once each into a folder partitioned by topic and record date."""
    folder = run_folder(spark, "landing")
    query = jobs.start_landing(
        feed_stream(spark, tables_dir), checkpoint=f"{folder}/checkpoint", path=f"{folder}/records", trigger=UNTIL_DONE,
    )
    wait(query)
    return spark.read.parquet(f"{folder}/records").select(*jobs.LANDED_COLUMNS)


def _merge_tracker(spark: SparkSession, tables_dir: str, table: KeyedTable, files_per_batch: int | None) -> DataFrame:
    stream = feed_stream(spark, tables_dir, files_per_batch)
    wait(jobs.start_tracker_table(stream, table, checkpoint=f"{run_folder(spark, 'tracker')}/checkpoint", trigger=UNTIL_DONE))
    return table.read()


def current_issues_and_comments(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The latest version of every issue and comment, from a table merged batch by batch."""
    table = jobs.tracker_table(spark, run_folder(spark, "current_issues"))
    return _merge_tracker(spark, tables_dir, table, files_per_batch).select(*IDENTITY, *CONTENT, "updated_at")


def issue_history(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Every content that each issue and comment had and when, from a table merged batch by batch."""
    table = jobs.history_table(spark, run_folder(spark, "issue_history"))
    return version_history(_merge_tracker(spark, tables_dir, table, files_per_batch))
