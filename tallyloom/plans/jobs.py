"""Batch counting jobs that publish their totals, for backfills and scheduled runs.

    python -m tallyloom.plans.jobs dual --tables /data/archive --output /data/totals

``dual`` reads both topics once and writes word totals and commenter totals to two
separate outputs, one folder per output topic; ``words`` and ``commenters`` write one
metric; ``backfill`` counts the JSON-lines dump.  What the counts skip can be written to a
quarantine folder alongside (``--quarantine``): rejected messages, or unparseable lines for
the backfill; good messages are counted regardless.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import envelope as E
from tallyloom.operators.tokens import COMMENTER, METRICS, WORD
from tallyloom.plans import batch
from tallyloom.plans.tables import feeds
from tallyloom.streaming.sinks import OUTPUT_TOPICS


def write_outputs(dual: DataFrame, output: str, metrics: tuple[str, ...] = METRICS) -> None:
    """Write (metric, token, count) totals to one folder per output topic.

    Every metric the job covers is written, so a metric without rows replaces old totals.
    """
    dual = dual.persist()
    try:
        for metric in metrics:
            rows = dual.where(F.col("metric") == metric).select("token", "count")
            rows.write.mode("overwrite").parquet(f"{output}/{OUTPUT_TOPICS[metric]}")
    finally:
        dual.unpersist()


def write_quarantine(spark: SparkSession, tables_dir: str, folder: str, backfill: bool = False) -> None:
    """Set aside what the counts skip: rejected messages, or for the backfill the
    unparseable lines with their path and line number."""
    rejects = batch.dump_quarantine(spark, tables_dir) if backfill else E.rejected_messages(feeds(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(folder)


JOBS = {
    "dual": batch.dual_count_job,
    "words": lambda spark, tables: batch.word_count_job(spark, tables).select(F.lit("word").alias("metric"), F.col("word").alias("token"), "count"),
    "commenters": lambda spark, tables: batch.commenter_count_job(spark, tables).select(F.lit("commenter").alias("metric"), F.col("commenter").alias("token"), "count"),
    "backfill": batch.backfill_dump_counts,
}


# Jobs that cover one metric leave the other's output alone.
JOB_METRICS = {"words": (WORD,), "commenters": (COMMENTER,)}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the topic archives")
    parser.add_argument("--output", required=True, help="folder for the per-topic outputs")
    parser.add_argument("--quarantine", help="folder for messages that feed neither count")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyloom-{args.job}").getOrCreate()
    write_outputs(JOBS[args.job](spark, args.tables), args.output, JOB_METRICS.get(args.job, METRICS))
    if args.quarantine:
        write_quarantine(spark, args.tables, args.quarantine, backfill=args.job == "backfill")


if __name__ == "__main__":
    main()
