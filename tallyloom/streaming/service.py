r"""The counting service: one continuous read of the issue topics feeding running word and
commenter totals to two outputs until it is stopped.

    python -m tallyloom.streaming.service --checkpoint s3://bucket/counts/checkpoint \
        --kafka-servers broker:9092 --topics tracker-issues-1,tracker-issues-2 \
        --publish-kafka --app-id issue-counts

Sources: a broker (``--kafka-servers`` and ``--topics``) or a folder where archived
topic records land as Parquet files (``--input-folder``).  Sinks: the two output topics
on a broker (``--publish-kafka``) and/or an idempotent update table (``--updates``).
SIGTERM or SIGINT stops the query and cancels the running micro-batch, which the next start on
the same checkpoint repeats before it continues from the saved offsets and totals.
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.topics import kafka_options, read_kafka, read_topic_stream
from tallyloom.streaming import jobs
from tallyloom.streaming.sinks import kafka_update_writer
from tallyloom.streaming.update_log import update_writer


def _writer(spark: SparkSession, args):
    writers = []
    if args.updates:
        writers.append(update_writer(spark, args.updates, args.update_files, args.compact_every))
    if args.publish_kafka:
        writers.append(kafka_update_writer(args.kafka_servers))
    if not writers:
        raise SystemExit("choose at least one sink: --updates and/or --publish-kafka")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def _source(spark: SparkSession, args) -> DataFrame:
    if args.input_folder:
        return read_topic_stream(spark, args.input_folder, max_files_per_trigger=args.max_files_per_trigger)
    if not (args.kafka_servers and args.topics):
        raise SystemExit("choose a source: --input-folder, or --kafka-servers with --topics")
    options = kafka_options(args.kafka_servers, args.topics.split(","), args.starting_offsets, args.min_partitions, not args.skip_lost_records)
    return read_kafka(spark, options)


def parse_args(argv=None):
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--app-id", default="issue-counts", help="query name, also the consumer identity in logs")
    parser.add_argument("--skip-lost-records", action="store_true", help="go on when the broker has dropped records before they were read")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--input-folder", help="folder of archived topic records in Parquet")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--kafka-servers", help="bootstrap servers of the broker")
    parser.add_argument("--topics", help="comma-separated input topics")
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--updates", help="folder of the update log")
    parser.add_argument("--update-files", type=int, default=None, help="files that a micro-batch adds to each output of the update log, at most")
    parser.add_argument("--compact-every", type=int, default=None, help="compact the update log after so many micro-batches")
    parser.add_argument("--publish-kafka", action="store_true", help="publish totals to the two output topics")
    parser.add_argument("--trigger-seconds", type=int, default=30, help="micro-batch interval")
    parser.add_argument("--tasks", type=int, default=None, help="spread each micro-batch over this many tasks")
    parser.add_argument("--min-partitions", type=int, default=None, help="split broker partitions into at least this many tasks")
    return parser.parse_args(argv)


def run(spark: SparkSession, args, stopping: threading.Event | None = None) -> None:
    """Run the service until ``stopping`` is set (by default on SIGTERM or SIGINT)."""
    query = jobs.start_counts(
        _source(spark, args),
        checkpoint=args.checkpoint,
        writer=_writer(spark, args),
        query_name=args.app_id,
        trigger={"processingTime": f"{args.trigger_seconds} seconds"},
        tasks=args.tasks,
    )
    if stopping is None:
        stopping = threading.Event()

        def stop(signum, frame):
            stopping.set()

        signal.signal(signal.SIGTERM, stop)
        signal.signal(signal.SIGINT, stop)
    while query.isActive and not stopping.is_set():
        stopping.wait(1.0)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"counting query failed: {error}")


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(args.app_id).getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
