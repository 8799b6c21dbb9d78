"""Sinks for count updates: folders for stored tables, writes that can be repeated, and messages.

Update-mode aggregates cannot go to a file sink directly, so each micro-batch is written
by ``foreachBatch`` into its own ``batch_id`` partition with dynamic partition overwrite.
A batch that is retried after a failure rewrites exactly its own partition, so a table
never holds a batch twice.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.wire import count_bytes

# Output topic of each metric.
OUTPUT_TOPICS = {
    "word": "streams-wordcount-output",
    "commenter": "streams-active-commenter-output",
}

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the folder set on the SparkContext), else from
    ``spark.sql.streaming.checkpointLocation``.  A session in local mode with neither gets
    a new temporary folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; set it to a folder every executor can reach")
    return str(folder).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/tallyloom/{job}/{uuid.uuid4().hex}"


def write_batch(batch: DataFrame, batch_id: int | None, path: str, partition_by: list[str]) -> None:
    """Write rows into their ``partition_by`` partitions of a Parquet table, replacing
    exactly those partitions.  With ``batch_id`` given, it becomes a partition column."""
    rows = batch if batch_id is None else batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def output_topic(metric: Column) -> Column:
    """The output topic of a metric."""
    expr = None
    for name, topic in OUTPUT_TOPICS.items():
        expr = F.when(metric == name, F.lit(topic)) if expr is None else expr.when(metric == name, F.lit(topic))
    return expr


def count_messages(totals: DataFrame) -> DataFrame:
    """(topic, key, value) output messages: UTF-8 token key, 8-byte big-endian count."""
    return totals.select(
        output_topic(F.col("metric")).alias("topic"),
        F.col("token").cast("binary").alias("key"),
        count_bytes(F.col("count")).alias("value"),
    )


def kafka_update_writer(bootstrap_servers: str, **options: str):
    """A ``foreachBatch`` function publishing each batch's new totals to the output topics
    of a broker (needs the ``spark-sql-kafka-0-10`` package).  Delivery is at least once:
    a retried batch may publish a total again, which readers of totals tolerate."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            count_messages(batch).write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .options(**options)
            .save()
        )

    return write
