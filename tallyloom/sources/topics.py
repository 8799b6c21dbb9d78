"""Message sources: archived topic records in Parquet, as a batch or a stream, and Kafka.

Every source yields the message-record columns below, so the operators never need to
know whether they run over a backfill, a file stream or a live broker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of one archived topic record.
RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
LINEAGE = ["topic", "partition", "offset"]

# A file stream skips new files that are older than this next to the newest one it has seen.
ANY_AGE = "36500d"

# Tasks to spread an input over before parsing; unset, its own splits are used.
SPREAD_SETTING = "spark.tallyloom.parse.tasks"

# The most tasks that list the folders and files of a source.
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_topic_archive(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """All records of one or more archived topics, as UNION ALL (every row kept)."""
    frames = [spark.read.parquet(path).select(*RECORD_COLUMNS) for path in paths]
    if not frames:
        raise ValueError("at least one topic archive path is required")
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def spread_for_parsing(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The input dealt over as many tasks as the setting ``spark.tallyloom.parse.tasks`` names.

    Parsing JSON dominates the cost, so an archive of a few large row groups may be worth
    a shuffle.  The setting is off by default, since most archives have splits enough.  Rows
    are hash partitioned on ``keys``, by default the record identity.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks), *(keys or LINEAGE)) if tasks else df


def use_listing_settings(spark: SparkSession) -> None:
    """List many folders in a few tasks per core; by default each has its own, which takes longer to start than to run."""
    spark.conf.set(LISTING_SETTING, str(4 * spark.sparkContext.defaultParallelism))


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Archived topic records arriving as Parquet files in a folder, as a stream.

    ``folder`` may be a pattern that matches several folders or files.  Files are read
    oldest first, each once, however old they are when they arrive; the set of processed
    files is kept in the query's checkpoint, so a restart continues after the last one.
    ``max_files_per_trigger`` limits a micro-batch; by default it takes all new files.
    """
    use_listing_settings(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
    **extra: str,
) -> dict[str, str]:
    """Options that subscribe a Kafka source to several topics at once from the start.

    ``min_partitions`` splits large topic partitions into more tasks per micro-batch
    without a shuffle, so a topic with few partitions still parses on every core.
    With ``fail_on_data_loss`` off, records that the broker no longer has are skipped
    instead of stopping the job.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra)
    return options


def read_kafka(spark: SparkSession, options: dict[str, str], *, stream: bool = True) -> DataFrame:
    """Records of the subscribed topics from a broker, with the archive's columns.

    Needs the ``spark-sql-kafka-0-10`` package on the cluster's class path.
    """
    reader = spark.readStream if stream else spark.read
    try:
        frame = reader.format("kafka").options(**options).load()
    except Exception as error:
        message = str(error).lower()
        if "kafka" in message and ("find data source" in message or "not_found" in message):
            raise RuntimeError(
                "reading topics from a broker needs the spark-sql-kafka-0-10 package on the class path"
            ) from error
        raise
    return frame.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        F.col("timestampType").cast("int").alias("timestampType"),
    )
