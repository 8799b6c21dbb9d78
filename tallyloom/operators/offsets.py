"""Consumer-offset operators: where a group stopped and what it has left to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]
MAX_BROADCAST_POSITIONS = 1_000_000
GAP_BLOCK = 1_000_000


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition): the latest commit and the number of distinct commits.

    The latest commit has the greatest commit_time, ties going to the larger offset; a
    later commit of a lower offset (a reset) wins.  Commits recorded twice count once.
    """
    distinct = commits.select("group_id", "topic", "partition", "committed_offset", "commit_time").distinct()
    latest = distinct.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("latest"),
        F.count(F.lit(1)).alias("commits"),
    )
    return latest.select(
        "group_id", "topic", "partition",
        F.col("latest.committed_offset").alias("committed_offset"),
        F.col("latest.commit_time").alias("commit_time"),
        "commits",
    )


def group_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """(topic, partition, position): where ``group_id`` resumes in each committed partition.

    One row per partition, so the table is as small as the topic layout.
    """
    latest = latest_commits(commits.where(F.col("group_id") == group_id))
    return latest.select("topic", "partition", F.col("committed_offset").alias("position"))


def with_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages with their partition's resume position (NULL when never committed).

    The positions are stored and counted first.  Up to ``MAX_BROADCAST_POSITIONS`` they go to
    every task, so no message is moved; more are joined as Spark sees fit.
    """
    positions = positions.checkpoint(eager=True)
    small = positions.count() <= MAX_BROADCAST_POSITIONS
    return messages.join(F.broadcast(positions) if small else positions, PARTITION_KEY, "left")


def pending_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position; all of a never-committed partition."""
    joined = with_positions(messages, positions)
    pending = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.where(pending).drop("position")


def pending_per_partition(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per (topic, partition) of the messages: position, end offset and pending rows."""
    joined = with_positions(messages.select("topic", "partition", "offset"), positions)
    pending = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.groupBy(*PARTITION_KEY).agg(
        F.first("position").alias("position"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_if(pending).alias("pending"),
    )


def next_commits(pending: DataFrame, group_id: str) -> DataFrame:
    """Commit rows that move ``group_id`` past everything in ``pending``: per partition read,
    the next offset to read, stamped with the current time."""
    ends = pending.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("committed_offset"))
    return ends.select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of offsets that no record of a partition has, between its lowest and highest one.

    Neighbours are looked up within blocks of a million offsets, so one task never sorts a
    whole topic partition; only the first record of each block is compared across blocks.
    """
    block = F.floor(F.col("offset") / GAP_BLOCK).alias("block")
    records = messages.groupBy(*PARTITION_KEY, "offset").agg(F.min("timestamp").alias("timestamp"))
    placed = records.select(*PARTITION_KEY, block, F.struct("offset", "timestamp").alias("here"))
    in_block = Window.partitionBy(*PARTITION_KEY, "block").orderBy("here")
    blocks = placed.groupBy(*PARTITION_KEY, "block").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    across = Window.partitionBy(*PARTITION_KEY).orderBy("block")
    within = placed.select(*PARTITION_KEY, "here", F.lead("here").over(in_block).alias("next"))
    between = blocks.select(*PARTITION_KEY, "here", F.lead("first").over(across).alias("next"))
    missing = F.col("next.offset") - F.col("here.offset") - 1
    return within.unionByName(between).where(missing > 0).select(
        *PARTITION_KEY,
        (F.col("here.offset") + 1).alias("first_missing"),
        (F.col("next.offset") - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("here.timestamp").alias("before_time"),
        F.col("next.timestamp").alias("after_time"),
    )
