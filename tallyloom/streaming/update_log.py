"""The stored log of running totals: each micro-batch's new totals, and a snapshot of the older ones.

Each batch lies in a folder of its own, which a retried batch replaces.  Compaction merges the
batches up to some id into a snapshot with one row per key; the record that completes the merge also
tells readers from which batch on the log counts, so both change in one step.  A compaction that
breaks off before that changes nothing.  Batch ids continue across restarts on one checkpoint but
start again at 0 on a new one, so a new checkpoint needs a new log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.streaming.keyed_table import KeyedTable
from tallyloom.streaming.sinks import output_topic, write_batch

KEYS = ["metric", "token"]
_TOTALS = "metric STRING, token STRING, count BIGINT, batch_id BIGINT"


def latest_totals(log: DataFrame) -> DataFrame:
    """Of each key the total from its latest batch, with that batch's id."""
    return log.groupBy(*KEYS).agg(F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id"))


class UpdateLog:
    """The log at ``path``.  One job at a time may write or compact it; it can be read meanwhile.

    ``files`` limits the files that a batch writes for each output; by default every task that holds
    new totals writes its own.
    """

    def __init__(self, spark: SparkSession, path: str, files: int | None = None, buckets: int = 64):
        self.spark, self.path, self.files = spark, path, files
        self._snapshot = KeyedTable(spark, f"{path}/_snapshot", _TOTALS, KEYS, latest_totals, buckets)
        self._written: set[int] = set()  # batches whose folders this object made

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Store a batch's (metric, token, count), replacing what an earlier try of it left.

        A batch that the snapshot has replaced is written too, since a stream must compute every batch
        that it repeats, but it is not read.
        """
        self._write(updates.select(*KEYS, "count", F.lit(batch_id).cast("long").alias("batch_id")), [batch_id])

    def append_batches(self, updates: DataFrame) -> None:
        """Store several batches at once; ``updates`` has a ``batch_id`` too."""
        self._write(updates, [row.batch_id for row in updates.select("batch_id").distinct().collect()])

    def _write(self, rows: DataFrame, batch_ids: list[int]) -> None:
        routed = rows.withColumn("output", output_topic(F.col("metric")))
        dealt = routed.repartition(self.files, "token") if self.files else routed
        write_batch(dealt, None, self.path, ["output", "batch_id"])
        self._written.update(batch_ids)

    def _batches(self, last: int) -> DataFrame:
        """The batches after ``last``."""
        try:
            log = self.spark.read.schema(f"{_TOTALS}, output STRING").parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], _TOTALS)
        return log.where(F.col("batch_id") > last).select(*KEYS, "count", "batch_id")

    def read(self) -> DataFrame:
        """(metric, token, count, batch_id); rows of the snapshot have the last batch that it replaced."""
        snapshot, last = self._snapshot.read_with_batch()
        return snapshot.withColumn("batch_id", F.lit(last).cast("long")).unionByName(self._batches(last))

    def totals(self) -> DataFrame:
        """(metric, token, count): the current totals."""
        return latest_totals(self.read()).drop("batch_id")

    def compact(self, up_to: int) -> None:
        """Replace the batches up to and including ``up_to`` by one snapshot, which changes no current total.

        Replaced batches that this object wrote are deleted.  Those of earlier runs are no longer
        read, and :meth:`replaced_batches` lists them.  A reader that started before may have to
        start again.
        """
        last = self._snapshot.last_batch()
        if up_to > last:
            self._snapshot.merge(self._batches(last).where(F.col("batch_id") <= up_to), up_to)
        replaced = {batch_id for batch_id in self._written if batch_id <= max(up_to, last)}
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for folder in self.replaced_batches(replaced):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        self._written -= replaced

    def replaced_batches(self, batch_ids: set[int] | None = None) -> list[str]:
        """Folders of replaced batches that are still there, by default of all batches."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/output=*/batch_id=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = {str(status.getPath()): int(status.getPath().getName().removeprefix("batch_id=")) for status in found}
        last = self._snapshot.last_batch()
        return [folder for folder, batch_id in folders.items() if batch_id <= last and (batch_ids is None or batch_id in batch_ids)]


def update_writer(spark: SparkSession, path: str, files: int | None = None, compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the log at ``path``, compacted after every so many batches."""
    log = UpdateLog(spark, path, files)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch_id)

    return write


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """(metric, token, count): the current totals in the log at ``path``."""
    return UpdateLog(spark, path).totals()
