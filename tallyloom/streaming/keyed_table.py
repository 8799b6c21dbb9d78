"""A stored table with one row per key, into which batches are merged.

Rows lie in buckets by the hash of their key, and every bucket has two slots, of which one is valid.
A merge writes the buckets it touches into their other slots, and then one record that names the
valid slot of each bucket.  The record has two slots of its own, so one is always whole.  A merge
that breaks off before the record is written changes nothing and can be repeated, and a reader that
has found its files can read them until the bucket has been merged twice more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.streaming.sinks import write_batch

_COMMIT = "commit BIGINT, batch_id BIGINT, slots ARRAY<INT>"
NO_SLOT = -1


class KeyedTable:
    """The table at ``path`` with these columns; ``keys`` tell rows apart.

    ``keep`` reduces rows with equal keys to the one that stays.  It must give the same row in
    whatever order and grouping it sees them.  ``buckets`` is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], keep: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.path, self.keys, self.keep, self.buckets = spark, path, keys, keep, buckets
        self.schema = StructType.fromDDL(schema)

    def _last_commit(self) -> tuple[int, int, list[int]]:
        try:
            commits = self.spark.read.schema(_COMMIT).parquet(f"{self.path}/commits").select("commit", "batch_id", "slots")
            return max((tuple(row) for row in commits.collect()), default=(-1, -1, [NO_SLOT] * self.buckets))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, -1, [NO_SLOT] * self.buckets

    def _read(self, slots: list[int], buckets: list[int]) -> DataFrame:
        folders = [f"{self.path}/rows/bucket={bucket}/slot={slots[bucket]}" for bucket in buckets if slots[bucket] != NO_SLOT]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def last_batch(self) -> int:
        """Id of the last batch that was merged; -1 for none."""
        return self._last_commit()[1]

    def read_with_batch(self) -> tuple[DataFrame, int]:
        """The rows of the last complete merge, and the id of its batch."""
        _, last_batch, slots = self._last_commit()
        return self._read(slots, list(range(len(slots)))), last_batch

    def read(self) -> DataFrame:
        """The rows of the last complete merge."""
        return self.read_with_batch()[0]

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge a batch; False if it or a later one has been merged before.

        The batch is reduced to one row per key first, so a key that repeats in it costs no more
        than any other, and only the buckets of its keys are read and written.
        """
        commit, last_batch, slots = self._last_commit()
        if batch_id <= last_batch:
            return False
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(slots))).cast("int")
        new = self.keep(batch.select(*self.schema.names)).persist()
        try:
            touched = sorted(row.bucket for row in new.select(bucket.alias("bucket")).distinct().collect())
            if touched:
                # Rows that meet no stored ones are reduced already.
                stored = any(slots[i] != NO_SLOT for i in touched)
                merged = (self.keep(self._read(slots, touched).unionByName(new)) if stored else new).withColumn("bucket", bucket)
                slots = [1 - max(slot, 0) if i in touched else slot for i, slot in enumerate(slots)]
                slot = F.get(F.array(*[F.lit(x) for x in slots]), F.col("bucket"))
                write_batch(merged.withColumn("slot", slot).hint("rebalance", "bucket"), None, f"{self.path}/rows", ["bucket", "slot"])
        finally:
            new.unpersist()
        record = self.spark.createDataFrame([(commit + 1, batch_id, slots)], _COMMIT).withColumn("slot", F.lit((commit + 1) % 2))
        write_batch(record.coalesce(1), None, f"{self.path}/commits", ["slot"])
        return True
