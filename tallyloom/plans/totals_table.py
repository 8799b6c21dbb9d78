"""A persistent totals table that incremental runs merge into by (metric, token).

Layout under the table folder:

* ``version=N/`` - a complete snapshot of the totals after the N-th merged run;
* ``_runs/``     - the ledger: one row per merged run (run_id, version).

A merge adds the run's counts to the latest snapshot with one aggregation (UNION ALL,
then sum per key, so new keys are inserted and existing ones grow) and writes the next
snapshot; only then is the run recorded.  The ledger is the commit point: a run already
in it is skipped, and a snapshot left by a run that failed before recording is never
read.  Snapshots are whole tables, so readers never see a half-merged state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.counts import add_counts

_LEDGER_SCHEMA = "run_id STRING, version BIGINT"


def _ledger(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{table}/_runs")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], _LEDGER_SCHEMA)
        raise


def merged_runs(spark: SparkSession, table: str) -> dict[str, int]:
    """Run id to version for every run merged so far (one small row per run)."""
    return {row.run_id: row.version for row in _ledger(spark, table).collect()}


def read_totals(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed snapshot, or None for an empty table."""
    runs = merged_runs(spark, table)
    if not runs:
        return None
    return spark.read.parquet(f"{table}/version={max(runs.values())}")


def merge_run(spark: SparkSession, table: str, run_id: str, counts: DataFrame) -> bool:
    """Add a run's (metric, token, count) rows into the table; False if already merged."""
    runs = merged_runs(spark, table)
    if run_id in runs:
        return False
    version = max(runs.values(), default=0) + 1
    current = read_totals(spark, table)
    merged = counts if current is None else add_counts(current, counts)
    merged.write.mode("overwrite").parquet(f"{table}/version={version}")
    ledger_row = spark.createDataFrame([(run_id, version)], _LEDGER_SCHEMA)
    ledger_row.write.mode("append").parquet(f"{table}/_runs")
    return True


def totals_or_empty(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals, or an empty (metric, token, count) table before the first run."""
    current = read_totals(spark, table)
    if current is None:
        return spark.createDataFrame([], "metric STRING, token STRING, count BIGINT")
    return current.select("metric", "token", F.col("count").cast("bigint"))
