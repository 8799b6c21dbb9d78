"""Intermediate tables shared by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.streaming.sinks import run_folder


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder, and read back.

    Later steps then start from files that survive the loss of any executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
