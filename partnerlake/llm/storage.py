"""Tables kept in the shared work folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partnerlake.session import ensure_work_dir, new_work_path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh location in the shared work folder."""
    ensure_work_dir(spark)
    return new_work_path(spark, purpose)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to a fresh location and read again: computed once, safe from lost
    executors, and of a size that Spark knows when it plans joins."""
    path = new_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
