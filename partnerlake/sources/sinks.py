"""Writing tables: full refresh, views, bookmarked appends, merges and widening appends.

Plain Parquet has no MERGE, and a job cannot overwrite the table it reads. Merges here
are pure functions of (prior state, increment); the result goes to a new location named
by the increment, so a retried or repeated increment writes the same files again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.operators.ranking import latest_by_key


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if nothing was written there yet. Any other failure to read it is
    raised, so that a job never mistakes lost access for a first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole table to a new location; an existing one is never replaced.

    The rows of a folder are brought together first. Otherwise every task would write a small
    file into every folder, and a year of days would make hundreds of files a task."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a dataset to SQL, computed on read."""
    df.createOrReplaceTempView(name)


def after_time_mark(target: DataFrame, new: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Rows of ``new`` strictly later than the target's newest ``time_col``; all of them
    when the target is empty or its maximum is NULL. Late rows and rows without a time
    are dropped: that is the documented weakness of a time bookmark."""
    mark = target.agg(F.max(time_col).alias("_mark"))
    joined = new.crossJoin(F.broadcast(mark))
    keep = F.col("_mark").isNull() | (F.col(time_col) > F.col("_mark"))
    return joined.filter(keep).drop("_mark")


def offset_marks(target: DataFrame) -> DataFrame:
    """Highest broker offset per topic and partition of the target (the bookmark)."""
    return target.groupBy("kafka_topic", "kafka_partition").agg(F.max("kafka_offset").alias("_mark"))


def after_offset_mark(marks: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` beyond their partition's offset mark, or in a partition without a
    mark, or without an offset. Late events are kept, whatever their time.

    The marks are one row per topic and partition; the join lets adaptive execution
    broadcast them when they are small and shuffle otherwise."""
    m = marks.select(F.col("kafka_topic").alias("_t"), F.col("kafka_partition").alias("_p"), "_mark")
    cond = F.col("kafka_topic").eqNullSafe(F.col("_t")) & F.col("kafka_partition").eqNullSafe(F.col("_p"))
    joined = new.join(m, cond, "left")
    keep = F.col("kafka_offset").isNull() | F.col("_mark").isNull() | (F.col("kafka_offset") > F.col("_mark"))
    return joined.filter(keep).drop("_t", "_p", "_mark")


def append_batch(batch: DataFrame, table_path: str, batch_id: str, marks: DataFrame | None = None,
                 marks_path: str | None = None) -> None:
    """Append a batch under its own id; rewriting the same id replaces only that batch,
    so a retry is harmless. New offset marks are stored with the batch."""
    batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    if marks is not None and marks_path:
        marks.write.mode("overwrite").parquet(f"{marks_path}/batch_id={batch_id}")


def merge_latest(state: DataFrame, increment: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merge an increment into a latest-state table: per key, the newer row by ``order``
    wins; new keys are inserted. Merging is associative and idempotent, so any split of
    the history into increments, applied in any grouping and even twice, gives the same
    state as one rebuild."""
    newest = latest_by_key(increment, keys, order)
    return latest_by_key(state.unionByName(newest), keys, order)


def append_new_columns(target: DataFrame, new: DataFrame) -> DataFrame:
    """A table widened by a batch with new fields: old rows read NULL in the new columns;
    old columns come first."""
    return target.unionByName(new, allowMissingColumns=True)


def append_widening(batch: DataFrame, table_path: str, batch_id: str) -> None:
    """Append a batch that may carry new columns; readers use ``mergeSchema`` so the table
    widens without rewriting earlier files."""
    batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_widened(spark, table_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(table_path)
