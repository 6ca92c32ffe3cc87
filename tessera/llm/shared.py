"""Written intermediate tables and joins with small tables of checked size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import fresh_dir

BROADCAST_BYTES = 64 << 20


def written(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """The rows as a table in the cluster's shared folder, so later steps neither redo
    them nor depend on the executors that made them."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each action when the action ends.

    Otherwise they stay until the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, True)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_side(rows: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """The rows marked for broadcast if `row_bytes` each keeps them within the limit;
    otherwise unmarked, and Spark joins them by a shuffle."""
    return F.broadcast(rows) if rows.count() * row_bytes <= limit else rows


def identified(rows: DataFrame) -> DataFrame:
    """`row`, a number that stays the same however often a row is read, and `document`, the row itself.

    Rows read from files are numbered by file and place; others are written first.
    """
    try:
        return rows.select(F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"), F.struct(*rows.columns).alias("document"))
    except AnalysisException:
        return written(rows.select(F.monotonically_increasing_id().alias("row"), F.struct(*rows.columns).alias("document")), "rows")


def bounded_batches(spark: SparkSession, rows: int = 1000, size: str = "4m") -> None:
    """Hand texts to Python in small batches, since a few thousand long ones fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
