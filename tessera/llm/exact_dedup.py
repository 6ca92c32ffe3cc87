"""Exact duplicates by a tree merge of digest runs.

Every input partition makes a run of text digests, each with the row that would
stay.  Runs then meet in rounds: those with the same parent in a tree of fan-in 16
exchange their digests and merge equal ones, keeping the best row and the number of
rows at every level.  A text with millions of copies therefore shrinks to one row
per run before it travels, and no task ever holds its copies.

Two texts are equal if they agree in SHA-256, in an independent 64-bit hash and in
length after white space is removed.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.shared import written

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]"
FAN_IN_BITS = 4
LEVELS = 2
_KEY = ["_digest", "_check", "_length"]


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row for each distinct text: the row that stays and how many rows share it."""
    runs = digests.select(
        (F.spark_partition_id() % (1 << FAN_IN_BITS * LEVELS)).alias("_run"), *_KEY,
        F.struct((-F.col("_chars")).alias("chars"), F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"),
                 F.col("_row").alias("row")).alias("_best"), F.lit(1).cast("long").alias("_size"))
    for _ in range(LEVELS + 1):
        runs = runs.groupBy("_run", *_KEY).agg(F.min("_best").alias("_best"), F.sum("_size").alias("_size"))
        runs = runs.withColumn("_run", F.shiftright("_run", FAN_IN_BITS))
    return runs.drop("_run")


def mark_duplicates(documents: DataFrame, carry: list[str] | None = None, text: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """The columns `carry` (all by default) and a struct column `duplicate` for every row.

    `duplicate` holds `keep_id` (the id of the row that stays: the longest original text,
    then the smallest id, then the first row), `group_size`, `kept` and `text_sha256`.
    Exactly one row of each group is kept, also if rows or ids repeat or ids are null.
    An input column named `duplicate` is replaced.
    """
    carried = [c for c in (carry or documents.columns) if c != "duplicate"]
    plain = normalised(F.col(text))
    rows = written(documents.select(
        F.struct(*carried).alias("_carried"), F.col(id_column).alias("_id"), F.monotonically_increasing_id().alias("_row"),
        F.unhex(F.sha2(plain, 256)).alias("_digest"), F.xxhash64(plain).alias("_check"),
        F.octet_length(plain).alias("_length"), F.coalesce(F.length(text), F.lit(0)).alias("_chars")), "digests")
    best = merge_runs(rows)
    return rows.join(best, _KEY).select("_carried.*", F.struct(
        F.col("_best.id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_best.row")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256")).alias("duplicate"))
