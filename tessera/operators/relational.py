"""Row selection, deduplication, ranking and key checks.

First-wins and last-wins steps are written as ``min_by``/``max_by`` hash
aggregates rather than ``row_number`` windows: the aggregate combines on the
map side, so a key holding a large share of the rows never lands whole in one
task.  Windows are kept for ranking inside groups that are small by nature
(a league-season, a handful of results).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _order_struct(order_by: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def keep_first(df: DataFrame, keys: str | Sequence[str],
               order_by: Sequence[str | Column]) -> DataFrame:
    """Keep each key's row with the smallest ``order_by`` (a total order)."""
    keys, cols = _cols(keys), df.columns
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order_by)).alias("_row")))
    return picked.select("_row.*")


def keep_last(df: DataFrame, keys: str | Sequence[str],
              order_by: Sequence[str | Column]) -> DataFrame:
    """Keep each key's row with the greatest ``order_by`` (a total order)."""
    keys, cols = _cols(keys), df.columns
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order_by)).alias("_row")))
    return picked.select("_row.*")


def keep_last_at_first_position(df: DataFrame, keys: str | Sequence[str], position: str,
                                first_position: str = "first_position") -> DataFrame:
    """Collapse rows per key: the values of the row with the greatest position
    win, and the key keeps its smallest position as ``first_position``."""
    keys, cols = _cols(keys), df.columns
    return (df.groupBy(*keys)
            .agg(F.min(position).alias(first_position),
                 F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col(position)).alias("_row"))
            .select(*keys, first_position, "_row.*"))


def duplicates(df: DataFrame, keys: str | Sequence[str], row_id: str) -> DataFrame:
    """All rows except each key's first by ``row_id`` (a unique column)."""
    firsts = df.groupBy(*_cols(keys)).agg(F.min(row_id).alias(row_id))
    return df.join(firsts.select(row_id), on=row_id, how="left_anti")


def rank_within(df: DataFrame, by: str | Sequence[str], order_by: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Number rows 1..n inside each group without shared ranks."""
    w = Window.partitionBy(*_cols(by)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first k rows by a total order, numbered 1..k.

    The limit is planned as a per-partition top-k followed by a merge of at
    most k rows per partition, so no task sees more than k rows per input
    partition.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, by: str | Sequence[str], k: int,
                    order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k."""
    ranked = rank_within(df, by, order_by, name)
    return ranked.filter(F.col(name) <= k)


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    keys = parent.select(F.col(pk).alias(fk)).distinct()
    return child.filter(F.col(fk).isNotNull()).join(keys, on=fk, how="left_anti")


def rows_at_extremes(df: DataFrame, col: str, label: str = "which") -> DataFrame:
    """Rows whose ``col`` equals its minimum ('first') or maximum ('last')."""
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    first = df.filter(F.col(col) == lo).withColumn(label, F.lit("first"))
    last = df.filter(F.col(col) == hi).withColumn(label, F.lit("last"))
    return first.unionByName(last)


def first_match(left: DataFrame, catalog: DataFrame, left_keys: Sequence[str],
                catalog_keys: Sequence[str], rank_by: Sequence[str], value: str,
                normalize=F.lower) -> DataFrame:
    """Attach to each left row the best catalog hit on normalised keys.

    The catalog is first reduced to one best row per normalised key with
    ``min_by`` (a map-side-combined aggregate), then joined once, so a song with
    many hits never multiplies the left rows.
    """
    norm = [f"_k{i}" for i in range(len(catalog_keys))]
    best = (catalog
            .select(*[normalize(F.col(k)).alias(n) for k, n in zip(catalog_keys, norm)],
                    F.col(value), *[F.col(r) for r in rank_by])
            .dropna(subset=norm)
            .groupBy(*norm)
            .agg(F.min_by(F.col(value), F.struct(*[F.col(r) for r in rank_by])).alias(value)))
    keyed = left.select("*", *[normalize(F.col(k)).alias(n) for k, n in zip(left_keys, norm)])
    return keyed.join(best, on=norm, how="left").drop(*norm)


def range_chunks(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """The rows in sorted ranges, each with its range's number ``_pid`` and its place ``_local`` (from 1) there.

    Both come from one generated number, whose low 33 bits count a task's rows.  Spark
    samples the boundaries of the ranges anew whenever it plans them, so the numbered
    rows are written once and every later step reads the same ranges.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "ranges")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    return (spark.read.parquet(path).withColumn("_pid", F.shiftright("_place", 33))
            .withColumn("_local", F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_place"))


def running_max(ranged: DataFrame, by: Sequence[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """The greatest ``value`` of a group's rows up to each row, or ``before`` it, as a new column.

    ``ranged`` comes from ``range_chunks``, sorted by the group first.  Each chunk looks
    at its own rows and one value for the chunks before it, so a group of any size is
    spread over tasks.  NULL values are passed over.
    """
    by = list(by)
    rows = ranged.withColumn("_value", value)
    upto = Window.partitionBy("_pid", *by).orderBy("_local").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("_pid", *by).agg(F.max("_value").alias("_value")).select("_pid", *by, F.max("_value").over(earlier).alias("_earlier"))
    return (rows.withColumn("_here", F.max("_value").over(upto)).join(chunks, ["_pid", *by])
            .withColumn(name, F.array_max(F.array("_here", "_earlier"))).drop("_value", "_here", "_earlier"))


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], name: str = "id", start: int | Column = 1,
               partitions: int | None = None) -> DataFrame:
    """Dense, repeatable surrogate keys start, start+1, ... in ``order_by`` order.

    A global ``row_number`` would pull every row into one task.  Instead rows
    are range-partitioned on the (total) order and numbered where they lie, and
    partition offsets come from a table of per-partition counts
    (one row per partition).  ``start`` may be a Column such as a scalar
    subquery (the next free key of an existing table).
    """
    ranged = range_chunks(df, order_by, partitions)
    sizes = ranged.groupBy("_pid").agg(F.max("_local").alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + (start - F.lit(1))).cast("long"))
            .drop("_pid", "_local", "_offset"))


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` plus incoming rows whose key is absent from it.

    Existing rows win; within ``incoming`` duplicate keys must be identical
    copies (or be reduced by the caller with ``keep_first``).
    """
    fresh = incoming.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL UNION: stack by position and drop duplicate rows."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out.distinct()


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str = "") -> DataFrame:
    """One 0/1 column per listed level (NULL counts as no level)."""
    return df.withColumns({f"{prefix}{lvl}": F.col(col).eqNullSafe(F.lit(lvl)).cast("int") for lvl in levels})


def row_number_within(df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its group by a total ``order_by``.

    Same result as ``row_number()`` over a window partitioned by ``by``, but a
    group never has to fit one task: rows are range-partitioned on
    (group, order), numbered per chunk, and each chunk is offset by the sizes
    of the group's earlier chunks (a table of one row per chunk).
    """
    by, order_by = list(by), list(order_by)
    ranged = range_chunks(df, [*by, *order_by], partitions)
    sizes = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *by, (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (ranged.join(offsets, ["_pid", *by])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
