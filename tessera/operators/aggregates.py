"""Aggregations: frequencies, profiles, descriptions, exact and approximate
quantiles, histograms and box-plot statistics.

Totals used as denominators are scalar subqueries (one row, evaluated once and
inlined), never a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tessera.operators.relational import range_chunks


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def frequencies(df: DataFrame, col: str | Sequence[str], count: str = "count",
                percentage: str = "percentage") -> DataFrame:
    """Count and percentage per value; NULL values are left out of rows and total."""
    cols = _cols(col)
    counts = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count))
    # The total is summed from the grouped counts: the subquery repeats the
    # same aggregation, whose shuffle Spark reuses instead of rescanning.
    total = counts.select(F.sum(count)).scalar()
    return counts.withColumn(percentage, F.lit(100.0) * F.col(count) / total)


def unpivot_values(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                   value: str = "value", cast: str = "double") -> DataFrame:
    """One (column name, value) row per input row and column, in one scan."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols])))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based rank (n - 1) p.

    Scales past groups that do not fit one task: values are first reduced to
    (group, value, multiplicity), range-partitioned on (group, value) so a large
    group is spread over many sorted chunks, and each chunk learns its offset
    inside the group from a small per-chunk count table.  Only the rows holding
    the wanted ranks are kept and combined per group.  NULL values are ignored;
    groups with no values are absent.
    """
    by = list(by)
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_m")))
    ranged = range_chunks(counted, [*by, value], partitions)
    chunk = Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_upto", F.sum("_m").over(chunk))
    chunk_sizes = local.groupBy("_pid", *by).agg(F.sum("_m").alias("_size"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_sizes.select(
        "_pid", *by,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*by)).alias("_n"))
    # Each distinct value covers the 0-based ranks [_lo, _hi].
    placed = (local.join(offsets, on=["_pid", *by])
              .select(*by, value, "_n",
                      (F.col("_offset") + F.col("_upto") - F.col("_m")).alias("_lo"),
                      (F.col("_offset") + F.col("_upto") - 1).alias("_hi")))
    targets = offsets.select(*by, "_n").distinct()
    wanted = targets.select(*by, "_n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_q"), ((F.col("_n") - 1) * F.lit(float(p))).alias("_pos"))
        for p, name in zip(probs, names)])))
    wanted = wanted.select(*by, "_q", "_pos", F.floor("_pos").cast("long").alias("_r0"),
                           F.ceil("_pos").cast("long").alias("_r1"))
    ranks = wanted.select(*by, "_q", "_pos", F.explode(F.array("_r0", "_r1")).alias("_r")).distinct()
    hit = (ranks.join(placed.drop("_n"), on=by)
           .filter((F.col("_r") >= F.col("_lo")) & (F.col("_r") <= F.col("_hi")))
           .select(*by, "_q", "_r", F.col(value).alias("_v")))
    lo_v = hit.withColumnRenamed("_r", "_r0").withColumnRenamed("_v", "_v0")
    hi_v = hit.withColumnRenamed("_r", "_r1").withColumnRenamed("_v", "_v1")
    q = (wanted.join(lo_v, on=[*by, "_q", "_r0"]).join(hi_v, on=[*by, "_q", "_r1"])
         .select(*by, "_q",
                 (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("_pos") - F.col("_r0"))).alias("_val")))
    return (q.groupBy(*by).pivot("_q", list(names)).agg(F.first("_val"))
            .join(targets.select(*by, F.col("_n").alias("n")), on=by))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from mergeable sketches (rank error about 1/accuracy);
    returned values are actual values of the column."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n")


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    All columns are unpivoted in one scan and described by one grouped
    aggregate; quartiles come from ``exact_quantiles`` or, when
    ``exact=False``, from sketches.
    """
    long = unpivot_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    if exact:
        qs = exact_quantiles(long, ["column_name"], "value", probs, names).drop("n")
    else:
        qs = approx_quantiles(long, ["column_name"], "value", probs, names, accuracy).drop("n")
    names_df = long.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names_df.join(moments, "column_name", "left").join(qs, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def histogram(df: DataFrame, col: str, bins: int = 10, count: str = "count") -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin.

    A single distinct value is widened to [v - 0.5, v + 0.5].  Empty bins give 0.
    The bounds are two scalar subqueries, so the table is scanned for them once
    and the counting is a plain grouped aggregate.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    lo = bounds.select(F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a"))).scalar()
    hi = bounds.select(F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b"))).scalar()
    width = (hi - lo) / bins
    binned = vals.select(F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count))
    edges = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.select("bin", (lo + (F.col("bin") - 1) * width).alias("low"),
                         (lo + F.col("bin") * width).alias("high"))
            .join(counts, "bin", "left")
            .select("bin", "low", "high", F.coalesce(F.col(count), F.lit(0)).cast("long").alias(count)))


def box_stats(df: DataFrame, by: Sequence[str], value: str, exact: bool = True,
              accuracy: int = 10000) -> DataFrame:
    """Quartiles, IQR, whiskers at the last values inside the 1.5 IQR fences,
    and the number of values outside them.  Nothing is removed."""
    by = list(by)
    probs, names = [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    qs = (exact_quantiles(df, by, value, probs, names) if exact
          else approx_quantiles(df, by, value, probs, names, accuracy))
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = (df.filter(F.col(value).isNotNull()).join(qs.select(*by, "q1", "q3", "iqr"), on=by)
              .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr"))
              .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr")))
    whiskers = fenced.groupBy(*by).agg(
        F.min(F.when(F.col(value) >= F.col("_lo"), F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= F.col("_hi"), F.col(value))).alias("upper_whisker"),
        F.count_if((F.col(value) < F.col("_lo")) | (F.col(value) > F.col("_hi"))).alias("outliers"))
    return (qs.join(whiskers, on=by)
            .select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr",
                    "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers")))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count plus type, non-null and null counts of every top-level column.

    One aggregate over the table yields the row count and an array of
    non-null counts; it is exploded and matched by position to the schema's
    names and types (metadata with one row per column).
    """
    fields = df.schema.fields
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.array(*[F.count(F.col(f"`{f.name}`")) for f in fields]).alias("_nn"))
    counts = agg.select("row_count", F.posexplode("_nn").alias("_i", "non_null_count"))
    return (counts.join(F.broadcast(meta), F.col("_i") + 1 == F.col("position"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "position", "data_type",
                    F.col("row_count").cast("long"), F.col("non_null_count").cast("long"),
                    (F.col("row_count") - F.col("non_null_count")).cast("long").alias("null_count")))


def sql_type_name(dtype: DataType) -> str:
    """A type in Spark SQL notation, e.g. ARRAY<STRUCT<id: STRING>>."""
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{sql_type_name(dtype.elementType)}>"
    if isinstance(dtype, MapType):
        return f"MAP<{sql_type_name(dtype.keyType)}, {sql_type_name(dtype.valueType)}>"
    if isinstance(dtype, StructType):
        inner = ", ".join(f"{f.name}: {sql_type_name(f.dataType)}" for f in dtype.fields)
        return f"STRUCT<{inner}>"
    return dtype.simpleString().upper()
