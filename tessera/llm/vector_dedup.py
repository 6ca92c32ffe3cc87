"""Near copies among embedding vectors, by spherical k-means cells and blocked products.

Equal vectors are joined first.  K-means on the unit sphere then deals the others into
cells; a vector also visits every cell whose border is so near that a vector linked to
it may live there.  Each cell compares the vectors at home in it with all that are in
it, as products of blocks, so that a link is counted once at each of its ends.  Blocks
return counts and one link per vector, never pairs, and a large cell is many blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from tessera.llm.components import components
from tessera.llm.shared import written

#: Vectors on each side of a block, and how many of them are multiplied at a time.
BLOCK = 2048
STRIP = 256


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equally many numbers as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def join_classes(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Put `a[k]` and `b[k]` into one class for every k; `label` names each node's class by a node of it."""
    while (label[a] != label[b]).any():
        low, left, right = np.minimum(label[a], label[b]), label[a], label[b]
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        while (label != label[label]).any():
            label = label[label]
    return label


def fit_cells(vectors: DataFrame, count: int, cells: int, rows_per_cell: int, seed: int) -> np.ndarray:
    """Centres of `cells` cells on the unit sphere, fitted to about `rows_per_cell` random vectors a cell."""
    share = min(1.0, rows_per_cell * cells / count)
    sample = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(
        sample.sample(fraction=share, seed=seed) if share < 1 else sample)
    centres = np.array(model.clusterCenters())
    length = np.sqrt((centres ** 2).sum(1))
    return centres[length > 0] / length[length > 0, None]


def cells_of(vectors: DataFrame, centres: np.ndarray, threshold: float, reach: float) -> DataFrame:
    """`key`, `cell` and `home` for every cell a vector is in: its nearest, and those with a border within reach.

    Seen from the border between two cells, a linked vector lies at most
    sin(arccos(threshold)) away; as the difference has no preferred direction, that is
    spread over all dimensions, and `reach` standard deviations of it are allowed for.
    """
    size = centres.shape[1]
    margin = math.sqrt(1 - threshold ** 2) * min(1.0, reach / math.sqrt(max(size - 1, 1)))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        centres = shared.value
        strip = max(1, (1 << 22) // len(centres))
        for batch in batches:
            for at in range(0, len(batch), strip):
                part = batch.slice(at, strip)
                near = unit_vectors(part.column(1)) @ centres.T
                home = near.argmax(1)
                apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                row, cell = np.nonzero(near.max(1)[:, None] - near <= margin * apart + 1e-9)
                yield pa.RecordBatch.from_pydict({
                    "key": part.column(0).to_numpy()[row], "cell": cell.astype(np.int32), "home": cell == home[row]})

    fitting = vectors.filter(F.size("vector") == size).select("key", "vector").mapInArrow(place, "key long, cell int, home boolean")
    others = vectors.filter(F.size("vector") != size).select("key", F.lit(0).alias("cell"), F.lit(True).alias("home"))
    return fitting.unionByName(others)


def block_links(vectors: DataFrame, places: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors of each cell: `key`, the `links` found for it in a block, and a `root` it is connected to there."""
    rows = vectors.select("key", "part", "copies", "vector").join(places, "key")
    sizes = (vectors.select("key", "part").join(places, "key").groupBy("part", "cell")
             .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    mine, every = F.pmod("key", "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    spots = F.transform(every, lambda other: F.struct(mine.alias("a"), other.alias("b"), F.lit(True).alias("first")))
    visits = F.transform(every, lambda other: F.struct(other.alias("a"), mine.alias("b"), F.lit(False).alias("first")))
    dealt = (rows.join(sizes, ["part", "cell"])
             .select("part", "cell", "key", "copies", "vector", F.inline(F.when(F.col("home"), F.concat(spots, visits)).otherwise(visits))))

    def compare(block: pa.Table) -> pa.Table:
        first = block.column("first").to_numpy()
        left, right = block.filter(pa.array(first)), block.filter(pa.array(~first))
        if not len(left) or not len(right):
            return pa.table({"key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        a, b = unit_vectors(left.column("vector")), unit_vectors(right.column("vector"))
        a_key, b_key, copies = left.column("key").to_numpy(), right.column("key").to_numpy(), right.column("copies").to_numpy()
        keys, node = np.unique(np.concatenate([a_key, b_key]), return_inverse=True)
        a_node, b_node = node[:len(a)], node[len(a):]
        label, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for at in range(0, len(a), STRIP):
            linked = (a[at:at + STRIP] @ b.T >= threshold) & (a_key[at:at + STRIP, None] != b_key)
            links[a_node[at:at + STRIP]] = linked @ copies
            row, column = np.nonzero(linked)
            label = join_classes(label, a_node[at + row], b_node[column])
        found = (links > 0) | (label != np.arange(len(keys)))
        return pa.table({"key": keys[found], "links": links[found], "root": keys[label[found]]})

    return dealt.groupBy("part", "cell", "a", "b").applyInArrow(compare, "key long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", group: str = "label",
                           threshold: float = 0.98, rows_per_cell: int = 50, reach: float = 4.0, seed: int = 5) -> DataFrame:
    """One row per vector: its id, `n_links`, `component_id` and `kept`.

    Vectors of the same `group` value and length are linked if their cosine is `threshold`
    or more.  `n_links` counts the other rows linked to a row, equal vectors included;
    `component_id` is the smallest id reachable over links, and the row with that id is
    kept.  A vector stands alone if it or its group is null, if it is empty or zero, or if
    it holds a null or a number that isn't finite.  Rows that repeat an id are kept alike.

    There are about as many cells as the square root of the number of different vectors,
    fitted to `rows_per_cell` random vectors each; all vectors are then compared.
    """
    usable = (F.col(group).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    content = [F.col(group), F.col(vector)]
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector"),
        F.when(usable, F.struct(F.xxhash64(*content).alias("x"), F.xxhash64(F.lit(seed), *content).alias("y"))).alias("digest"),
        F.xxhash64(F.col(group), F.size(vector)).alias("part"))
    distinct = written(
        rows.filter("digest is not null").groupBy("digest").agg(
            F.min("id").alias("least"), F.count("*").alias("copies"), F.any_value("part").alias("part"), F.any_value("vector").alias("vector"))
        .withColumn("key", F.xxhash64(F.monotonically_increasing_id())), "vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("count")).orderBy(F.desc("count"), "size").first()
    ids = rows.select("id", "digest")
    if sizes is None:
        return ids.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    fitted = distinct.filter(F.size("vector") == sizes["size"])
    centres = fit_cells(fitted, sizes["count"], max(2, round(math.sqrt(sizes["count"]))), rows_per_cell, seed)
    places = written(cells_of(distinct, centres, threshold, reach), "cells")
    links = written(block_links(distinct, places, threshold), "links")
    roots = components(links.select(F.col("root").alias("a"), F.col("key").alias("b"))).withColumnRenamed("node", "key")
    found = (distinct.select("digest", "key", "least", "copies")
             .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(roots, "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    classes = found.groupBy("root").agg(F.min("least").alias("component"))
    known = found.join(classes, "root").select("digest", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (ids.join(known, "digest", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
