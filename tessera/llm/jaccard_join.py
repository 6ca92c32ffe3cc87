"""Texts with a high Jaccard similarity of word n-grams, by the chosen-path method.

Each set of n-grams is summed up in a sketch, whose entries agree between two sets as
often as the sets overlap.  From a common start, each set chooses an entry and moves on
to the bucket named by its value; two similar sets are likely to choose one they
share.  Sets in a large bucket choose again, and small buckets compare all their
sketches.  Independent runs are repeated until the target recall is reached: by default a
pair at the threshold is missed about once in ten thousand times.  Sets that may be alike
are then compared exactly.

Equal sets are joined once, whatever their number.  A large group of different but
similar sets is compared in blocks spread over tasks, and only counts and one link per
set leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.components import components
from tessera.llm.shared import bounded_batches, written
from tessera.llm.text_arrays import flat, lower_ascii, mix, slices, span_hashes, word_spans

ENTRIES = 128
#: Sets compared with each other in one task.
BLOCK = 1024
#: How far a sketch may underrate two sets at the threshold: more than four standard deviations.
SKETCH_SLACK = 0.16

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[48:58] = _WORD_BYTE[65:91] = _WORD_BYTE[97:123] = True
_WORD_BYTE[128:] = True


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and the offsets of the texts in them.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  A
    text with fewer than n words has them all as its only gram; one without words has none.
    """
    data, offsets = flat(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTE)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    last = np.repeat(first[1:], count)
    at = np.arange(len(words))
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        there = at + k < last
        grams[there] = grams[there] * np.uint64(0x9E3779B97F4A7C15) + words[(at + k)[there]] + np.uint64(k + 1)
    use = (at + n <= last) | (at == np.repeat(first[:-1], count)) & (np.repeat(count, count) < n)
    grams, row = mix(grams[use]), np.repeat(np.arange(len(texts)), count)[use]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def sketches(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, its smallest hash in each of ENTRIES equal ranges (low 32 bits; 0 if it has none)."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    entry = (grams >> np.uint64(57)).astype(np.int64)
    cell = row * ENTRIES + entry
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    out = np.zeros((len(offsets) - 1) * ENTRIES, np.uint32)
    out[cell[first]] = np.maximum(grams[first].astype(np.uint32), 1)
    return out.reshape(-1, ENTRIES)


def runs_needed(recall: float, threshold: float, depth: int) -> int:
    """How many runs find a pair at the threshold with the chance `recall`, even if all of
    its buckets are split `depth` times: a run finds it if every entry chosen agrees."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** (depth + 1)))


def next_buckets(sketch: np.ndarray, path: np.ndarray) -> np.ndarray:
    """The bucket that each set moves on to from the buckets `path`, by the value of one of its entries.

    The bucket alone puts the entries in order and a set takes its first, so two sets choose
    an entry they share about as often as they overlap.
    """
    draw = mix(path.astype(np.uint64)[:, None] + np.arange(1, ENTRIES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row, entry = np.arange(len(sketch)), np.where(sketch > 0, draw, np.uint64(2 ** 64 - 1)).argmin(1)
    return mix(draw[row, entry] ^ mix(sketch[row, entry].astype(np.uint64))).view(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected to."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        now = np.where(linked, label, len(label)).min(1)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def _in_blocks(rows: DataFrame, group: str, member: str) -> DataFrame:
    """`rows` with `cell`: all pairs of a group's members meet in some cell of at most 2 BLOCK rows.

    Groups of one are left out.  `half` is 0 or 1 in a cell that pairs two blocks, and null within a block.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (rows.join(sizes, group).withColumn("_blocks", blocks).withColumn("_mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("cell", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .withColumn("half", F.when(F.col("_mine") != F.col("_other"), (F.col("_mine") > F.col("_other")).cast("int")))
            .drop("_n", "_blocks", "_mine", "_other"))


def _by_cell(rows: DataFrame, columns: list[str], work: Callable[[list[np.ndarray]], tuple | None], schema: str) -> DataFrame:
    """Run `work` on the columns of each cell; cells stream by in sorted partitions."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            if not len(cells):
                continue
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut or held and held[-1].column(0)[-1].as_py() != cells[0]:
                yield from cells_of([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        yield from cells_of(held)

    def cells_of(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        cells = table.column(0).to_numpy()
        values = [table.column(c).to_numpy() for c in range(1, table.num_columns)]
        edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1 if len(cells) else [])) if len(cells) else np.zeros(0, int)
        found = [work([v[a:b] for v in values]) for a, b in zip(edges, [*edges[1:], len(cells)]) if b - a > 1]
        found = [f for f in found if f is not None]
        if found:
            yield pa.RecordBatch.from_pydict({n: np.concatenate(c) for n, c in zip(names, zip(*found))})

    return (rows.select("cell", *columns).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema))


def candidate_links(sets: DataFrame, threshold: float, runs: int, depth: int) -> DataFrame:
    """Links `a`, `b` between the `key`s of sets whose sketches look alike enough."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in range(1, runs + 1):
                yield step(batch, np.full(len(batch), run))

    def onward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield step(batch, batch.column(2).to_numpy())

    def step(batch: pa.RecordBatch, path: np.ndarray) -> pa.RecordBatch:
        sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, ENTRIES)
        return pa.RecordBatch.from_pydict({"key": batch.column(0), "bucket": next_buckets(sketch, path)})

    known = sets.select("key", "sketch")
    buckets = written(known.mapInArrow(start, "key long, bucket long"), "buckets")
    small = []
    for _ in range(depth):
        sizes = buckets.groupBy("bucket").count().filter("count > 1")
        small.append(buckets.join(sizes.filter(F.col("count") <= BLOCK), "bucket", "left_semi"))
        large = buckets.join(sizes.filter(F.col("count") > BLOCK), "bucket", "left_semi")
        buckets = written(large.join(known, "key").select("key", "sketch", "bucket").mapInArrow(onward, "key long, bucket long"), "buckets")
        if buckets.isEmpty():
            break
    for rest in small[1:]:
        small[0] = small[0].unionByName(rest)
    meeting = _in_blocks(small[0].unionByName(buckets), "bucket", "key")

    def compare(columns: list[np.ndarray]) -> tuple | None:
        key, sketch = columns
        bytes_ = np.frombuffer(b"".join(sketch), np.uint32).reshape(-1, ENTRIES)
        linked = np.zeros((len(key), len(key)), bool)
        for k in range(len(key)):
            either = ((bytes_ > 0) | (bytes_[k] > 0)).sum(1)
            linked[k] = ((bytes_ == bytes_[k]) & (bytes_ > 0)).sum(1) >= (threshold - SKETCH_SLACK) * either
        root = _roots(linked)
        use = root != np.arange(len(root))
        return (key[root[use]], key[use]) if use.any() else None

    return _by_cell(meeting.join(known, "key"), ["key", "sketch"], compare, "a long, b long").distinct()


def _overlaps(grams: list[bytes]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(grams)), [len(g) // 4 for g in grams])
    _, token, times = np.unique(np.frombuffer(b"".join(grams), "<u4"), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    out = np.zeros((len(grams), len(grams)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [low, low + 4096])
        has = np.zeros((len(grams), min(4096, int(token[-1]) + 1 - low)), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        out += has @ has.T
    return out


def exact_links(sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each candidate group: `key`, its number of `links` in a block, and a `root` it is linked to there."""
    members = groups.select(F.col("node").alias("key"), F.col("root").alias("group")).unionByName(
        groups.select(F.col("root").alias("key"), F.col("root").alias("group")).distinct())
    rows = _in_blocks(members, "group", "key").join(sets.select("key", "grams"), "key").withColumn("half", F.coalesce("half", F.lit(2)))

    def compare(columns: list[np.ndarray]) -> tuple:
        key, half, grams = columns
        size = np.array([len(g) // 4 for g in grams])
        common = _overlaps(list(grams))
        linked = common >= threshold * (size[:, None] + size - common) - 1e-6
        np.fill_diagonal(linked, False)
        if half[0] != 2:
            linked &= half[:, None] != half
        return key, linked.sum(1), key[_roots(linked)]

    return _by_cell(rows, ["key", "half", "grams"], compare, "key long, links long, root long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: Column | str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.9999, depth: int = 2) -> DataFrame:
    """One row for each row of `documents`: its id, `class_id`, `n_links` and `n_copies`.

    `class_id` is the smallest id among the texts connected by links of at least
    `threshold`; `n_links` counts the different texts it is linked to itself, `n_copies` the
    other rows with the same n-grams.  Texts without words are alone in their class.
    As many runs are made as a pair at the threshold needs to be found with the chance `recall`.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                grams, offsets = gram_sets(part, n)
                sketch, size = sketches(grams, offsets), np.diff(offsets)
                sums = np.zeros(len(grams) + 1, np.uint64)
                np.cumsum(mix(grams), out=sums[1:])
                key = mix(np.diff(sums[offsets]) + size.astype(np.uint64)).view(np.int64)
                short = grams.astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)), pa.array(key, pa.int64(), mask=size == 0),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                    pa.array([short[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())], ["id", "key", "sketch", "grams"])

    bounded_batches(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), (F.col(text) if isinstance(text, str) else text).cast("string").alias("text"))
    rows = written(texts.mapInArrow(describe, f"id {kind}, key long, sketch binary, grams binary"), "sets")
    copies = rows.filter("key is not null").groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    sets = rows.filter("key is not null").dropDuplicates(["key"])
    groups = components(candidate_links(sets.select("key", "sketch"), threshold, runs_needed(recall, threshold, depth), depth))
    links = written(exact_links(sets.select("key", "grams"), groups, threshold), "links")
    roots = components(links.select(F.col("root").alias("a"), F.col("key").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    texts = (copies.join(counts, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    return rows.select("id", "key").join(texts.join(classes, "root"), "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"))
