"""Importance resampling: draw the documents that look most like a target collection.

Words and word pairs are hashed into buckets.  How much likelier a bucket is in the
target than in the documents gives its gain, and the mean gain of a document's features
its weight.  Weights get Gumbel noise, so that taking the highest scores draws without
replacement in proportion to the weights.  A quantile sketch brackets the lowest score
drawn; counts outside the bracket show whether it holds the cutoff, and only its rows are
sorted to find it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.shared import bounded_batches, written
from tessera.llm.text_arrays import flat, lower_ascii, slices, word_spans
from tessera.operators.relational import assign_ids

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[48:58] = _WORD_BYTE[97:123] = True
_WORD_BYTE[128:] = True

#: Words of more bytes are checksummed one by one.
LONG_WORD = 64


def _checksum_steps() -> np.ndarray:
    """What one more byte does to a CRC-32, for every value of its lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _checksum_steps()


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 of each span's bytes, going on from the checksums `before`."""
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    state = np.broadcast_to(np.uint32(0xFFFFFFFF) ^ np.asarray(before, np.uint32), size.shape)[order]
    by_size = -size[order]
    first = np.searchsorted(by_size, -LONG_WORD)
    for k in range(int(min(size.max(initial=0), LONG_WORD))):
        left = np.searchsorted(by_size, -k)
        byte = data[starts[order[first:left]] + k]
        state[first:left] = _STEPS[(state[first:left] ^ byte) & 255] ^ (state[first:left] >> 8)
    out = np.empty(len(size), np.uint32)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    for at in order[:first]:
        out[at] = zlib.crc32(data[starts[at]:ends[at]], int(np.broadcast_to(before, size.shape)[at]))
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, and the text of each."""
    data, offsets = flat(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTE)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    words = span_checksums(data, starts, ends)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = _STEPS[(~words[pair] ^ 32) & 255] ^ (~words[pair] >> 8) ^ np.uint32(0xFFFFFFFF)
    pairs = span_checksums(data, starts[pair + 1], ends[pair + 1], spaced)
    return np.concatenate([words, pairs]) % np.uint32(buckets), np.concatenate([owner, owner[pair]])


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                found += np.bincount(feature_buckets(part, buckets)[0], minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": used, "count": found[used]})

    total = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toLocalIterator():
        total[row["bucket"]] = row["count"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, one added to every count."""
    sources, targets = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * sources / ((s + 1.0) * targets))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """`id`, `n_features`, `n_words` and `weight` for the rows `id`, `text`."""
    def weigh(batches):
        for batch in batches:
            for at, part in slices(batch.column(1)):
                bucket, owner = feature_buckets(part, len(gains))
                count = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, gains[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(count), pa.array((count + 1) // 2), pa.array(total // np.maximum(count, 1))],
                    ["id", "n_features", "n_words", "weight"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(weigh, f"id {kind}, n_features long, n_words long, weight long")


def with_ranks(rows: DataFrame, total: int, k: int, spread: float = 0.001) -> DataFrame:
    """All `total` rows; the `k` with the highest `score`, ties to the smaller `id`, are numbered by `rank`, which is null in the others.

    The sketch gives two scores that enclose the k-th highest with about `spread` of the
    rows on each side.  If k rows or more lie above this bracket, or fewer than k above and
    in it, it is widened until it holds the cutoff.
    """
    undrawn = F.lit(None).cast("long").alias("rank")
    if not k:
        return rows.select("*", undrawn)
    while True:
        shares = [max(0.0, 1 - k / total - spread), min(1.0, 1 - k / total + spread)]
        low, high = rows.select(F.percentile_approx("score", shares, 10_000)).first()[0]
        above, inside = rows.select(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + inside:
            break
        spread *= 4
    order = [F.desc("score"), F.asc_nulls_last("id")]
    bracket = assign_ids(rows.filter(F.col("score").between(low, high)), order, "rank")
    drawn = rows.filter(F.col("score") > high).unionByName(bracket.filter(F.col("rank") <= k - above).drop("rank"))
    return (assign_ids(drawn, order, "rank").unionByName(bracket.filter(F.col("rank") > k - above).withColumn("rank", undrawn))
            .unionByName(rows.filter(F.col("score") < low).select("*", undrawn)))


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 25,
             min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per document: its id, `n_features`, `weight`, `score` and, if it is drawn, its `rank`.

    `percent` of the documents with at least `min_words` words are drawn, those most like
    the texts of `target` likeliest.  The noise depends on `seed` and the id alone, so the
    draw can be repeated.  A null text has no words and weighs 0; rows that repeat an id
    are scored alike and ranked one after the other; an empty table gives no rows.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets), bucket_counts(target.select(F.col(text).cast("string")), buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = written(with_weights(texts, gains).withColumn("score", F.col("weight") + noise), "weights")
    eligible, rest = scored.filter(F.col("n_words") >= min_words), scored.filter(F.col("n_words") < min_words)
    count = eligible.count()
    ranked = with_ranks(eligible, count, percent * count // 100).unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
