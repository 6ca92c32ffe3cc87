"""Phrases whose words occur together far more often than chance explains, counted by prefix-free parsing.

Texts are cut into chunks where the words themselves say so, so a passage that occurs
again gives the same chunks again, and a dictionary of different chunks with their
frequencies is much smaller than repetitive texts.  A chunk goes on for the longest
phrase less one word after its own words; a phrase belongs to the chunk that owns its
first word and is counted there once, weighted by the chunk's frequency.

A phrase can only be frequent if its words and word pairs are.  Two passes over the
dictionary mark frequent words and pairs in bitmaps of bounded size, which may let too
much through but never hold back a frequent phrase; the third counts what is left exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.shared import bounded_batches, written
from tessera.llm.text_arrays import flat, lower_ascii, mix, slices, span_hashes, word_spans

#: A chunk ends before about one word in TRIGGER, and after LONGEST words at the latest.
TRIGGER = 24
LONGEST = 256
#: Bytes of chunks counted together, and bits of a bitmap.
WORK_BYTES = 1 << 22
FILTER_BITS = 1 << 27

_SPACE = np.zeros(256, bool)
_SPACE[[9, 32]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of `data`, which may overlap, as an array of texts."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[place]))


def chunks(texts: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The chunks of all texts with one space between words, the words each owns, and its text."""
    data, offsets = flat(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, ~(_SPACE | _BREAK))
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    breaks = np.cumsum(_BREAK[data])[starts]
    piece = np.ones(len(starts), bool)
    piece[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    opens = piece | (span_hashes(data, starts, ends) % np.uint64(TRIGGER) == 0)
    at = np.flatnonzero(opens)
    opens |= (np.arange(len(starts)) - np.repeat(at, np.diff(at, append=len(starts)))) % LONGEST == 0
    at = np.flatnonzero(opens)
    owned = np.diff(at, append=len(starts))
    edges = np.append(np.flatnonzero(piece), len(starts))
    last = np.minimum(at + owned + longest - 1, edges[np.searchsorted(edges, at, side="right")])
    # Words are laid out anew, each followed by one space.
    sizes = ends - starts + 1
    fresh = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(fresh[-1]) + np.repeat(starts - fresh[:-1], sizes)
    spaced = data[np.minimum(place, len(data) - 1)]
    spaced[fresh[1:] - 1] = 32
    return gathered(spaced, fresh[at], fresh[last] - 1), owned, owner[at]


def dictionary(documents: DataFrame, longest: int) -> DataFrame:
    """The different chunks of each language: `lang`, `chunk`, the words it `owned`, and `times`, how often it occurs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                found, owned, owner = chunks(part, longest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)).take(pa.array(owner)), found.cast(pa.string()), pa.array(owned)], ["lang", "chunk", "owned"])

    return (documents.select("lang", "text").mapInArrow(parse, "lang string, chunk string, owned long")
            .groupBy("lang", "chunk", "owned").agg(F.count("*").alias("times")))


class Chunks:
    """Dictionary rows as arrays: every word with its hash, which differs between languages, and its chunk."""

    def __init__(self, table: pa.Table):
        self.lang = table.column("lang").combine_chunks()
        self.times = table.column("times").to_numpy()
        self.data, offsets = flat(table.column("chunk").combine_chunks())
        self.starts, self.ends, first = word_spans(self.data, offsets, ~_SPACE)
        self.chunk = np.repeat(np.arange(len(table)), np.diff(first))
        codes = self.lang.dictionary_encode()
        names, name_offsets = flat(codes.dictionary)
        salt = span_hashes(names, name_offsets[:-1], name_offsets[1:])[codes.indices.to_numpy()]
        self.words = mix(span_hashes(self.data, self.starts, self.ends) ^ salt[self.chunk])
        self.owned = np.arange(len(self.words)) - first[self.chunk] < table.column("owned").to_numpy()[self.chunk]
        self.left = first[self.chunk + 1] - np.arange(len(self.words))

    def pairs(self) -> np.ndarray:
        """The hash of each word and the next; meaningless for the last word of a chunk."""
        return mix(self.words * np.uint64(0x9E3779B97F4A7C15) + np.roll(self.words, -1))


def per_work(rows: DataFrame, work: Callable[[Chunks], pa.Table], schema: str) -> DataFrame:
    """Apply `work` to the dictionary in parts of about WORK_BYTES."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= WORK_BYTES:
                yield from work(Chunks(pa.Table.from_batches(held))).to_batches()
                held = []
        if held:
            yield from work(Chunks(pa.Table.from_batches(held))).to_batches()

    return rows.mapInArrow(run, schema)


def summed(hashes: np.ndarray, times: np.ndarray) -> pa.Table:
    keys, place = np.unique(hashes, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, times)
    return pa.table({"hash": keys.view(np.int64), "times": total})


def frequent(counts: DataFrame, least: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test whether hashes occur `least` times or more, from a bitmap of FILTER_BITS at most; it errs on the side of yes."""
    spark = counts.sparkSession
    kept = written(counts.groupBy("hash").agg(F.sum("times").alias("times")).filter(F.col("times") >= least).select("hash"), "frequent")
    size = min(FILTER_BITS, 1 << max(18, (64 * kept.count()).bit_length()))
    bit = F.pmod("hash", F.lit(size)) + 1  # Spark numbers the bits of its bitmaps from 1
    parts = kept.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    def test(hashes: np.ndarray) -> np.ndarray:
        place = (hashes.view(np.int64) % size).astype(np.int64)
        return (shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    return test


def phrase_counts(parsed: DataFrame, least: int, longest: int) -> DataFrame:
    """`lang`, `phrase`, its number of words `size` and `times` for all phrases of 1 to `longest` words that occur `least` times or more."""
    def words(rows: Chunks) -> pa.Table:
        return summed(rows.words[rows.owned], rows.times[rows.chunk[rows.owned]])

    known_word = frequent(per_work(parsed, words, "hash long, times long"), least)

    def pairs(rows: Chunks) -> pa.Table:
        known = known_word(rows.words)
        use = rows.owned & (rows.left > 1) & known & np.roll(known, -1)
        return summed(rows.pairs()[use], rows.times[rows.chunk[use]])

    known_pair = frequent(per_work(parsed, pairs, "hash long, times long"), least)

    def phrases(rows: Chunks) -> pa.Table:
        alive, known = known_word(rows.words), known_pair(rows.pairs()) & (rows.left > 1)
        known &= alive & np.roll(alive, -1)
        found = []
        for size in range(1, longest + 1):
            at = np.flatnonzero(alive & rows.owned)
            table = pa.table({"lang": rows.lang.take(pa.array(rows.chunk[at])), "phrase": gathered(rows.data, rows.starts[at], rows.ends[at + size - 1]),
                              "size": np.full(len(at), size, np.int32), "times": rows.times[rows.chunk[at]]})
            found.append(table.group_by(["lang", "phrase", "size"]).aggregate([("times", "sum")]).rename_columns(["lang", "phrase", "size", "times"]))
            alive = alive & np.roll(known, 1 - size)
        return pa.concat_tables(found).cast(pa.schema({"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "times": pa.int64()}))

    return (per_work(parsed, phrases, "lang string, phrase string, size int, times long")
            .groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).filter(F.col("times") >= least))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                 top: int = 2000, contained_percent: int = 100) -> DataFrame:
    """The `top` phrases of each language by `score`: lang, rank, phrase, a, l, r, n and score.

    Words are what blanks and tabs separate inside the pieces between punctuation marks and
    line ends, A-Z in lower case.  A phrase of 2 to `longest` words that occurs `a` times,
    `least` or more, is cut in two where its parts occur together least surprisingly: `l`
    and `r` times on their own among `n` words of the language.  `score` is 1000 a n / (l r),
    rounded down.  A phrase is left out if a longer one that holds it occurs at least
    `contained_percent` percent as often.  Ties go to the more frequent, then to the
    smaller phrase.  A null language is `und`, a null text is empty, repeated rows count
    each, and an empty table gives no phrases.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    parsed = written(dictionary(texts, longest), "chunks")
    counts = written(phrase_counts(parsed, least, longest), "phrases")
    total = parsed.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    long_phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = long_phrases.select("lang", "phrase", F.col("times").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    whole = "decimal(38,0)"
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
              .join(F.broadcast(total), "lang")
              .withColumn("score", F.expr(f"(cast(1000 * cast(a as decimal(20,0)) as {whole}) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
              .groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("cut")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: F.array_join(F.slice("words", first, size), " "))))
    inside = long_phrases.filter("size > 2").select("lang", F.explode(spans).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < contained_percent * F.col("cut.a"), F.lit(True)))
            .select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
