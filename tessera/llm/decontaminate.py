"""Benchmark passages in documents, by a prefix-filtered join of word windows.

Every benchmark item is cut into windows of `window` consecutive words; an item with
fewer words is one window.  A document can only contain a window if it contains the
window's rarest word, so windows are joined to documents on that word alone.  The
word's place gives the only place where the window could begin; there all words are
compared.  Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.shared import small_side, written

#: What stands between words, which are runs of a-z, digits and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Document words that travel together, with the words around them, to the join.
STRETCH = 24


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, GAP), "")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id and the words of each of its distinct windows; items without id or words have none."""
    words = benchmark.filter("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    return words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))),
        lambda at: F.slice("words", at, window))).alias("window")).distinct()


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Each window with its rarest word in the documents and that word's place in it."""
    places = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = small_side(places.select("word").distinct(), 64)
    counts = (documents.select(F.explode(words_of(F.col("text"))).alias("word")).join(vocabulary, "word")
              .groupBy("word").count())
    return (places.join(counts, "word", "left").groupBy("item_id", "window")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "word")).alias("rare"))
            .filter("rare.n > 0").select("item_id", "window", "rare.place", "rare.word"))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Every document's columns and a struct column `passages`.

    `passages` holds `n_words`, `n_hit` (words inside any benchmark window) and `items`
    (the ids of the items found, as sorted strings).  Null and empty texts have no words;
    repeated rows get equal results.  `documents` needs `doc_id` and `text`; an input
    column named `passages` is replaced.
    """
    windows = written(rarest_words(item_windows(benchmark, window), documents), "windows")
    around = window - 1
    keyed = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("words"))
    stretches = keyed.filter("size(words) > 0").select("_id", "_text", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH)),
        lambda at: F.struct(
            at.alias("at"), F.least(at, F.lit(around)).alias("before"),
            F.slice("words", F.greatest(at - around, F.lit(0)) + 1, F.least(at, F.lit(around)) + STRETCH + around).alias("near"))
    )).alias("s"))
    tokens = stretches.select("_id", "_text", "s.at", "s.before", "s.near", F.posexplode(
        F.slice("s.near", F.col("s.before") + 1, F.lit(STRETCH))).alias("step", "word"))
    begin = F.col("before") + F.col("step") - F.col("place")
    found = (tokens.join(small_side(windows, 32 * window + 64), "word")
             .filter((begin >= 0) & (F.slice("near", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")))
             .select("_id", "_text", "item_id", (F.col("at") - F.col("before") + begin).alias("start"), F.size("window").alias("length")))
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda so_far, span: F.struct(
            (so_far.n + F.greatest(span.end - F.greatest(so_far.reach, span.start), F.lit(0))).alias("n"),
            F.greatest(so_far.reach, span.end).alias("reach")), lambda so_far: so_far.n)
    hits = found.groupBy("_id", "_text").agg(covered.alias("_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("_items"))
    rest = documents.select(F.struct(*[c for c in documents.columns if c != "passages"]).alias("_document"),
                            F.size(words_of(F.col("text"))).alias("_words"), F.xxhash64("text").alias("_key"))
    return (rest.join(hits, F.col("_document.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left")
            .select("_document.*", F.struct(
                F.col("_words").cast("long").alias("n_words"), F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("_items", F.array().cast("array<string>")).alias("items")).alias("passages")))


def contaminated(passages: str = "passages") -> Column:
    """Whether benchmark words make up a twentieth of a document or more."""
    hit = F.col(f"{passages}.n_hit")
    return (hit > 0) & (20 * hit >= F.col(f"{passages}.n_words"))
