"""A hierarchical Pitman-Yor language model and the texts' probabilities under it.

Words are customers that sit down in restaurants.  Each preceding word is a context
with a restaurant of its own; all contexts share a parent, which gets one customer for
each table below it.  Words outside the frequent ones first come as the dish "rare" and
are then seated in one of many rooms, chosen by the word's hash, whose parent gives the
same chance to every word seen in training and to one unseen word.  Gibbs sweeps reseat
the customers, and predictions are averaged over several seatings.

Counts cover all training texts.  The few most frequent contexts, which hold a large
share of all words, are counted in a table of fixed size that is broadcast.  All other
contexts are dealt to rooms by their hash.  Both kinds of rooms grow in number with the
corpus and are worked on side by side, so neither the vocabulary nor the word pairs
meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.shared import bounded_batches, shuffles_freed, written
from tessera.llm.text_arrays import flat, lower_ascii, slices, span_hashes, word_spans

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
STRENGTH = 1.0


def discount_of(counts: np.ndarray) -> float:
    """The usual estimate from how many dishes were ordered once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def reseat(counts: np.ndarray, openness: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers anew.

    `openness` is the weight of a new table for the dish.  The first customers come one
    by one, later ones in groups of a quarter of those already seated.
    """
    tables = np.minimum(counts, 1).astype(np.int64)
    at, seated = np.flatnonzero(counts > 1), 1
    while len(at):
        group = np.minimum(max(1, seated // 4) if seated >= 16 else 1, counts[at] - seated)
        new = openness[at]
        chance = new / (new + np.maximum(seated + (group - 1) / 2 - discount * tables[at], 1e-9))
        tables[at] += rng.binomial(group, chance)
        seated += max(1, seated // 4) if seated >= 16 else 1
        at = at[counts[at] > seated]
    return tables


def predict(counts: np.ndarray, tables: np.ndarray, parent: np.ndarray, discount: float) -> np.ndarray:
    """Chances of all dishes (last axis) in each restaurant."""
    total, opened = counts.sum(-1, keepdims=True), tables.sum(-1, keepdims=True)
    return (np.maximum(counts - discount * tables, 0) + (STRENGTH + discount * opened) * parent) / (STRENGTH + total)


def averaged_predictions(counts: np.ndarray, burn_in: int = 3, samples: int = 5, seed: int = 11, beside: np.ndarray | int = 0) -> np.ndarray:
    """Gibbs sampling of restaurants whose contexts are all axes but the last.

    The parent of a context lacks its first axis; the last parent is uniform.  `beside`
    has the first parent's customers from contexts that are seated elsewhere.
    """
    rng, depth, uniform = np.random.default_rng(seed), counts.ndim, np.full(counts.shape[-1], 1 / counts.shape[-1])
    orders, tables = [counts], []
    for _ in range(depth):
        tables.append(np.minimum(orders[-1], 1))
        orders.append(tables[-1].sum(0) + (beside if len(tables) == 1 else 0) if tables[-1].ndim > 1 else tables[-1])
    discounts = [discount_of(c) for c in orders[:depth]]
    total = np.zeros(counts.shape)
    for sweep in range(burn_in + samples):
        parents = [uniform]
        for k in reversed(range(depth)):
            parents.append(predict(orders[k], tables[k], parents[-1], discounts[k]))
        for k in range(depth):
            weight = (STRENGTH + discounts[k] * tables[k].sum(-1, keepdims=True)) * parents[depth - 1 - k]
            tables[k] = reseat(orders[k].ravel(), np.broadcast_to(weight, orders[k].shape).ravel(), discounts[k], rng).reshape(orders[k].shape)
            if k + 1 < depth:
                orders[k + 1] = tables[k].sum(0) + (0 if k else beside)
        if sweep >= burn_in:
            below = uniform
            for k in reversed(range(depth)):
                below = predict(orders[k], tables[k], below, discounts[k])
            total += below
    return total / samples


def seat_contexts(context: np.ndarray, dish: np.ndarray, train: np.ndarray, parent: np.ndarray,
                  samples: int, burn_in: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Gibbs sampling of the contexts in a room, whose tokens are given one by one.

    Returns each token's chance in its context, and how many tables each dish has in the last seating.
    """
    pairs, at = np.unique(context.astype(np.uint64) << np.uint64(32) | dish.astype(np.uint64), return_inverse=True)
    counts = np.bincount(at, train, len(pairs)).astype(np.int64)
    dishes = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.cumsum(np.diff(pairs >> np.uint64(32), prepend=pairs[:1] >> np.uint64(32)) > 0)
    below, customers = parent[dishes], np.bincount(owner, counts)[owner]
    discount, rng = discount_of(counts), np.random.default_rng(int(pairs[0] >> np.uint64(32)))
    tables, total = np.minimum(counts, 1), np.zeros(len(pairs))
    openness = lambda: (STRENGTH + discount * np.bincount(owner, tables)[owner]) * below
    for sweep in range(burn_in + samples):
        tables = reseat(counts, openness(), discount, rng)
        if sweep >= burn_in:
            total += (np.maximum(counts - discount * tables, 0) + openness()) / (STRENGTH + customers)
    return (total / samples)[at], np.bincount(dishes, tables, len(parent)).astype(np.int64)


@dataclass(frozen=True)
class Symbols:
    """Frequent words by hash, and the most frequent contexts among them; context 0 stands for all others.

    Symbols are 0 to len(words) - 1, then "rare", then the end of a text.
    """

    words: np.ndarray
    slots: np.ndarray
    context: np.ndarray

    @property
    def rare(self) -> int:
        return len(self.words)

    @property
    def contexts(self) -> int:
        return int(self.context.max()) + 2


def choose_symbols(texts: DataFrame, frequent: int, contexts: int) -> Symbols:
    """The words that are most frequent in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                data, offsets = flat(part)
                data = lower_ascii(data)
                words, n = np.unique(span_hashes(data, *word_spans(data, offsets, _WORD_BYTE)[:2]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    counts = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with shuffles_freed(texts.sparkSession):
        found = counts.filter("n > 1").orderBy(F.desc("n"), "word").limit(frequent).collect()
    words = np.array([r["word"] for r in found], np.int64).view(np.uint64)
    _, first = np.unique(words >> np.uint64(44), return_index=True)
    words = words[np.sort(first)]
    slots = np.full(1 << 20, len(words), np.int32)
    slots[(words >> np.uint64(44)).astype(np.int64)] = np.arange(len(words))
    context = np.zeros(len(words) + 2, np.int64)
    context[:min(contexts, len(words))] = np.arange(1, min(contexts, len(words)) + 1)
    return Symbols(words, slots, context)


@dataclass
class Tokens:
    """The tokens of a slice of texts: symbols, contexts, preceding words' hashes, texts, and hashes of rare words."""

    symbol: np.ndarray
    context: np.ndarray
    before: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def tokenise(texts: pa.Array, symbols: Symbols) -> Tokens:
    """The words of each text and its end."""
    data, offsets = flat(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD_BYTE)
    hashes = span_hashes(data, starts, ends)
    slot = symbols.slots[(hashes >> np.uint64(44)).astype(np.int64)]
    known = np.append(symbols.words, np.uint64(0))[slot] == hashes
    words = np.where(known & (slot < symbols.rare), slot, symbols.rare)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    symbol = np.insert(words, first[1:], symbols.rare + 1)
    text = np.insert(text, first[1:], np.arange(len(texts)))
    context = np.empty(len(symbol), np.int64)
    context[1:] = symbols.context[symbol[:-1]]
    context[first[:-1] + np.arange(len(texts))] = symbols.contexts - 1
    before = np.zeros(len(symbol), np.uint64)
    before[1:] = np.insert(hashes, first[1:], np.uint64(0))[:-1]
    return Tokens(symbol, context, before, text, hashes[words == symbols.rare])


def _count_all(train: DataFrame, symbols: Symbols) -> np.ndarray:
    """How often each symbol follows each context."""
    width, size = symbols.rare + 2, (symbols.rare + 2) * symbols.contexts
    shared = train.sparkSession.sparkContext.broadcast(symbols)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                found = tokenise(part, shared.value)
                total += np.bincount(found.context * width + found.symbol, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[seen]})

    rows = train.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size, np.int64)
    total[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total.reshape(symbols.contexts, width)


def _room_scores(hashes: np.ndarray, train: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """For each rare word of a room: its training count and log10 chance; then the room's words and customers."""
    distinct, word = np.unique(hashes, return_inverse=True)
    counts = np.bincount(word, train, len(distinct)).astype(np.int64)
    parent = np.full(len(distinct), 1 / (np.count_nonzero(counts) + 1))
    discount, rng = discount_of(counts), np.random.default_rng(int(hashes.min() % np.uint64(1 << 31)))
    tables, total = np.minimum(counts, 1), np.zeros(len(distinct))
    for _ in range(samples):
        tables = reseat(counts, (STRENGTH + discount * tables.sum()) * parent, discount, rng)
        total += predict(counts, tables, parent, discount)
    return counts[word], np.log10(total / samples)[word], np.count_nonzero(counts), int(counts.sum())


def score_texts(documents: DataFrame, held_out: str = "held_out", frequent: int = 16_384, contexts: int = 63,
                samples: int = 5, room_tokens: int = 1_000_000) -> DataFrame:
    """Learn from the rows where `held_out` is false and score all rows.

    Returns `doc_id`, the held-out flag, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability with add-one word counts) and `score`
    (log10 probability under the model; perplexity is 10 ** (-score / n_tokens)).  Null
    texts are empty and consist of the end alone; repeated rows are scored each.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    documents = documents.select("doc_id", F.col(held_out).alias("held_out"), F.col("text").cast("string").alias("text"))
    train = documents.filter("not held_out")
    symbols = choose_symbols(train, frequent, contexts)
    counts = _count_all(train, symbols)
    rare_tokens = int(counts[:, symbols.rare].sum())
    rooms = 8 + rare_tokens // room_tokens
    known = counts.sum(0)
    context_rooms = 8 + int(counts[0].sum()) // room_tokens
    tables = spark.sparkContext.broadcast((symbols, known))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, known = tables.value
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, part in slices(batch.column(2)):
                found, n = tokenise(part, symbols), len(part)
                held = np.array(batch.column(1).slice(at, n).to_pylist(), bool)
                common = found.symbol != symbols.rare
                seen = known[found.symbol] * common
                sums = lambda x: np.bincount(found.text, x, n)
                text = found.text[~common]
                room = (found.hashes % np.uint64(rooms)).astype(np.int64)
                order = np.argsort(room, kind="stable")
                cuts = np.searchsorted(room[order], np.arange(rooms + 1))
                flagged = (found.text + 32768 * ~held[found.text]).astype("<u2")
                pack = lambda r, i, words: {"part": number, "room": r, "words": words.tobytes(), "dishes": found.symbol[i].astype("<u2").tobytes(),
                                            "learned": np.packbits(flagged[i] >= 32768).tobytes(), "text": flagged[i].tobytes()}
                own = np.flatnonzero(found.context)
                rows = [pack(-1, own, found.context[own].astype("<u2")) | {"texts": pa.array(
                    [{"doc_id": d, "held_out": bool(h), "n_tokens": int(t), "n_known": int(k), "base": float(b)}
                     for d, h, t, k, b in zip(batch.column(0).slice(at, n).to_pylist(), held, sums(None), sums(seen > 0),
                                                 sums(np.log10(seen + 1)))]).to_pylist()}]
                others = np.flatnonzero(found.context == 0)
                place = (found.before[others] % np.uint64(context_rooms)).astype(np.int64)
                key = (found.before[others] >> np.uint64(32)).astype("<u4")
                sort = np.lexsort((found.symbol[others], key, place))
                ends = np.searchsorted(place[sort], np.arange(context_rooms + 1))
                for r in range(context_rooms):
                    i = sort[ends[r]:ends[r + 1]]
                    if len(i):
                        new = np.diff(key[i].astype(np.int64), prepend=-1) != 0
                        rows.append(pack(rooms + r, others[i], key[i][new]) | {"starts": np.packbits(new).tobytes()})
                for r in range(rooms):
                    i = order[cuts[r]:cuts[r + 1]]
                    if len(i):
                        rows.append({"part": number, "room": r, "words": found.hashes[i].tobytes(),
                                     "text": (text[i] + 32768 * ~held[text[i]]).astype("<u2").tobytes()})
                number += 1
                yield pa.RecordBatch.from_pylist(rows, schema)

    per_text = f"struct<doc_id: {kind}, held_out: boolean, n_tokens: long, n_known: long, base: double>"
    columns = f"part long, room int, texts array<{per_text}>, words binary, starts binary, dishes binary, learned binary, text binary"
    schema = to_arrow_schema(spark.createDataFrame([], columns).schema)
    seated = written(documents.mapInArrow(seat, columns), "seated", "zstd")

    def joined(rows: pa.Table, column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)

    def bits(rows: pa.Table, column: str) -> list[np.ndarray]:
        """One bit for each dish of every row."""
        sizes = [len(dishes) // 2 for dishes in rows.column("dishes").to_pylist()]
        return [np.unpackbits(np.frombuffer(packed, np.uint8), count=n) for packed, n in zip(rows.column(column).to_pylist(), sizes)]

    def contexts_of(rows: pa.Table) -> np.ndarray:
        """The context of each dish; a row names it only where it changes."""
        return np.concatenate([np.frombuffer(words, "<u4")[np.cumsum(new, dtype=np.int64) - 1]
                               for words, new in zip(rows.column("words").to_pylist(), bits(rows, "starts"))])

    frequencies = (known + 1) / (known.sum() + len(known))

    def count_tables(rows: pa.Table) -> pa.Table:
        learned = np.concatenate(bits(rows, "learned")) > 0
        opened = seat_contexts(contexts_of(rows), joined(rows, "dishes", "<u2"), learned, frequencies, 1)[1]
        return pa.table({"dish": np.flatnonzero(opened), "tables": opened[opened > 0]})

    beside = np.zeros(len(known), np.int64)
    with shuffles_freed(spark):
        opened = (seated.filter(F.col("room") >= rooms).select("room", "words", "starts", "dishes", "learned").groupBy("room")
                  .applyInArrow(count_tables, "dish long, tables long").groupBy("dish").agg(F.sum("tables").alias("tables")).collect())
    for row in opened:
        beside[row["dish"]] = row["tables"]
    counts[0] = 0  # An empty restaurant predicts what its parent does.
    chances = spark.sparkContext.broadcast(averaged_predictions(counts, samples=samples, beside=beside).astype(np.float32))

    def score_room(rows: pa.Table) -> pa.Table:
        text = joined(rows, "text", "<u2")
        if rows.column("room")[0].as_py() >= rooms:
            chance, _ = seat_contexts(contexts_of(rows), joined(rows, "dishes", "<u2"), text >= 32768, chances.value[0].astype(float), samples)
            seen, score, types = np.zeros(len(text)), np.log10(chance), 0
        else:
            seen, score, types, customers = _room_scores(joined(rows, "words", "<u8"), text >= 32768, samples)
            score = score + np.log10((customers + 1) / (rare_tokens + rooms))
        rows = rows.select(["part", "text"]).to_pandas()
        key = np.repeat(np.arange(len(rows)), rows["text"].str.len() // 2) * 32768 + text % 32768
        texts, at = np.unique(key, return_inverse=True)
        sums = lambda x: np.bincount(at, x, len(texts))
        out = pd.DataFrame({"row": texts // 32768, "text": texts % 32768, "known": sums(seen > 0), "base": sums(np.log10(seen + 1)), "score": sums(score)})
        packed = [(int(rows["part"].iloc[r]), types if r == 0 else 0, g["text"].to_numpy("<u2").tobytes(), g["known"].to_numpy("<u4").tobytes(),
                   g["base"].to_numpy("<f8").tobytes(), g["score"].to_numpy("<f8").tobytes()) for r, g in out.groupby("row")]
        return pa.table(dict(zip(["part", "types", "text", "known", "base", "score"], map(list, zip(*packed)))))

    with shuffles_freed(spark):
        scored = written(seated.filter("room >= 0").select("part", "room", "words", "starts", "dishes", "text").groupBy("room")
                         .applyInArrow(score_room, "part long, types long, text binary, known binary, base binary, score binary"), "rooms")
    types = (scored.agg(F.sum("types")).first()[0] or 0) + int(np.count_nonzero(np.delete(known, symbols.rare)))
    total = int(known.sum())

    def add(key: tuple, texts: pa.Table, parts: pa.Table) -> pa.Table:
        out = pd.DataFrame(texts.column("texts")[0].as_py())
        sums = {c: out[c].to_numpy(float) for c in ("n_known", "base")}
        chance = chances.value[joined(texts, "words", "<u2"), joined(texts, "dishes", "<u2")]
        sums["score"] = np.bincount(joined(texts, "text", "<u2") % 32768, np.log10(chance), len(out))
        for row in parts.to_pylist():
            at = np.frombuffer(row["text"], "<u2")
            sums["n_known"][at] += np.frombuffer(row["known"], "<u4")
            sums["base"][at] += np.frombuffer(row["base"], "<f8")
            sums["score"][at] += np.frombuffer(row["score"], "<f8")
        n = out["n_tokens"].to_numpy(np.int64)
        ids = texts.column("texts").combine_chunks().flatten().field("doc_id")
        return pa.table({"doc_id": ids, "held_out": out["held_out"].to_numpy(bool), "n_tokens": n, "n_known": sums["n_known"].astype(np.int64),
                         "train_tokens": np.full(len(n), total), "base_score": sums["base"] - n * np.log10(total + types + 1), "score": sums["score"]})

    return (seated.filter("room < 0").select("part", "texts", "words", "dishes", "text").groupBy("part").cogroup(scored.drop("types").groupBy("part"))
            .applyInArrow(add, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
