"""Text quality by a generalised additive model with pairwise interactions.

A few measures of a text (length, symbols, capitals, repetition, ...) are cut
into bins.  Training visits the measures in turn, each time fitting a shallow
tree to what the others leave unexplained, and adds the tree to that measure's
lookup table; then the strongest pairs of measures get two-way tables the same
way.  A score is the sum of one table entry per measure and pair, so every
decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.shared import bounded_batches
from tessera.llm.text_arrays import flat, lower_ascii, slices, span_hashes, word_spans

MEASURES = ["log_words", "word_length", "capitals", "symbols", "digits", "stops", "distinct_words",
            "repeats_previous", "commonest_word", "line_words"]

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CLASS = np.zeros((256, 5), np.float64)
_CLASS[65:91, 0] = 1                                      # capitals
_CLASS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"-()?"], 1] = 1   # symbols
_CLASS[48:58, 2] = 1                                      # digits
_CLASS[[46, 63], 3] = 1                                   # sentence ends
_CLASS[10, 4] = 1                                         # line ends


def measures(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES for each text; an empty text has zeros."""
    data, offsets = flat(texts)
    n = len(texts)
    starts, ends, first = word_spans(data, offsets, ~_SPACE)
    words = np.diff(first)
    size = np.maximum(np.diff(offsets), 1)
    row = np.repeat(np.arange(n), words)
    hashes = span_hashes(lower_ascii(data), starts, ends)
    order = np.lexsort((hashes, row))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row[order]) != 0) | (np.diff(hashes[order].view(np.int64)) != 0)
    runs = np.diff(np.append(np.flatnonzero(new), len(row)))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, row[order][new], runs)
    same = np.zeros(len(row), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    text_of_byte = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.stack([np.bincount(text_of_byte, _CLASS[:, k][data], n) for k in range(5)], axis=1)
    count = np.maximum(words, 1)
    per_row = lambda flags: np.bincount(row, flags, n) / count
    return np.stack([
        np.log1p(words), np.bincount(row, ends - starts, n) / count, kinds[:, 0] / size, kinds[:, 1] / size,
        kinds[:, 2] / size, kinds[:, 3] / count, per_row(_scatter(order, new)), per_row(same), most / count,
        words / (1 + kinds[:, 4])], axis=1)


def _scatter(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(values), np.float64)
    out[order] = values
    return out


@dataclass(frozen=True)
class QualityModel:
    """Bin edges for each measure, a table for each measure, and tables for pairs."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance that the label is 1."""
        bins = _binned(values, self.edges)
        total = self.base + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for table, (a, b) in zip(self.double, self.pairs, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree with up to `leaves` leaves over ordered bins, as one value for each bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = None
        for a, b in parts:
            if b - a < 2:
                continue
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
            k = int(gains.argmax())
            if best is None or gains[k] > best[0]:
                best = (gains[k], (a, b), a + k + 1)
        if best is None or best[0] <= 1e-9:
            break
        _, (a, b), cut = best
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _step_pair(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree with one cut along the rows and one cut along the columns of each side, and its gain."""
    top_g, top_h = g.cumsum(0)[:-1], h.cumsum(0)[:-1]
    sides = []
    for side_g, side_h in ((top_g, top_h), (g.sum(0) - top_g, h.sum(0) - top_h)):
        left_g, left_h = side_g.cumsum(1), side_h.cumsum(1)
        gains = _gain(left_g, left_h) + _gain(left_g[:, -1:] - left_g, left_h[:, -1:] - left_h)
        cut = gains.argmax(1)
        sides.append((gains.max(1), cut, left_g, left_h))
    total = sides[0][0] + sides[1][0]
    row = int(total.argmax())
    out = np.zeros_like(g)
    for (_, cut, left_g, left_h), rows in zip(sides, (slice(0, row + 1), slice(row + 1, None)), strict=True):
        c = cut[row]
        out[rows, :c + 1] = left_g[row, c] / (left_h[row, c] + 1.0)
        out[rows, c + 1:] = (left_g[row, -1] - left_g[row, c]) / (left_h[row, -1] - left_h[row, c] + 1.0)
    return float(total[row] - _gain(g.sum(), h.sum())), out


def boost(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1,
          pairs: int = 6, pair_rounds: int = 60) -> QualityModel:
    """Fit the tables to rows of measures and 0/1 labels."""
    n, m = values.shape
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
             for k in range(m)]
    at = _binned(values, edges)
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    logit, single = np.full(n, base), np.zeros((m, bins))

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return labels - p, p * (1 - p)

    for _ in range(rounds if n else 0):
        for k in range(m):
            r, w = residual()
            step = rate * _step(np.bincount(at[:, k], r, bins), np.bincount(at[:, k], w, bins))
            single[k] += step
            logit += step[at[:, k]]
    cell = {(a, b): at[:, a] * bins + at[:, b] for a, b in combinations(range(m), 2)}
    grid = lambda x, pair: np.bincount(cell[pair], x, bins * bins).reshape(bins, bins)
    r, w = residual()
    chosen = sorted(cell, key=lambda p: -_step_pair(grid(r, p), grid(w, p))[0])[:pairs] if n else []
    double = np.zeros((len(chosen), bins, bins))
    for _ in range(pair_rounds):
        for k, pair in enumerate(chosen):
            r, w = residual()
            step = rate * _step_pair(grid(r, pair), grid(w, pair))[1]
            double[k] += step
            logit += step.ravel()[cell[pair]]
    return QualityModel(edges, base, single, chosen, double)


def fit_quality_model(sample: DataFrame) -> QualityModel:
    """Learn from the columns `text` and `label` (0 or 1) of a bounded sample.

    The measures are taken in the tasks; only they and the labels come to the driver.
    """
    bounded_batches(sample.sparkSession)
    rows = sample.select(_measured("text").alias("m"), F.col("label").cast("double").alias("label")).toPandas()
    values = np.array(rows["m"].tolist(), np.float64).reshape(-1, len(MEASURES))
    order = np.lexsort((*values.T, rows["label"].to_numpy()))
    return boost(values[order], rows["label"].to_numpy(np.float64)[order])


@F.arrow_udf(ArrayType(DoubleType()))
def _measured(texts: pa.Array) -> pa.Array:
    rows = [v for _, part in slices(texts) for v in measures(part)]
    return pa.array(rows, pa.list_(pa.float64()))


def quality_of(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The chance (0 to 1) that a text is good; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(measures(part)) for _, part in slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return score(text)
