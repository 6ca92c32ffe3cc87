"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed character trigrams.  The
training texts of each language are clustered, since one language holds prose,
lists, headings and mixed pages; a text takes the language of the centroid with
the greatest cosine.  Texts that are no more like it than texts of a language not
learned would be are rejected.

Document frequencies cover all training rows.  Only the clustering works on a
bounded random sample of `sample_per_language` rows for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.shared import bounded_batches
from tessera.llm.text_arrays import flat, slices

BUCKETS = 4096
BANDS = 20
UNKNOWN = "und"

#: Letters in lower case; bytes of other scripts stay, everything else is a gap.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """`centroids` has a row for each cluster, `names` its language; `floors` holds
    for each power-of-two band of trigram counts the least accepted cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]
    floors: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text (rows x BUCKETS)."""
    data, offsets = flat(pc.binary_join_element_wise(
        pa.scalar(" ", pa.large_string()), texts, pa.scalar(" ", pa.large_string()),
        pa.scalar("", pa.large_string())))
    folded = _FOLDED[data].astype(np.uint32)
    code = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    use = (folded[1:-1] != 32) & (row[:-2] == row[2:])
    counts = np.bincount(row[:-2][use] * BUCKETS + bucket[use], minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF vectors; a text without trigrams is the zero vector."""
    out = np.log1p(counts, dtype=np.float32) * weights
    norm = np.sqrt(np.einsum("ij,ij->i", out, out))
    return out / np.maximum(norm, 1e-12)[:, None]


def _bands(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + counts.sum(axis=1)).astype(int), BANDS - 1)


def _document_frequencies(train: DataFrame) -> np.ndarray:
    """Training texts that hold each trigram; the last entry counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                total[:-1] += np.count_nonzero(trigram_counts(texts), axis=0)
                total[-1] += len(texts)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "texts": total})

    rows = (train.select("text").mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect())
    out = np.zeros(BUCKETS + 1, np.int64)
    for row in rows:
        out[row["bucket"]] = row["texts"]
    return out


def _clusters(unit: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """Spherical k-means from evenly spaced starting rows."""
    centres = unit[np.linspace(0, len(unit) - 1, min(k, len(unit))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.stack([unit[nearest == c].sum(axis=0) for c in range(len(centres))])
        norm = np.linalg.norm(sums, axis=1)
        centres = np.where(norm[:, None] > 0, sums / np.maximum(norm, 1e-12)[:, None], centres)
    return centres.astype(np.float32)


def _floors(own: np.ndarray, foreign: np.ndarray) -> np.ndarray:
    """The least accepted cosine of each band: a quarter of the way from what texts reach without
    their own language's centroids to what nearly all reach with them, and clearly below the latter.

    It lies nearer to strange texts, since a good text lost costs more than a strange one
    kept.  Bands without training texts take theirs from the bands beside them.
    """
    def filled(bands: np.ndarray) -> np.ndarray:
        return pd.Series(bands).interpolate(limit_direction="both").fillna(0).to_numpy()

    own, foreign = filled(own), filled(foreign)
    return np.minimum(0.25 * own + 0.75 * foreign, 0.6 * own).astype(np.float32)


def fit_language_model(train: DataFrame, clusters: int = 4, sample_per_language: int = 500,
                       rounds: int = 10, seed: int = 1) -> LanguageModel:
    """Learn from the columns `text` and `lang`; rows where either is null teach nothing.

    Half of each language's sample is compared with centroids of the other half and with
    those of all other languages; the gap between the two sets the rejection.
    """
    bounded_batches(train.sparkSession)
    train = train.select(F.col("text").cast("string").alias("text"),
                         F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in train.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), [],
                             np.zeros(BANDS, np.float32))
    frequencies = _document_frequencies(train)
    weights = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])).astype(np.float32) + np.float32(1)
    sample = train.sampleBy("lang", {k: min(1.0, sample_per_language / n) for k, n in sizes.items()}, seed)

    def described(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.array(rows["text"].sort_values(), pa.large_string())
        counts = np.concatenate([trigram_counts(t) for _, t in slices(texts)])
        return vectors(counts, weights), _bands(counts)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        centres = _clusters(described(rows)[0], clusters, rounds)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tolist() for c in centres]})

    found = sample.groupBy("lang").applyInPandas(fit, "lang string, centre array<float>").collect()
    found.sort(key=lambda r: (r["lang"], r["centre"]))
    names, centroids = [r["lang"] for r in found], np.array([r["centre"] for r in found], np.float32).reshape(-1, BUCKETS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit, band = described(rows)
        others = centroids[np.array(names) != rows["lang"].iloc[0]]
        test = slice(1, None, 2) if len(unit) > 1 else slice(None)
        own = (unit[test] @ _clusters(unit[::2], clusters, rounds).T).max(axis=1)
        foreign = (unit[test] @ others.T).max(axis=1, initial=0)
        bands = np.unique(band[test])
        return pd.DataFrame({"band": bands, "own": [np.quantile(own[band[test] == b], 0.01) for b in bands],
                             "foreign": [np.quantile(foreign[band[test] == b], 0.95) for b in bands]})

    gaps = (sample.groupBy("lang").applyInPandas(compare, "band int, own double, foreign double")
            .groupBy("band").agg(F.min("own").alias("own"), F.max("foreign").alias("foreign")).toPandas()
            .set_index("band").reindex(range(BANDS)))
    return LanguageModel(weights, centroids, names, _floors(gaps["own"].to_numpy(), gaps["foreign"].to_numpy()))


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of `lang`, `score` (the cosine, 0 to 1) and `accepted` for each text.

    Null texts and texts without any letter are `und` with score 0 and not accepted;
    so is every text if the model has seen no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def detect(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array(model.names, dtype=object)
        langs, scores, accepted = [], [], []
        for _, part in slices(texts):
            counts = trigram_counts(part)
            plain = pc.match_substring_regex(part, "[A-Za-z]").to_numpy(zero_copy_only=False)
            lettered = np.array([bool(p) or any(map(str.isalpha, part[i].as_py())) for i, p in enumerate(plain)], bool)
            if not len(names):
                lettered[:] = False
            similar = vectors(counts, model.weights) @ model.centroids.T if len(names) else np.zeros((len(part), 1))
            best = similar.argmax(axis=1)
            score = np.where(lettered, np.clip(similar[np.arange(len(part)), best], 0, 1), 0.0)
            langs += np.where(lettered, names[best] if len(names) else UNKNOWN, UNKNOWN).tolist()
            scores.append(score)
            accepted.append(lettered & (score >= model.floors[_bands(counts)]))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64()),
             pa.array(np.concatenate([*accepted, np.zeros(0, bool)]).astype(bool), pa.bool_())],
            names=["lang", "score", "accepted"])

    return detect(text)
