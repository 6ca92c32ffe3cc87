"""Vector copies, resampling and phrases against plain Python, on rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import resampling
from tessera.llm.collocations import collocations
from tessera.llm.resampling import resample, span_checksums, with_ranks
from tessera.llm.vector_dedup import near_duplicate_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def linked_by_hand(rows, threshold):
    """(links, smallest id reachable) of each id."""
    def unit(v):
        return np.array(v, float) / np.sqrt((np.array(v, float) ** 2).sum())

    usable = {i: (label, unit(v)) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    near = {i: {j for j, (lj, vj) in usable.items() if j != i and lj == li and len(vj) == len(vi) and vi @ vj >= threshold} for i, (li, vi) in usable.items()}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, ())), min(seen))
    return out


VECTORS = "vec_id long, embedding array<float>, label int, id string, n_links int"


def test_vector_copies(spark):
    rng = np.random.default_rng(1)
    rows = []
    for group in range(40):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 30)):
            rows.append(((centre + rng.normal(size=16) * rng.choice([0.01, 0.1, 0.2])).tolist(), int(rng.integers(3))))
    rows += [([1.0] * 16, 1)] * 300 + [([2.0] * 16, 1), ([1.0] * 16, 2), ([1.0] * 3, 1), ([2.0] * 3, 1), ([-1.0] * 16, 1)]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([math.inf] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1), ([1.0] * 16, None)]
    rows = [(k * 7 % len(rows) + k // len(rows), [None if x is None else float(np.float32(x)) for x in v] if v is not None else None, label)
            for k, (v, label) in enumerate(rows)]
    assert len({r[0] for r in rows}) == len(rows)
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == linked_by_hand(rows, 0.98)


def test_vector_copies_of_odd_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    unusable = near_duplicate_vectors(spark.createDataFrame([(1, None, 1, "", 0), (2, [0.0], 1, "", 0)], VECTORS))
    assert sorted(map(tuple, unusable.collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    repeated = near_duplicate_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1, "", 0)] * 3, VECTORS))
    assert [tuple(r) for r in repeated.collect()] == [(1, 2, 1, True)] * 3


def test_checksums_go_on_from_earlier_ones():
    words = ["a", "", "été", "x" * 63, "y" * 64, "z" * 65, "w" * 500]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    before = np.array([zlib.crc32(b"before %d" % k) for k in range(len(words))], np.uint32)
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(w.encode()) for w in words]
    assert span_checksums(data, starts, ends, before).tolist() == [zlib.crc32(w.encode(), int(b)) for w, b in zip(words, before)]


def drawn_by_hand(documents, target, percent=25, min_words=20, buckets=10_000):
    """(features, weight, score, rank) of each id."""
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return [zlib.crc32(f.encode()) % buckets for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)

    source, wanted = Counter(), Counter()
    for _, text in documents:
        source.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    sources, targets = source.total() + buckets, wanted.total() + buckets
    rows = []
    for i, text in documents:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * sources / ((source[b] + 1) * targets))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32))), words))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_resampling(spark):
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in range(300)] + ["Été", "über", "x" * 90]
    documents = [(k, " ".join(rng.choice(words[:150] if k % 3 else words, size=rng.integers(0, 60)))) for k in range(400)]
    documents += [(400, None), (401, ""), (402, "...!"), (403, "one"), (404, "Long text, " * 20_000), (405, documents[7][1])]
    target = [" ".join(rng.choice(words[150:], size=40)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, rank int, weight int").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == drawn_by_hand(documents, target)
    assert resample(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("k", [0, 1, 500, 4999, 5000])
def test_only_the_wanted_number_is_ranked_among_ties(spark, k):
    rows = spark.range(5000).selectExpr("id", "cast(if(id % 3 = 0, 7, id % 40) as long) as score")
    ranked = with_ranks(rows, 5000, k).toPandas()
    expected = ranked.sort_values(["score", "id"], ascending=[False, True]).id.tolist()[:k]
    assert ranked.dropna().sort_values("rank").id.tolist() == expected and len(ranked) == 5000


def phrases_by_hand(documents, least, top=2000):
    counts, total = Counter(), Counter()
    for text, lang in documents:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + size])) for size in range(1, 6) for i in range(len(words) - size + 1))
    known = {k: v for k, v in counts.items() if v >= least}
    longer = Counter()
    for (lang, words), a in known.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                longer[lang, words[i:i + size]] = max(longer[lang, words[i:i + size]], a)
    rows = {}
    for (lang, words), a in known.items():
        if len(words) > 1 and 100 * longer[lang, words] < 100 * a:
            score, cut = min((1000 * a * total[lang] // (known[lang, words[:k]] * known[lang, words[k:]]), k) for k in range(1, len(words)))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), known[lang, words[:cut]], known[lang, words[cut:]]))
    return sorted((lang, k + 1, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, found in rows.items() for k, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]))


def test_phrases(spark):
    rng = np.random.default_rng(3)
    words = ["New", "York", "stock", "exchange", "le", "été", "a", "b", "\x01", "𝒳", "ﬀ"]
    documents = [(" ".join(rng.choice(words, size=rng.integers(0, 30))) + str(rng.choice([".", "\n", "\t", " ;"])) + "New  York\tstock exchange", str(rng.choice(["en", "fr"])))
                 for _ in range(300)]
    # A passage longer than a chunk may be, one without any break, and odd texts.
    documents += [("ha " * 2000, "en"), ("one two three four five six seven " * 40, None), (None, "en"), ("", None), ("?!", "xx"), ("x" * 100_000, "en")]
    table = spark.createDataFrame([(*d, 1) for d in documents], "text string, lang string, n int").repartition(3)
    assert sorted(map(tuple, collocations(table, least=5).collect())) == phrases_by_hand(documents, 5)
    assert sorted(map(tuple, collocations(table, least=5, top=3).collect())) == phrases_by_hand(documents, 5, 3)
    assert collocations(table.limit(0)).count() == 0


def test_word_pairs_use_the_checksum_of_their_text():
    import pyarrow as pa
    buckets, owner = resampling.feature_buckets(pa.array(["Ab  cd", "ef"]), 10_000)
    assert sorted(zip(owner.tolist(), buckets.tolist())) == sorted(
        [(0, zlib.crc32(t) % 10_000) for t in (b"ab", b"cd", b"ab cd")] + [(1, zlib.crc32(b"ef") % 10_000)])
