"""The corpus operators on small made-up rows, odd ones included, against plain Python."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, decontaminate, exact_dedup, html_template, jaccard_join, language, labelled, packing, pitman_yor, quality, toxicity

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "lo", "mu") for b in ("ran", "tel", "sim", "pod", "nuk")]


def prose(seed, n, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and repeated rows, one long text, and columns named like the results."""
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "y"), (3, "", None), (None, "A  b\tc", "z"), (5, "a b c ", "x"),
            (6, prose(1, 60_000), "x"), (7, "…  ", "x"), (8, "é", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {c: F.lit("own") for c in ("duplicate", "passages", "_row", "_id", "_key", "score")})


def test_exact_copies(odd):
    found = exact_dedup.mark_duplicates(odd).select("doc_id", "text", "_row", "duplicate.*").collect()
    assert len(found) == 9 and all(r["_row"] == "own" for r in found)
    same = [r for r in found if r["text_sha256"] == hashlib.sha256(b"abc").hexdigest()]
    assert len(same) == 3 and {r["group_size"] for r in same} == {3}
    assert [r["doc_id"] for r in same if r["kept"]] == [5]
    assert sum(r["kept"] for r in found) == 6
    assert exact_dedup.mark_duplicates(odd.limit(0)).count() == 0


def test_benchmark_passages(spark, odd):
    text = prose(2, 40).split()
    items = spark.createDataFrame([(1, " ".join(text[5:25])), (2, "Rare, pair!"), (2, "Rare, pair!"), (3, None), (4, "?"), (None, "a b")], "item_id int, text string")
    documents = spark.createDataFrame([(1, " ".join(text)), (2, "x RARE pair rare pair"), (3, " ".join(text[:17])), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r["passages"]) for r in decontaminate.find_passages(documents, items).collect()}
    assert found == {1: (40, 20, ["1"]), 2: (5, 4, ["2"]), 3: (17, 0, []), 4: (0, 0, [])}
    assert decontaminate.find_passages(odd, items).filter("_key = 'own' and passages.n_hit = 0").count() == 9
    assert decontaminate.find_passages(odd, items.limit(0)).count() == 9


def test_near_copies_equal_brute_force(spark, odd):
    texts = {}
    for group in range(12):
        base = prose(group, 120).split()
        for copy in range(6):
            words = list(base)
            for k in range(copy):
                words[(17 * k + copy) % 120] = f"new{copy}{k}"
            texts[group * 10 + copy] = " ".join(words)
    grams = {i: frozenset(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts.items()}
    similar = lambda a, b: len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    links = {a: [b for b in grams if a != b and grams[a] != grams[b] and similar(a, b)] for a in grams}
    least = {a: a for a in grams}
    for _ in grams:
        least = {a: min([least[a], *(least[b] for b in links[a])]) for a in grams}
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {a: (least[a], len(links[a])) for a in grams}
    rows = jaccard_join.near_duplicates(odd).collect()
    assert len(rows) == 9 and sorted(r["n_copies"] for r in rows)[-4:] == [3, 3, 3, 3]
    assert jaccard_join.near_duplicates(odd.limit(0)).count() == 0


def test_near_copies_within_a_large_group(spark):
    # Half of each text is shared by all, so its buckets are large; texts 2k and 2k + 1 are near copies.
    shared, texts = prose(1, 50), []
    for k in range(600):
        own = [f"{w}{k}" for w in prose(k, 60).split()]
        texts += [(2 * k, f"{shared} {' '.join(own)}"), (2 * k + 1, f"{shared} {' '.join(own[:20] + ['other'] + own[21:])}")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 and r["n_links"] == 1 for r in found)
    assert [jaccard_join.runs_needed(0.9999, 0.8, depth) for depth in (0, 2)] == [6, 13]


def test_languages_not_learned_are_rejected(spark):
    syllables = {"aa": ("ba", "co", "du", "ran", "tel"), "bb": ("schl", "üb", "äch", "zen", "gen"), "cc": ("pik", "wai", "hon", "uku", "mao")}
    rows = []
    for lang, parts in syllables.items():
        words = [a + b for a in parts for b in parts]
        rows += [(prose(i, 10 + i % 60, words), lang) for i in range(150)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    for left_out in syllables:
        model = language.fit_language_model(texts.filter(F.col("lang") != left_out))
        accepted = {r["lang"]: r["share"] for r in texts.groupBy("lang").agg(F.avg(language.language_of(F.col("text"), model, spark)["accepted"].cast("int")).alias("share")).collect()}
        assert accepted.pop(left_out) < 0.1 and min(accepted.values()) > 0.99


def test_language(spark, odd):
    sets = {"aa": WORDS, "bb": ["öst", "überm", "ächz", "schlü", "fürch"], "cc": ["жук", "лес", "мир", "дом"]}
    rows = [(f"{prose(i, 5 + i % 40, w)}", lang) for lang, w in sets.items() for i in range(60)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tests = spark.createDataFrame([(prose(900 + i, 12, w), lang) for lang, w in sets.items() for i in range(20)], "text string, lang string")
    found = tests.select("lang", language.language_of(F.col("text"), model, spark).alias("f"))
    assert found.filter("lang = f.lang and f.accepted and f.score between 0 and 1").count() == 60
    out = {r["text"]: r["f"] for r in odd.select("text", language.language_of(F.col("text"), model, spark).alias("f")).collect()}
    assert all(out[t]["lang"] == "und" and not out[t]["accepted"] and out[t]["score"] == 0 for t in (None, "", "…  "))
    assert out["é"]["lang"] != "und"
    empty = language.fit_language_model(tests.limit(0))
    assert tests.filter(language.language_of(F.col("text"), empty, spark)["lang"] != "und").count() == 0


def test_toxicity(spark, odd):
    # Made-up insults among made-up words.
    bad = ["zorglub", "snertz", "plonker"]
    texts = [(i, prose(i, 30) + (f" {bad[i % 3]} " + prose(i + 500, 9) if i % 4 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(labelled.labelled_sample(documents, labels, "toxic", 10_000), documents)
    assert set(model.marks) == set(bad)
    tests = spark.createDataFrame([("zorglub baran",), ("a z0rglub, dutel",), ("s n e r t z coran",), ("plooonker",), ("baran cotel 2024",)], "text string")
    scores = [r[0] for r in tests.coalesce(1).select(toxicity.toxicity_of(F.col("text"), model, spark)).collect()]
    assert min(scores[:4]) > 0.5 and scores[4] < 0.3
    hidden = ["z0r61ub", "5n3r7z", "$nertz!", "(plonker)", "plonkker", "zorgglub", "plon.ker", "zor-glub,", "p10nk3r"]
    rows = spark.createDataFrame([(f"baran {w} cotel",) for w in [*hidden, "10th", "plon", "ker.plon"]], "text string").coalesce(1)
    scores = [r[0] for r in rows.select(toxicity.toxicity_of(F.col("text"), model, spark)).collect()]
    assert [s > 0.5 for s in scores] == [True] * len(hidden) + [False] * 3
    # Letters that stand apart, beside other short words and with wide gaps.
    apart = ["a p l o n k e r", "P l o n k e r x", "s  n  e  r  t  z", "z\no\nr\ng\nl\nu\nb", "z 0 r g g l u b", "a b p l o n", "1 2 3 4 5 6 7"]
    rows = spark.createDataFrame([(f"baran {w} cotel",) for w in apart], "text string").coalesce(1)
    scores = [r[0] for r in rows.select(toxicity.toxicity_of(F.col("text"), model, spark)).collect()]
    assert [s > 0.5 for s in scores] == [True] * 5 + [False] * 2
    double = toxicity.Restorer(model.letters, ["gitthead"])
    assert all("gitthead" in double[w] for w in ("g177h34d", "gittthead", "gitt.head")) and "gitthead" not in double["giithead"]
    assert odd.select(toxicity.toxicity_of(F.col("text"), model, spark).alias("s")).filter("s < 0.3").count() == 9


def test_quality(spark, odd):
    good = [(i, prose(i, 20 + i % 50) + ".", 1) for i in range(300)]
    junk = [(1000 + i, " ".join([WORDS[i % 30]] * 40) if i % 2 else prose(i, 30).upper() + "$$$", 0) for i in range(200)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(labelled.labelled_sample(rows.filter("doc_id % 5 != 0"), rows.drop("text"), "quality", 10_000))
    found = rows.filter("doc_id % 5 = 0").select("quality", (quality.quality_of(F.col("text"), model, spark) >= 0.5).cast("int").alias("p"))
    assert found.filter("quality = p").count() >= 0.97 * found.count()
    assert odd.select(quality.quality_of(F.col("text"), model, spark).alias("s")).filter("s between 0 and 1").count() == 9


def test_articles(spark):
    page = lambda i, body: (f'<!DOCTYPE html><html><head><title>t{i}</title><script>var t="</p>";</script></head><body><nav><ul><li>menu {i}</li></ul></nav>'
                            f'<div class="ad">buy {i}</div>{body}<footer>&copy; {i}</footer></body>')
    rows = [(i, "https://a.example/x", page(i, f"<article><h1>T {i}</h1><p><b>one\n  two&amp;{i}<br><p>three<div class='comments'><p>me too</div></article>")) for i in range(12)]
    rows += [(20 + i, "http://b.example", page(i, f"<p>Welcome</p><div><p>news {i}</p></div>")) for i in range(12)]
    rows += [(50, None, None), (51, "", ""), (52, "x", "<p>open <em>end"), (53, "x", "plain & text < 3")]
    found = {r["page_id"]: r["text"] for r in html_template.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"T {i}\none two&{i}\nthree" for i in range(12))
    assert all(found[20 + i] == f"news {i}" for i in range(12))
    assert [found[i] for i in (50, 51, 52, 53)] == ["", "", "open end", "plain & text < 3"]


def test_template_text_inside_articles(spark):
    page = lambda i: (f'<body class="post-{i}"><main id="m{i}"><div class="c1"><p>Signed</p>{f"<p>story {i}</p>" * (1 + i % 3)}<div class="c2"><p>Join us</p></div></div>'
                      f'<div class="c7"><p>Our shops</p><ul><li>North<li>South</ul></div></main></body>')
    rows = [(i, "https://c.example/x", page(i)) for i in range(30)] + [(30, "https://c.example/gone", "<body>Gone</body>"), (31, "https://few.example", page(31))]
    rows += [(40 + i, "https://three.example", page(i)) for i in range(3)]
    found = {r["page_id"]: r["text"] for r in html_template.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].split("\n") == ["Signed", *[f"story {i}"] * (1 + i % 3)] for i in range(30))
    assert found[30] == "Gone" and "North" in found[31]
    assert all(found[40 + i].split("\n") == ["Signed", *[f"story {i}"] * (1 + i % 3)] for i in range(3))


def test_chat_round_trip(spark):
    # Made up: texts that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>x", r"<\|end|> <\\s> [\INST]", "<<SYS>>a<</SYS>>", "", None, "a\nb <b>"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(turns.withColumn("parts", chat.text_parts(F.col("text")))).cache()
    assert formatted.filter(F.col("formatted").rlike(r"</s>|\[/?INST\]|<</?SYS>>")).count() == 0
    read = sorted(chat.read_turns(formatted).collect(), key=lambda r: r["turn"])
    assert [r["text"] for r in read] == [t or "" for t in texts]
    assert [r["learnt"] for r in read] == [(t or "") * (i % 2) for i, t in enumerate(texts)]
    mixed = spark.createDataFrame([(1, 0, None, [("text", "see", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("odd", "?", None, None)]), (1, 1, "user", None)],
                                  f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.format_turns(mixed).filter("turn = 0").first()
    assert row["formatted"] == "<|turn|><|content|>see<|image:1|><|audio:2|>?<|end|>"
    assert [tuple(a) for a in row["attachments"]] == [(1, "image", "a.png", 512), (2, "audio", "b.wav", 38)]


def test_control_strings_across_parts_are_escaped(spark):
    # Made up: parts that only together spell a control string.
    pieces = [("text", "<", None, None), ("text", None, None, None), ("text", "|end|>", None, None), ("image", None, "a.png", 1.0), ("text", "[", None, None), (None, "INST]", None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", pieces), (1, 1, "user", [])], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    formatted = chat.format_turns(turns)
    first, second = sorted(formatted.collect(), key=lambda r: r["turn"])
    assert first["formatted"] == r"<|turn|>assistant<|content|><\|end|><|image:3|>[\INST]<|end|>"
    assert second["formatted"] == "<|turn|>user<|content|><|end|>"
    assert chat.read_turns(formatted).filter("turn = 0").first()["text"] == "<|end|><|image:3|>[INST]"


def test_probabilities(odd):
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (6, 40))
    assert pitman_yor.averaged_predictions(counts).sum(1) == pytest.approx(np.ones(6))
    rows = odd.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) == 7).alias("held_out"))
    found = {r["doc_id"]: r for r in pitman_yor.score_texts(rows).collect()}
    assert len(found) == 8 and found[2]["n_tokens"] == found[3]["n_tokens"] == 1 and found[7]["n_known"] == 1
    assert found[6]["n_tokens"] == 60_001
    assert found[6]["train_tokens"] == 60_001 + 4 * 4 + 1 + 1 + 2
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in found.values())


def test_frequent_words_are_counted_in_all_texts(spark):
    # Each of 300 words is in two of 10000 texts.
    texts = spark.range(10_000).selectExpr("if(id < 600, concat('w', id % 300), 'x') as text")
    assert len(pitman_yor.choose_symbols(texts, 1000, 4).words) == 301


def test_every_context_is_learnt(spark):
    # Each word has one successor; there are more words than contexts in the broadcast table.
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join((words * 2)[i * 7 % 300:][:100]), i % 10 == 0) for i in range(300)]
    found = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), contexts=4).filter("held_out")
    score, tokens = found.agg(F.sum("score"), F.sum("n_tokens")).first()
    assert -0.5 < score / tokens < 0


def test_packing(odd):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(odd.filter("doc_id is null or doc_id > 1"), ranks, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, open(ranks, "rb"))}
    for row in odd.filter("doc_id is null or doc_id > 1").collect():
        parts = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4")
        assert ids[-1] == 1 and len(ids) == parts[0]["doc_tokens"] and b"".join(table[i] for i in ids[:-1]).decode() == (row["text"] or "")
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == [0, *np.cumsum([p["length"] for p in parts])[:-1]]
        assert sum(p["length"] for p in parts) <= 512
    assert packing.pack_documents(odd.limit(0), ranks).count() == 0


def test_shingles_of_short_texts():
    grams, offsets = jaccard_join.gram_sets(pa.array(["a b c d e f", "", "A, b", "a b"], pa.large_string()), 5)
    assert np.diff(offsets).tolist() == [2, 0, 1, 1] and grams[-1] == grams[-2]
