"""Toxicity scores that see through disguised spelling.

Letters are often replaced by look-alike digits and signs, spread out, or
repeated ("1d10t", "i d i o t", "idi.ot", "idioot").  Such a string is taken as the output
of a noisy channel: every character may stand for a few letters or for nothing,
and a Viterbi search finds the likeliest letters under a character language model
of the corpus.  The score comes from the words of the restored text, beside those
that stand there as written.

The search is slow, so a text's tokens are first compared by shape, which is what no
disguise changes; only those with the shape of a toxic word are searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.shared import bounded_batches
from tessera.llm.text_arrays import slices

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = " .-_*~"
#: Natural logarithms of the channel's chances: a sign stands for a letter, a repeated letter or a separator for nothing.
SUBSTITUTED, REPEATED, SKIPPED = np.log(0.4), np.log(0.3), np.log(0.9)

_WORD = re.compile(r"[^\W\d_]+")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_RUN = re.compile(r"(.)\1*", re.S)
_REPEAT = re.compile(r"(.)\1+", re.S)
_DOUBLE = re.compile(r"([^\W\d_])\1", re.I)
#: One letter for all that a sign can be taken for; other signs vanish.
_FOLDED = str.maketrans({chr(i): None for i in range(128) if not chr(i).isalpha()} | {"l": "i"} | {sign: letters[0].replace("l", "i") for sign, letters in LOOKALIKES.items()})
_BYTES = bytes(ord(_FOLDED.get(i) or chr(i)) for i in range(256))
_UNLETTERED = bytes(i for i in range(256) if not chr(i).isspace() and not chr(i).isalpha() and not _FOLDED.get(i))
#: Letters that stand apart count as a hidden word from this many on.
SPREAD = 4
_SPREAD = re.compile(rf" \S(?: \S){{{SPREAD - 1},}}(?= )")
_AROUND = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum())

#: a-z and the Latin-1 letters, each with a number; 0 is everything else.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[223:256] = np.arange(27, 60)
_SYMBOL[192:223] = _SYMBOL[224:255]
SYMBOLS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """`letters[a, b, c]`: log chance of letter c after a and b; `marks`: toxic words, each
    with the log odds of the places it stands in; `slope` and `offset` turn a text's sum into log odds."""

    letters: np.ndarray
    marks: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0


def fit_letters(texts: DataFrame) -> np.ndarray:
    """Trigram model of the letters in all texts of the column `text`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                raw = " \n ".join(part.to_pylist()).encode("latin-1", "replace")
                s = _SYMBOL[np.frombuffer(raw, np.uint8)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3) if len(s) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    counts = np.zeros(SYMBOLS ** 3)
    for row in texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] = row["n"]
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    one = (three.sum((0, 1)) + 1) / (three.sum() + SYMBOLS)
    two = (three.sum(0) + 20 * one) / (three.sum((0, 2)) + 20)[:, None]
    return np.log((three + 20 * two[None]) / (three.sum(2) + 20)[:, :, None])


def decode(word: str, letters: np.ndarray) -> str:
    """The likeliest plain letters behind a disguised string (lower case)."""
    paths = {(0, 0): (0.0, "")}
    before = ""
    for char in word.lower():
        options = [(SUBSTITUTED, x) for x in LOOKALIKES.get(char, "")]
        if char.isalpha():
            options.append((0.0, char))
            if char == before:
                options.append((REPEATED, ""))
        elif char in SEPARATORS or not options:
            options.append((SKIPPED, ""))
        before = char
        found: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for cost, letter in options:
                c = (int(_SYMBOL[ord(letter)]) if ord(letter) < 256 else 0) if letter else b
                now = score + cost + (letters[a, b, c] if letter else 0.0)
                state = (b, c) if letter else (a, b)
                if state not in found or now > found[state][0]:
                    found[state] = (now, text + letter)
        paths = found
    return max((score + letters[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _folded(text: str) -> str:
    folded = text.lower().translate(_FOLDED)
    return folded if folded.isalpha() else "".join(filter(str.isalpha, folded))


def _outline(text: str) -> bytes:
    """The Latin-1 letters of a text, folded and without repeats: holds the outline of each word hidden in it."""
    letters = text.lower().replace("€", "e").encode("latin-1", "ignore").translate(_BYTES, _UNLETTERED)
    data = np.frombuffer(letters, np.uint8)
    return letters[:1] + data[1:][data[1:] != data[:-1]].tobytes()


def _runs(folded: str) -> list[int]:
    return [len(m[0]) for m in _RUN.finditer(folded)]


class Restorer(dict):
    """The plain lower-case words behind a token, worked out once for each distinct token.

    With `marks`, only these words are given, from any token that could hide one; without,
    the likeliest word behind each plainly disguised token.
    """

    def __init__(self, letters: np.ndarray, marks: Iterable[str] | None = None, size: int = 500_000):
        self.letters, self.size, self.marks = letters, size, frozenset(marks or ())
        self.shapes: dict[str, list[tuple[str, list[int]]]] | None = None if marks is None else {}
        self.outlines: set[bytes] = set()
        for mark in marks or ():
            folded = _folded(mark)
            self.outlines.add(_outline(mark))
            self.shapes.setdefault(_REPEAT.sub(r"\1", folded), []).append((mark, _runs(folded)))

    def __missing__(self, token: str) -> tuple[str, ...]:
        core = token.strip(_AROUND)
        words = (core.lower(),) if core.isalpha() else tuple(_WORD.findall(core.lower()))
        if self.shapes is not None:
            if words and (not core.isalpha() or token[0] in LOOKALIKES or token[-1] in LOOKALIKES or _DOUBLE.search(core)):
                words += self._hidden(token, core)
            words = tuple(w for w in words if w in self.marks) if not self.marks.isdisjoint(words) else ()
        elif words and (_TRIPLE.search(core) or not core.isalpha() and _disguised(core)):
            words = (decode(core if token[0] not in LOOKALIKES else token.rstrip(_AROUND), self.letters),)
        if len(self) >= self.size:
            self.clear()
        self[token] = words
        return words

    def _hidden(self, token: str, core: str) -> tuple[str, ...]:
        """The marks behind a token, whose outer signs may be letters or punctuation."""
        found = set()
        outer = token[0] in LOOKALIKES or token[-1] in LOOKALIKES
        for part in {token, token.lstrip(_AROUND), token.rstrip(_AROUND), core} if outer else (core,):
            found |= self._behind(part, self.shapes.get(_REPEAT.sub(r"\1", _folded(part)), ()))
        return tuple(found)

    def _behind(self, part: str, marks: Iterable[tuple[str, list[int]]]) -> set[str]:
        """Those of the marks, which all have the part's shape, that its likeliest letters spell."""
        if not marks:
            return set()
        letters, runs = _REPEAT.sub(r"\1", decode(part, self.letters)), _runs(_folded(part))
        return {mark for mark, least in marks if _REPEAT.sub(r"\1", mark) == letters and all(n >= m for n, m in zip(runs, least))}

    def spread(self, text: str) -> list[str]:
        """Words whose letters stand apart from each other, with any white space between.

        Nothing shows where such a word begins, so the marks are looked for at every place.
        """
        runs = [m[0].replace(" ", "") for m in _SPREAD.finditer(f" {' '.join(text.split())} ")]
        if self.shapes is None:
            return [decode(run, self.letters) for run in runs]
        return [mark for run in set(runs) for mark in self._within(run)]

    def _within(self, run: str) -> Iterator[str]:
        signs = [(sign, folded[0]) for sign in run if (folded := _folded(sign))]
        starts = [i for i, (_, letter) in enumerate(signs) if i == 0 or letter != signs[i - 1][1]] + [len(signs)]
        outline = "".join(signs[i][1] for i in starts[:-1])
        for shape, marks in self.shapes.items():
            marks, at = [m for m in marks if len(m[0]) >= SPREAD], outline.find(shape)
            while marks and at >= 0:
                part = "".join(sign for sign, _ in signs[starts[at]:starts[at + len(shape)]])
                if any(map(str.isalpha, part)):
                    yield from self._behind(part, marks)
                at = outline.find(shape, at + 1)

    def words(self, text: str) -> set[str]:
        found = set(self.spread(text))
        if self.shapes is not None:
            outline = _outline(text)
            if not any(x in outline for x in self.outlines):
                return found
        return found.union(*map(self.__getitem__, set(text.split())))


def _disguised(core: str) -> bool:
    """Whether signs stand among letters, or the letters are set apart by separators."""
    parts = re.split(r"[ .\-_*~]", core)
    if len(parts) > 3 and all(len(x) == 1 for x in parts):
        return True
    return all(c.isalpha() or c in LOOKALIKES for c in core)


def fit_toxicity_model(sample: DataFrame, corpus: DataFrame, evidence: float = 14.0) -> ToxicityModel:
    """Learn from the columns `text` and `label` of a bounded sample; the letter model reads the whole corpus.

    A word counts once for each word it follows, so a text that was copied many times
    does not make its other words look toxic.  A word is kept if it stands in toxic
    texts so much oftener than others do that chance would do it with e^-evidence at most.
    """
    bounded_batches(sample.sparkSession)
    letters = fit_letters(corpus)
    shared = sample.sparkSession.sparkContext.broadcast(letters)

    @F.arrow_udf("array<struct<word: string, after: string>>")
    def places(texts: pa.Array) -> pa.Array:
        restorer = Restorer(shared.value)
        out = []
        for text in texts.to_pylist():
            tokens = (text or "").split()
            found = {(w, before) for before, token in zip(["", *tokens], tokens) for w in restorer[token]}
            found |= {(w, "") for w in restorer.spread(text or "")}
            out.append([{"word": w, "after": b} for w, b in found])
        return pa.array(out, pa.list_(pa.struct([("word", pa.string()), ("after", pa.string())])))

    texts = sample.groupBy("text").agg(F.max("label").alias("label"))
    standing = (texts.select("label", F.explode(places("text")).alias("p"))
                .groupBy("p.word", "p.after").agg((F.avg("label") > 0.5).cast("int").alias("label")))
    counts = standing.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    sizes = texts.agg(F.count("*").alias("all"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    base = min(max((sizes["toxic"] + 1) / (sizes["all"] + 2), 1e-6), 0.5)
    share = F.col("toxic") / F.col("all")
    surprise = (F.col("toxic") * F.log(share / base)
                + F.when(share < 1, (F.col("all") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    kept = counts.filter((share >= 0.5) & (surprise >= evidence)).collect()
    marks = {r["word"]: float(np.log((r["toxic"] + 0.5) / (r["all"] - r["toxic"] + 0.5))) for r in kept}
    raw = toxicity_of(F.col("text"), ToxicityModel(letters, marks), sample.sparkSession)
    rows = texts.groupBy(raw.alias("chance"), "label").count().toPandas()
    sums = np.log(rows["chance"] / (1 - rows["chance"]).clip(lower=1e-15)).to_numpy(float)
    return ToxicityModel(letters, marks, *_calibrated(sums, rows["label"].to_numpy(float), rows["count"].to_numpy(float)))


def _calibrated(sums: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve through (sum, label) rows."""
    x = np.stack([sums, np.ones(len(sums))], axis=1)
    at = np.array([0.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (counts * (labels - p)) - 0.1 * at
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        at += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def toxicity_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The chance (0 to 1) that a text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    restorers: list[Restorer] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not restorers:
            restorers.append(Restorer(model.letters, model.marks, 200_000))
        restorer, known = restorers[0], model.marks.keys()
        sums = [sum(sorted(model.marks[m] for m in restorer.words(t or "") & known)) for t in texts.to_pylist()]
        odds = np.clip(model.slope * np.minimum(np.array(sums, float), 30) + model.offset, -30, 30)
        return pa.array(1 / (1 + np.exp(-odds)), pa.float64())

    return score(text)
