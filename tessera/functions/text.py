"""Tokenising and stop-word removal as array expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, digits and underscore (Java's \w is ASCII
# only, so the classes are spelled out).
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# The common 179-word English stop-word list, in its usual order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your "
    "yours yourself yourselves he him his himself she she's her hers herself it "
    "it's its itself they them their theirs themselves what which who whom this "
    "that that'll these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of "
    "at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then "
    "once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don "
    "don't should should've now d ll m o re ve y ain aren aren't couldn couldn't "
    "didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma "
    "mightn mightn't mustn mustn't needn needn't shan shan't shouldn shouldn't "
    "wasn wasn't weren weren't won won't wouldn wouldn't"
).split()

# Link fragments that are also dropped from message text.
LINK_WORDS = ["https", "www", "com", "utm", "ig_share"]

DEFAULT_STOP_WORDS = ENGLISH_STOP_WORDS + LINK_WORDS


def tokenize(text: Column | str) -> Column:
    """Lower-cased word tokens in text order; NULL or empty text gives []."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def remove_stopwords(tokens: Column | str, words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    stop = sorted(set(words))
    return F.filter(tokens, lambda t: ~t.isin(stop))
