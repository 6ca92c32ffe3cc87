"""Word frequencies of text messages.

Tokenising and stop-word removal are array expressions evaluated per row in
the JVM; counting is an ``explode`` followed by a grouped count with
map-side combining, so a chatty thread or a very common word costs no more
than any other.  Top-k lists are planned as per-partition top-k plus a merge
(``TakeOrderedAndProject``), never a global sort of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import case
from tessera.functions.text import DEFAULT_STOP_WORDS, remove_stopwords, tokenize
from tessera.operators.relational import top_k, top_k_per_group
from tessera.session import fresh_dir
from tessera.sources.files import read_text, write_text
from tessera.sources.tables import read_input



def _rank_order():
    return [F.desc("count"), F.asc("token")]


def with_tokens(messages: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    return messages.withColumn("tokens", remove_stopwords(tokenize("text"), stop_words))


def token_counts(messages: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
                 by: Sequence[str] = ()) -> DataFrame:
    words = with_tokens(messages, stop_words).select(*by, F.explode("tokens").alias("token"))
    return words.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(messages: DataFrame, k: int = 20,
                     stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The k most frequent tokens with count, share of all kept tokens and rank."""
    counts = token_counts(messages, stop_words)
    total = counts.select(F.sum("count")).scalar()
    top = top_k(counts, k, _rank_order(), "rank")
    return top.select(F.col("rank").cast("int"), "token", "count", (F.col("count") / total).alias("share"))


def conversation_words(spark: SparkSession, data_dir: str, handle_id: int = 2, k: int = 20,
                       stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Most frequent words of one conversation thread, both senders."""
    msgs = read_input(spark, data_dir, "messages").filter(F.col("handle_id") == handle_id)
    return term_frequencies(msgs, k, stop_words)


def corpus_term_frequencies(spark: SparkSession, data_dir: str, k: int = 20,
                            stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Most frequent words over all messages."""
    return term_frequencies(read_input(spark, data_dir, "messages"), k, stop_words)


def word_cloud_weights(spark: SparkSession, data_dir: str, max_words: int = 200,
                       stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The words behind a word cloud: top words weighted by count / top count."""
    counts = token_counts(read_input(spark, data_dir, "messages"), stop_words)
    top = top_k(counts, max_words, _rank_order(), "rank")
    top_count = counts.select(F.max("count")).scalar()
    return top.select(F.col("rank").cast("int"), "token", "count", (F.col("count") / top_count).alias("weight"))


# Sender labels by the is_from_me flag.
SENDERS = {1: "me", 0: "other"}


def words_by_sender(spark: SparkSession, data_dir: str, k: int = 20,
                    stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Most frequent words of the phone owner and of the other party, apart."""
    msgs = read_input(spark, data_dir, "messages").filter(F.col("is_from_me").isin(list(SENDERS)))
    counts = token_counts(msgs, stop_words, by=["is_from_me"])
    totals = counts.groupBy("is_from_me").agg(F.sum("count").alias("_total"))
    top = top_k_per_group(counts, "is_from_me", k, _rank_order(), "rank").join(totals, "is_from_me")
    sender = case([(F.col("is_from_me") == flag, label) for flag, label in SENDERS.items()], None)
    return top.select(sender.alias("sender"), F.col("rank").cast("int"), "token", "count",
                      (F.col("count") / F.col("_total")).alias("share"))


def message_tokens(spark: SparkSession, data_dir: str,
                   stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Each message's tokens in text order, repeats kept."""
    msgs = read_input(spark, data_dir, "messages")
    return with_tokens(msgs, stop_words).select("message_id", "handle_id", "tokens")


def message_text_roundtrip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Dump message texts to UTF-8 text files, replacing the folder's
    contents, and read them back for counting."""
    target = target or fresh_dir(spark, "message-texts")
    write_text(read_input(spark, data_dir, "messages"), "text", target, mode="overwrite")
    return read_text(spark, target)


def phrases(messages: DataFrame, least_score: float = 30.0, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Pairs of neighbouring words, no stop word among them, that occur together more often than chance explains.

    The score is the log-likelihood ratio of two binomial models for the second word:
    one in which it depends on the first word, and one in which it doesn't.
    """
    stop = sorted(set(stop_words))
    pairs = (messages.select(tokenize("text").alias("t"))
             .select(F.inline(F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first"),
                                           F.slice("t", 2, F.size("t")).alias("second"))))
             .filter(~F.col("first").isin(stop) & ~F.col("second").isin(stop))
             .groupBy("first", "second").agg(F.count("*").alias("count")))
    words = token_counts(messages, stop_words)
    counted = (pairs.join(words.select(F.col("token").alias("first"), F.col("count").alias("c1")), "first")
               .join(words.select(F.col("token").alias("second"), F.col("count").alias("c2")), "second")
               .withColumn("n", words.select(F.sum("count")).scalar()))
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("count", "c1", "c2", "n"))

    def likelihood(k: Column, m: Column, x: Column) -> Column:
        return k * F.log(F.greatest(x, F.lit(1e-10))) + (m - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))

    score = 2 * (likelihood(c12, c1, c12 / c1) + likelihood(c2 - c12, n - c1, (c2 - c12) / (n - c1))
                 - likelihood(c12, c1, c2 / n) - likelihood(c2 - c12, n - c1, c2 / n))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "c1", "c2", "n")}
    return (counted.filter((F.col("c1") < F.col("n")) & (F.col("c2") < F.col("n")) & (exact["count"] * exact["n"] > exact["c1"] * exact["c2"]))
            .select(F.concat_ws(" ", "first", "second").alias("phrase"), "count", score.alias("score"))
            .filter(F.col("score") > least_score))


def message_phrases(spark: SparkSession, data_dir: str, least_score: float = 30.0) -> DataFrame:
    """The two-word phrases of a word cloud over all messages."""
    return phrases(read_input(spark, data_dir, "messages"), least_score)


# Stop words as a SQL list literal for the reference SQL.
_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in DEFAULT_STOP_WORDS) + "]"
_TOKENS_SQL = (r"list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+'), "
               f"lambda t: NOT list_contains({_STOP_SQL}, t))")


def _freq_sql(where: str, k: int) -> str:
    return f"""
WITH w AS (SELECT unnest({_TOKENS_SQL}) AS token FROM messages {where}),
c AS (SELECT token, count(*) AS count FROM w GROUP BY token)
SELECT CAST(rank AS INTEGER) AS rank, token, count, share FROM (
  SELECT row_number() OVER (ORDER BY count DESC, token) AS rank, token, count,
         count / (SELECT sum(count) FROM c) AS share FROM c
) WHERE rank <= {k}
"""


# Reference SQL (DuckDB) for the top words of thread 2.
CONVERSATION_WORDS_SQL = _freq_sql("WHERE handle_id = 2", 20)
# Reference SQL (DuckDB) for the top words of all messages.
CORPUS_TERM_FREQUENCIES_SQL = _freq_sql("", 20)

# Reference SQL (DuckDB) for the word-cloud weights.
WORD_CLOUD_WEIGHTS_SQL = f"""
WITH w AS (SELECT unnest({_TOKENS_SQL}) AS token FROM messages),
c AS (SELECT token, count(*) AS count FROM w GROUP BY token)
SELECT CAST(rank AS INTEGER) AS rank, token, count, weight FROM (
  SELECT row_number() OVER (ORDER BY count DESC, token) AS rank, token, count,
         count / (SELECT max(count) FROM c) AS weight FROM c
) WHERE rank <= 200
"""

# Reference SQL (DuckDB) for the top words per sender.
WORDS_BY_SENDER_SQL = f"""
WITH w AS (
  SELECT CASE is_from_me WHEN 1 THEN 'me' ELSE 'other' END AS sender, unnest({_TOKENS_SQL}) AS token
  FROM messages WHERE is_from_me IN (0, 1)
), c AS (SELECT sender, token, count(*) AS count FROM w GROUP BY sender, token)
SELECT sender, CAST(rank AS INTEGER) AS rank, token, count, share FROM (
  SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY count DESC, token) AS rank, token, count,
         count / sum(count) OVER (PARTITION BY sender) AS share FROM c
) WHERE rank <= 20
"""

# Reference SQL (DuckDB) for per-message tokens.
MESSAGE_TOKENS_SQL = f"SELECT message_id, handle_id, {_TOKENS_SQL} AS tokens FROM messages"

# Reference SQL (DuckDB) for the text dump read back.
MESSAGE_TEXT_ROUNDTRIP_SQL = "SELECT text AS value FROM messages WHERE text IS NOT NULL"

# Reference SQL (DuckDB) for the two-word phrases.
MESSAGE_PHRASES_SQL = rf"""
WITH tokens AS (SELECT regexp_extract_all(lower(coalesce(text, '')), '[\p{{L}}\p{{N}}_]+') AS t FROM messages),
words AS (SELECT w, count(*) AS c FROM (SELECT unnest(t) AS w FROM tokens) WHERE NOT list_contains({_STOP_SQL}, w) GROUP BY w),
pairs AS (
  SELECT a, b, count(*) AS c12 FROM (
    SELECT t[i] AS a, t[i + 1] AS b FROM (SELECT t, unnest(range(1, len(t))) AS i FROM tokens)
  ) WHERE NOT list_contains({_STOP_SQL}, a) AND NOT list_contains({_STOP_SQL}, b) GROUP BY a, b
),
counts AS (
  SELECT a || ' ' || b AS phrase, c12, x.c AS c1, y.c AS c2, CAST((SELECT sum(c) FROM words) AS BIGINT) AS n
  FROM pairs JOIN words x ON x.w = a JOIN words y ON y.w = b
),
terms AS (
  SELECT phrase, c12, unnest([1, 1, -1, -1]) AS sign, unnest([c12, c2 - c12, c12, c2 - c12]) AS k, unnest([c1, n - c1, c1, n - c1]) AS m,
         unnest([c12 / c1, (c2 - c12) / (n - c1), c2 / n, c2 / n]) AS x
  FROM counts WHERE c1 < n AND c2 < n AND c12 * n > c1 * c2
)
SELECT phrase, c12 AS count, 2 * sum(sign * (k * ln(greatest(x, 1e-10)) + (m - k) * ln(greatest(1 - x, 1e-10)))) AS score
FROM terms GROUP BY phrase, c12 HAVING score > 30
"""
