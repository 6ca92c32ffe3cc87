from pyspark.sql import functions as F

from tessera.functions.text import remove_stopwords, tokenize
from tessera.plans import messages as mg
from tests.compare import assert_same


def test_tokenizer_edges(spark):
    # made-up message texts for the test
    df = spark.createDataFrame([("Lol LOL lol",), ("don't stop",), ("Café naïve 😀 x_1",),
                                (None,), ("",), ("see https://www.x.com/?utm=1&ig_share=2",)], "text string")
    got = [r[0] for r in df.select(remove_stopwords(tokenize("text"))).collect()]
    assert got == [["lol", "lol", "lol"], ["stop"], ["café", "naïve", "x_1"], [], [], ["see", "x", "1", "2"]]


def test_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (mg.conversation_words, mg.CONVERSATION_WORDS_SQL),
        (mg.corpus_term_frequencies, mg.CORPUS_TERM_FREQUENCIES_SQL),
        (mg.word_cloud_weights, mg.WORD_CLOUD_WEIGHTS_SQL),
        (mg.words_by_sender, mg.WORDS_BY_SENDER_SQL),
        (mg.message_tokens, mg.MESSAGE_TOKENS_SQL),
        (mg.message_text_roundtrip, mg.MESSAGE_TEXT_ROUNDTRIP_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)


def test_roundtrip_rerun_replaces(spark, sf001, scratch):
    target = f"{scratch}/texts"
    first = mg.message_text_roundtrip(spark, sf001, target).count()
    second = mg.message_text_roundtrip(spark, sf001, target).count()
    assert first == second == mg.read_input(spark, sf001, "messages").filter(F.col("text").isNotNull()).count()


def test_word_cloud_top_weight_is_one(spark, sf001):
    w = mg.word_cloud_weights(spark, sf001).orderBy("rank").first()
    assert w.rank == 1 and w.weight == 1.0
