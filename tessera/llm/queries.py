"""The operators applied to whole tables with production settings.

Every function takes the session and the folder that holds one Parquet dataset
per table, and returns one row per document, page, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.chat import conversation_digests, format_turns, read_turns, text_parts
from tessera.llm.collocations import collocations
from tessera.llm.decontaminate import contaminated, find_passages
from tessera.llm.exact_dedup import mark_duplicates
from tessera.llm.html_template import extract_articles
from tessera.llm.jaccard_join import near_duplicates
from tessera.llm.labelled import labelled_sample
from tessera.llm.language import fit_language_model, language_of
from tessera.llm.packing import pack_documents
from tessera.llm.pitman_yor import score_texts
from tessera.llm.quality import fit_quality_model, quality_of
from tessera.llm.resampling import resample
from tessera.llm.toxicity import fit_toxicity_model, toxicity_of
from tessera.llm.vector_dedup import near_duplicate_vectors


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to; documents without id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; part 2 of 4 is held out from learning."""
    documents = read(spark, data_dir, "documents").withColumn("held_out", fold(4) == 2)
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return (documents.select("doc_id", "held_out", language_of(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; part 2 of 4 is held out from learning."""
    documents = read(spark, data_dir, "documents").withColumn("held_out", fold(4) == 2)
    train = documents.filter(~F.col("held_out"))
    model = fit_toxicity_model(labelled_sample(train, read(spark, data_dir, "labels"), "toxic", 20_000), train)
    return (documents.select("doc_id", "held_out", toxicity_of(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; part 0 of 5 is held out from learning."""
    documents = read(spark, data_dir, "documents").withColumn("held_out", fold(5) == 0)
    train = documents.filter(~F.col("held_out"))
    model = fit_quality_model(labelled_sample(train, read(spark, data_dir, "labels"), "quality", 20_000))
    return (documents.select("doc_id", "held_out", quality_of(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    marked = mark_duplicates(read(spark, data_dir, "documents"), carry=["doc_id"])
    return marked.select("doc_id", "duplicate.*").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it are passages of the benchmark, and of which items."""
    found = find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def packed_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens.

    The byte-level vocabulary is read from the folder in TOKENIZER_DIR unless a file is given.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read(spark, data_dir, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations (conv_id, turn, role, text) read back from their training text."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return conversation_digests(read_turns(format_turns(turns)))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; part 2 of 7 is held out from learning."""
    return score_texts(read(spark, data_dir, "documents").withColumn("held_out", fold(7) == 2))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document: five-word n-grams, similarity 0.8 or more."""
    return near_duplicates(read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = extract_articles(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, its near copies under the same label: cosine 0.98 or more."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the texts of the benchmark."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read(spark, data_dir, "documents"))
