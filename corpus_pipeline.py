"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the rows that the stage before it kept and the data
folder.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.decontaminate import contaminated, find_passages
from tessera.llm.exact_dedup import mark_duplicates
from tessera.llm.jaccard_join import near_duplicates
from tessera.llm.language import fit_language_model, language_of
from tessera.llm.packing import pack_documents
from tessera.llm.shared import identified, written


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike any known language; the language found replaces `lang`."""
    found = docs.select(F.struct(*docs.columns).alias("document"), language_of(F.col("text"), fit_language_model(docs), spark).alias("found"))
    return found.filter("found.accepted").select(F.col("document").withField("lang", F.col("found.lang")).alias("document")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = identified(docs)
    texts = rows.select("row", "document.doc_id", "document.text")
    copies = mark_duplicates(texts, carry=["row"]).filter("not duplicate.kept").select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    rows = identified(docs)
    copies = near_duplicates(rows.select("row", "document.text"), "row").filter("row != class_id").select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return find_passages(rows, benchmark).filter(~contaminated()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in training sequences; the vocabulary is in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_benchmark_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each to the written result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
