"""Texts that hold the vocabulary's control token, made up for the test."""

import os

import numpy as np
import tokenizers

from tessera.llm.packing import pack_documents


def test_token_ids_equal_the_tokenizer(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|>x", "plain", "<|end", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = {}
    for row in pack_documents(rows, f"{folder}/byte_bpe_50k.tiktoken").collect():
        pieces.setdefault(row["doc_id"], []).append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    for k, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[k])), []) == wanted.encode(text, add_special_tokens=False).ids + [1]
