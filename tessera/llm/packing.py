"""Packing of tokenised documents into training sequences by harmonic classes.

A piece that is longer than 1/(k+1) of a sequence and at most 1/k of it belongs to
class k, and k pieces of class k share a sequence.  Documents may be cut: whole
sequences come off first, then pieces of exactly 1/k, until the rest nearly fills its
class.  Each task packs its own documents while it reads them and holds fewer than k
open pieces of each class; what is left at the end is cut into full sequences and
sequences of power-of-two length, which need no padding.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.shared import bounded_batches
from tessera.llm.text_arrays import slices

#: How the byte-level vocabulary expects texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, bytes, int]

# The vocabulary's one control token, which follows its merges; a text that holds it gets its id.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(1)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    """One encoding for all tasks of a Python worker."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut(tokens: int, capacity: int, waste: float = 0.01) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        if capacity // share - rest <= waste * rest:
            pieces.append(rest)
            break
        piece = capacity // (share + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def _tail(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """What no class could fill: full sequences, then ever smaller powers of two."""
    left = sum(len(ids) // 4 for _, _, ids, _ in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = capacity if left >= capacity else 1 << left.bit_length() - 1
        out = []
        while room:
            doc, start, ids, total = pieces.pop()
            now = min(room, len(ids) // 4)
            out.append((doc, start, ids[:4 * now], total))
            if 4 * now < len(ids):
                pieces.append((doc, start + now, ids[4 * now:], total))
            room -= now
        left -= size
        yield out


def pack(documents: Iterator[tuple[int, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of (document, start, ids, tokens of the document) pieces."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for doc, ids in documents:
        total, start = len(ids) // 4, 0
        for length in cut(total, capacity):
            group = waiting[capacity // length]
            group.append((doc, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(group) == capacity // length:
                yield group
                waiting[capacity // length] = []
    yield from _tail([piece for k in sorted(waiting) for piece in waiting[k]], capacity)


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `ids` are the piece's token ids as little-endian unsigned 32-bit numbers; every
    document ends with `end_id`, so a null or empty text is one token.  A row of
    `documents` (columns `doc_id` and `text`) is packed once for each time it occurs.
    `ranks_file` must be readable on every executor.
    """
    bounded_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(ranks_file), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 33

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for at, part in slices(batch.column(1)):
                    for k, text in enumerate(part.to_pylist()):
                        yield ids[at + k], np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes() + end

        rows: list[tuple] = []
        for number, sequence in enumerate(pack(encoded(), capacity)):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, first + number, offset))
                offset += len(ids) // 4
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    id_type = to_arrow_type(documents.schema["doc_id"].dataType)
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
