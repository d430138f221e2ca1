"""Pack documents into token sequences of a fixed length.

A document becomes tokens and an end mark.  What exceeds the sequence length is
cut into full sequences, and the shorter rest of all documents is packed by
the sum-of-squares rule: a piece goes where it leaves the numbers of open
sequences per remaining gap most even (their squares sum up to least).  A varied stock of
gaps is what later pieces fit into without waste.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatledger.llm.shared import per_worker, saved

#: Pieces that one task packs; each task leaves a few sequences partly empty.
PIECES_PER_TASK = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class Tokens:
    """Token ids of texts as little-endian 32-bit integers, from a ``tokenizers`` file of byte-level BPE.

    ``tiktoken`` does the encoding with the file's vocabulary, as that takes a third of the time.  Its ids
    are the same where vocabulary ids follow the order of merges, as is usual.  Where its pattern
    matching runs out of stack, over a million white-space characters in a row, ``tokenizers`` itself encodes the text.
    """

    #: How byte-level BPE splits a text before merging.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str) -> None:
        self.path, self._fast = path, None

    def __reduce__(self):
        return Tokens, (self.path,)

    def _load(self) -> tiktoken.Encoding:
        with open(self.path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        # The vocabulary writes printable Latin-1 bytes as themselves, and the others as characters from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        return tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def of(self, text: str) -> bytes:
        if self._fast is None:
            self._fast = self._load()
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cut(ids: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of a document's ids; only the first piece may be shorter than ``length``."""
    total, start, piece = len(ids) // 4, 0, 0
    while start < total:
        end = start + ((total - start) % length or length)
        yield piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])
        start, piece = end, piece + 1


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut the whole text of every document into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that every machine reads.  A null or empty
    text has only the end mark ``end_id``.  Repeated rows are cut alike.
    """
    tokens, end = per_worker(docs.sparkSession, Tokens(tokenizer)), struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *part) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for part in cut(tokens().of(text.as_py() or "") + end, length)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack ``sizes`` in the given order: the bin and the offset of each, and the number of bins."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by remaining gap
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets, used = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        before, after = count[size:], count[: capacity + 1 - size]
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]  # a full bin is no longer open
        change[before == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if before[best] and change[best] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            gap = best + size
            bins[i] = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, bins[i], used = capacity, used, used + 1
        offsets[i], left = capacity - gap, gap - size
        if left:
            open_bins[left].append(int(bins[i]))
            count[left] += 1
    return bins, offsets, used


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all documents into sequences of at most ``length`` tokens, one row per piece.

    Returns ``doc_id, piece`` (from 0), ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` (where the piece begins in its sequence; sequences have no gaps).  Null ids are
    kept, repeated rows are packed each for itself, and an empty table gives no rows.
    Other columns of ``docs`` don't matter.
    """
    pieces = saved(token_pieces(docs, tokenizer, length, end_id), "token-pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["doc_id", "piece", "start", "length", "ids_crc32"]), *batches], ignore_index=True)
        sizes = rows["length"].to_numpy(np.int64)
        # Few pieces pack best from the largest down, many in a mixed order.
        orders = [np.argsort(-sizes, kind="stable"), np.argsort(rows["ids_crc32"].to_numpy(np.int64), kind="stable")]
        order, (bins, offsets, _) = min(((o, sum_of_squares(sizes[o], length)) for o in orders), key=lambda tried: tried[1][2])
        placed = rows.iloc[order].assign(sequence_id=bins + (TaskContext.get().partitionId() << 40), offset=offsets)
        for at in range(0, len(placed), 10_000):
            yield placed.iloc[at : at + 10_000]

    return pieces.repartition(tasks).mapInPandas(run, PLACED)
