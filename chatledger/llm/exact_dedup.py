"""Find equal texts by exchanging compressed fingerprints before any text moves.

Shuffling every text to find its copies moves the whole corpus.  Here each
part of the corpus sends only short fingerprints, sorted and Golomb-coded, to
the owners of their value ranges.  An owner answers each list with a bitmap of
the fingerprints that came more than once.  Only texts behind those
are shuffled and compared in full, so a chance match of fingerprints does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.golomb import decode, encode
from chatledger.llm.shared import ascii_lower, saved, small

#: Fingerprints that one list holds at most.
PER_LIST = 1_000_000
#: Fingerprints that one owner should get.
PER_OWNER = 500_000
#: Bits of a fingerprint beyond those that count the documents; 1 in 2**SPARE texts is suspected by chance.
SPARE = 7


def normalised(text: Column) -> Column:
    """What two texts are compared by: A-Z in lower case; null counts as empty."""
    return ascii_lower(F.coalesce(text.cast("string"), F.lit("")))


def repeated_fingerprints(prints: DataFrame, width: int, owners_log2: int) -> DataFrame:
    """The distinct values of column ``print`` that occur more than once.

    ``print`` is a number of ``width`` bits.  Its highest ``owners_log2`` bits name its owner.
    """
    below = width - owners_log2

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def lists(parts: list[np.ndarray], number: int) -> pd.DataFrame:
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            rows = []
            # What repeats here is sent twice, so that its owner sees it twice.
            for again, own in enumerate((values, values[times > 1])):
                owners, starts = np.unique(own >> below, return_index=True)
                for owner, part in zip(owners.tolist(), np.split(own, starts[1:])):
                    rows.append((owner, (TaskContext.get().partitionId() << 32) + 2 * number + again, len(part), encode(part & ((1 << below) - 1), below)))
            return pd.DataFrame(rows, columns=["owner", "list", "n", "code"])

        waiting, number = [], 0
        for batch in batches:
            waiting.append(batch["print"].to_numpy(np.int64))
            if sum(map(len, waiting)) >= PER_LIST:
                yield lists(waiting, number)
                waiting, number = [], number + 1
        if waiting:
            yield lists(waiting, number)

    def answer(received: pd.DataFrame) -> pd.DataFrame:
        values = [decode(c, n, below) for c, n in zip(received["code"], received["n"])]
        seen, times = np.unique(np.concatenate(values), return_counts=True)
        repeated = seen[times > 1]
        return received[["owner", "list"]].assign(bitmap=[np.packbits(np.isin(v, repeated, assume_unique=True)).tobytes() for v in values])

    def flagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, n, code, bitmap in zip(batch["owner"], batch["n"], batch["code"], batch["bitmap"]):
                marks = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n).astype(bool)
                yield pd.DataFrame({"print": decode(code, n, below)[marks] + (owner << below)})

    sent = saved(prints.mapInPandas(send, "owner long, list long, n long, code binary"), "fingerprint-lists")
    bitmaps = sent.groupBy("owner").applyInPandas(answer, "owner long, list long, bitmap binary")
    return sent.join(bitmaps, ["owner", "list"]).select("owner", "n", "code", "bitmap").mapInPandas(flagged, "print long").distinct()


def exact_copies(docs: DataFrame, carry_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they differ at most in the case of A-Z; a null text equals an empty one.
    Of equal texts the row with the largest ``doc_id`` is kept, and ``keep_id`` is that id.
    Null ids come last; of rows that share the largest id just one is kept.
    With ``carry_rows`` the whole original row follows as the struct ``document``, so other
    columns may have any names.  An empty table gives no rows.
    """
    n = docs.count()
    width = max(12, n.bit_length() + SPARE)
    owners_log2 = (n // PER_OWNER).bit_length() + 3
    text = normalised(F.col("text"))
    printed = F.shiftrightunsigned(F.xxhash64("normal"), 64 - width).alias("print")
    repeated = small(saved(repeated_fingerprints(docs.select(text.alias("normal")).select(printed), width, owners_log2), "suspects"))
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if carry_rows else []
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("normal"), *own)
        .withColumn("text_sha256", F.sha2(F.col("normal").cast("binary"), 256)).withColumn("print", printed)
        .join(repeated.withColumn("suspect", F.lit(True)), "print", "left")
        .withColumn("normal", F.when(F.col("suspect"), F.col("normal"))).drop("print")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = saved(rows, "texts")
    suspects = rows.where("suspect")
    by_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = saved(
        suspects.groupBy("text_sha256", "normal")
        .agg(F.max("doc_id").alias("keep_id"), F.max_by("row", by_id).alias("keep_row"), F.count(F.lit(1)).alias("group_size"))
        .drop("normal"), "copies")
    carried = ["document"] if carry_rows else []
    return (
        rows.where("suspect IS NULL")
        .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", *carried)
        .unionByName(suspects.join(groups, "text_sha256").select(
            "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", *carried))
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with their columns."""
    return exact_copies(docs, carry_rows=True).where("kept").select("document.*")
