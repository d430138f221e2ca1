"""Score texts with a Katz backoff model of word pairs.

How likely a word is follows from the word before it, if the training texts
hold that pair.  Good-Turing discounts take a little from the counts of rare
pairs, and what they take goes to the words never seen after that word, in
proportion to how common those are at all.  The weight of that share makes
all probabilities after a word sum up to exactly one.

Counting and looking up every pair of a corpus would shuffle each token several
times.  Here documents are encoded in chunks, and a chunk sends each of its distinct
words and pairs just once, sorted and compressed, to the part of the model that owns them.
That part adds up the counts of all chunks, keeps its table, and answers each
chunk in the order of its request.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.golomb import decode, encode
from chatledger.llm.shared import saved

#: Tokens that a chunk holds, about, and that one part of the model should own.
PER_CHUNK, PER_PART = 1_250_000, 2_000_000
#: Pair counts up to this one are discounted.
RARE = 5
#: What a word's count is raised by in the distribution that has no context.
ADDED = 0.1
#: The end of a text; also what stands before its first word.  No word holds a line break.
END = b"\n"

_CHUNK = "chunk long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, words binary, n_tokens long"


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress whole numbers below 2**32, byte by byte of equal weight."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def encode_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Chunks of documents as numbers of words; ``words`` has the hash of each number's word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0

        def chunk() -> pd.DataFrame:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), "<u8", len(numbers))
            row = ((TaskContext.get().partitionId() << 32) + number, ids, held, squeeze(np.array(lengths)), squeeze(np.array(tokens)), hashes.tobytes(), len(tokens))
            return pd.DataFrame([row], columns=["chunk", "doc_ids", "held_out", "lengths", "tokens", "words", "n_tokens"])

        def start() -> tuple:
            new: defaultdict[bytes, int] = defaultdict()
            new.default_factory = new.__len__
            return new, [], [], [], []

        numbers, ids, held, lengths, tokens = start()
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"].astype(object), batch["text"], batch["held_out"]):
                words = (text or b"").lower().split()  # of bytes: just A-Z, and just ASCII white space
                words.append(END)
                tokens.extend(map(numbers.__getitem__, words))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(bool(out))
                lengths.append(len(words))
                if len(tokens) >= PER_CHUNK:
                    yield chunk()
                    number += 1
                    numbers, ids, held, lengths, tokens = start()
        if ids:
            yield chunk()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return rows.mapInPandas(run, _CHUNK)


class _Chunk:
    """What every step needs of a chunk: its tokens, and which of them are for training."""

    def __init__(self, row) -> None:
        self.lengths, self.tokens = expand(row.lengths), expand(row.tokens)
        self.words = np.frombuffer(row.words, "<u8")
        self.trains = np.repeat(~np.array(row.held_out, bool), self.lengths)
        self.order = np.argsort(self.words)  # in which the words are asked for

    def learn(self, answers: list, size: int) -> None:
        """Take in what the model's parts, of up to ``size`` words each, know of the words."""
        answers = sorted(answers, key=lambda a: a["part"])
        self.totals = np.empty(len(self.words), np.int64)
        self.totals[self.order] = np.concatenate([expand(a["totals"]) for a in answers])
        ranks = np.concatenate([expand(a["ranks"]) for a in answers])
        self.ids = np.empty(len(self.words), np.int64)
        self.ids[self.order] = ranks + np.repeat([a["part"] for a in answers], [a["n"] for a in answers]) * size

    def pairs(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs as one number each, and which of them each token ends."""
        of_token = self.ids[self.tokens]
        end = of_token[-1]
        return np.unique((np.concatenate([[end], of_token[:-1]]) << bits) | of_token, return_inverse=True)


def _ask_for_words(parts_log2: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = _Chunk(row)
                words, counts = chunk.words[chunk.order], np.bincount(chunk.tokens[chunk.trains], minlength=len(chunk.words))[chunk.order]
                owners, starts = np.unique(words >> np.uint64(64 - parts_log2), return_index=True)
                for part, own, n in zip(owners.tolist(), np.split(words, starts[1:]), np.split(counts, starts[1:])):
                    yield pd.DataFrame([(part, row.chunk, own.tobytes(), squeeze(n))], columns=["part", "chunk", "words", "counts"])

    return run


def _count_words(asked: pd.DataFrame) -> pd.DataFrame:
    words = [np.frombuffer(w, "<u8") for w in asked["words"]]
    known, at = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(at, np.concatenate(list(map(expand, asked["counts"])))).astype(np.int64)
    ranks = np.split(at, np.cumsum(list(map(len, words)))[:-1])
    first = np.arange(len(asked)) == 0  # the part's sums go along once
    return asked[["part", "chunk"]].assign(n=list(map(len, words)), ranks=list(map(squeeze, ranks)), totals=[squeeze(totals[r]) for r in ranks], size=len(known),
                                           seen=first * np.count_nonzero(totals), train_tokens=first * totals.sum())


def _ask_for_pairs(parts_log2: int, size: int, bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = _Chunk(row)
                chunk.learn(row.answers, size)
                pairs, at = chunk.pairs(bits)
                counts = np.bincount(at[chunk.trains], minlength=len(pairs))
                totals = np.zeros(len(pairs), np.int64)
                totals[at] = chunk.totals[chunk.tokens]
                owners, starts = np.unique((pairs >> bits) // size, return_index=True)
                for part, *own in zip(owners.tolist(), *(np.split(x, starts[1:]) for x in (pairs, counts, totals))):
                    code = encode(own[0] - ((part * size) << bits), 2 * bits)
                    yield pd.DataFrame([(part, row.chunk, len(own[0]), code, squeeze(own[1]), squeeze(own[2]))], columns=["part", "chunk", "n", "pairs", "counts", "totals"])

    return run


def _count_pairs(bits: int, share_of):
    """Counts of pairs, and for each context the number of followers by count, all further counts, and the followers' share without context."""

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        own = [decode(p, n, 2 * bits) for p, n in zip(asked["pairs"], asked["n"])]
        pairs, first, at = np.unique(np.concatenate(own), return_index=True, return_inverse=True)
        counts = np.bincount(at, np.concatenate(list(map(expand, asked["counts"])))).astype(np.int64)
        share = share_of(np.concatenate(list(map(expand, asked["totals"])))[first])
        contexts, of_pair = np.unique(pairs >> bits, return_inverse=True)
        kinds = np.minimum(counts, RARE + 1)
        followers = np.bincount(of_pair * (RARE + 2) + kinds, minlength=len(contexts) * (RARE + 2)).reshape(-1, RARE + 2)[:, 1 : RARE + 1]
        often = np.bincount(of_pair, counts * (counts > RARE), len(contexts))
        seen = np.bincount(of_pair, share * (counts > 0), len(contexts))
        table = np.column_stack([followers, often, seen])
        answers = []
        for k, part in enumerate(np.split(at, np.cumsum(asked["n"])[:-1])):
            asked_contexts = np.unique(of_pair[part])
            answers.append((squeeze(counts[part]), zstandard.compress(table[asked_contexts].T.astype("<f8").tobytes(), 1),
                            np.bincount(counts[counts <= RARE + 1], minlength=RARE + 2).tolist() if k == 0 else None))
        return asked[["part", "chunk"]].assign(counts=[a[0] for a in answers], contexts=[a[1] for a in answers], counts_of_counts=[a[2] for a in answers])

    return run


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Good-Turing discounts of the counts 1 to RARE, as Katz scales them; half a count where the corpus is too small for them."""
    n, r = np.maximum(np.array(counts_of_counts, float), 1e-9), np.arange(1, RARE + 1)
    common = (RARE + 1) * n[RARE + 1] / n[1]
    with np.errstate(all="ignore"):
        found = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    return np.where((found > 0) & (found < 1), found, (r - 0.5) / r)


def pair_probabilities(pairs: np.ndarray, counts: np.ndarray, table: np.ndarray, share: np.ndarray, bits: int, discount: np.ndarray) -> np.ndarray:
    """The probability of each pair's second word after its first; ``share`` is the second word's without context."""
    of_pair = np.unique(pairs >> bits, return_inverse=True)[1]
    followers, often, seen = table[:, :RARE], table[:, RARE], table[:, RARE + 1]
    rare = np.arange(1, RARE + 1)
    total = followers @ rare + often
    kept = followers @ (rare * discount) + often
    total = np.where(total - kept < 1e-9, total + 1, total)  # common followers alone leave nothing: one more count for all others
    backoff = (1 - kept / total) / np.maximum(1 - seen, 1e-300)
    weight = np.concatenate([[0], discount, [1]])[np.minimum(counts, RARE + 1)]
    return np.where(counts > 0, weight * counts / total[of_pair], backoff[of_pair] * share)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model of those for which ``held_out`` is false or null.

    Tokens are the lower-cased words (A-Z only, split at ASCII white space) and one end mark.  Returns, per row of
    ``docs``, ``doc_id, held_out, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (from single words with 0.1 added to each count, all unknown words as one) and ``score`` (with
    the word before, backing off to the base).  A null text is an empty one: just its end mark.
    Fails if there are over about 2**30 distinct words.
    """
    chunks = saved(encode_texts(docs, held_out), "encoded-texts")
    n_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    parts_log2 = max(4, (n_tokens // PER_PART).bit_length())
    words = saved(
        chunks.mapInPandas(_ask_for_words(parts_log2), "part long, chunk long, words binary, counts binary").groupBy("part")
        .applyInPandas(_count_words, "part long, chunk long, n long, ranks binary, totals binary, size long, seen long, train_tokens long"), "word-counts")
    sums = words.agg(F.sum("seen").alias("seen"), F.sum("train_tokens").alias("tokens"), F.max("size").alias("size")).first()
    train_tokens, seen, size = sums["tokens"] or 0, sums["seen"] or 0, sums["size"] or 1
    bits = (size << parts_log2).bit_length()
    if bits > 31:
        raise ValueError("the texts have more distinct words than a pair of them in 64 bits can tell apart")

    def share_of(totals: np.ndarray) -> np.ndarray:
        return (totals + ADDED) / (train_tokens + ADDED * (seen + 1))

    answers = words.groupBy("chunk").agg(F.collect_list(F.struct("part", "n", "ranks", "totals")).alias("answers"))
    informed = chunks.join(answers, "chunk")
    pairs = saved(
        informed.mapInPandas(_ask_for_pairs(parts_log2, size, bits), "part long, chunk long, n long, pairs binary, counts binary, totals binary").groupBy("part")
        .applyInPandas(_count_pairs(bits, share_of), "part long, chunk long, counts binary, contexts binary, counts_of_counts array<long>"), "pair-counts")
    found = pairs.where("counts_of_counts IS NOT NULL").agg(*[F.sum(F.get("counts_of_counts", F.lit(i))) for i in range(RARE + 2)]).first()
    discount = discounts([x or 0 for x in found])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = _Chunk(row)
                chunk.learn(row.answers, size)
                own, at = chunk.pairs(bits)
                told = sorted(row.told, key=lambda t: t["part"])
                table = np.concatenate([np.frombuffer(zstandard.decompress(t["contexts"]), "<f8").reshape(RARE + 2, -1).T for t in told])
                base = share_of(chunk.totals)[chunk.tokens]
                share = np.zeros(len(own))
                share[at] = base
                likely = pair_probabilities(own, np.concatenate([expand(t["counts"]) for t in told]), table, share, bits, discount)
                starts = np.cumsum(chunk.lengths) - chunk.lengths
                known = (chunk.totals > 0)[chunk.tokens].astype(np.int64)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"), "held_out": row.held_out, "n_tokens": chunk.lengths,
                    "n_known": np.add.reduceat(known, starts), "train_tokens": train_tokens,
                    "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(likely)[at], starts)})

    told = pairs.groupBy("chunk").agg(F.collect_list(F.struct("part", "counts", "contexts")).alias("told"))
    return informed.join(told, "chunk").mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
