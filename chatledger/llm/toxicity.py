"""Toxicity scores from averaged subword embeddings.

A word is a bag of character n-grams, each with a small vector, so a new
misspelling of an insult shares most vectors with spellings seen before.  The
vectors of a passage are averaged and go into a linear softmax; vectors and
softmax are trained together in numpy.  Since one insult is lost in the average of a
long text, the average runs over windows of a few words, and a text is
as toxic as its most toxic window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatledger.llm.shared import per_worker

#: Vectors of n-grams, by a hash of the n-gram.
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words in a window.
WINDOW = 3
#: Words of more bytes than this are cut into pieces of ``PIECE`` bytes, one every ``STEP`` bytes.
LONG, PIECE, STEP = 32, 12, 4
#: Words whose scores a worker remembers before it starts anew.
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs of the trained model: each n-gram's part in the softmax's margin, and the bias."""

    margins: np.ndarray
    bias: float


def ngrams(word: bytes) -> list[int]:
    """Buckets of a word's n-grams of 3 to 5 bytes, with marks at its ends, and of the whole word."""
    marked = b"<" + word + b">"
    grams = [marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)] or [marked]
    return [zlib.crc32(g) % BUCKETS for g in [*grams, marked]]


def _words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, very long ones in pieces.

    A text in Chinese, or one joined by hyphens, can be a single word.  Its pieces overlap,
    so no n-gram is lost, and they fill windows as short as those of other texts.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    if max(map(len, words), default=0) <= LONG:
        return words
    return [piece for w in words for piece in ([w] if len(w) <= LONG else [w[i : i + PIECE] for i in range(0, len(w) - PIECE + STEP, STEP)])]


class _Trainer:
    """Stochastic gradient descent on the vectors and the softmax at once.

    ``grams`` holds the n-grams of each distinct word, ``words`` the numbers of
    the words of all windows in a row, and ``starts`` where each window begins.
    """

    def __init__(self, grams: list[np.ndarray], words: np.ndarray, starts: np.ndarray, seed: int = 5) -> None:
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        self.softmax = self.random.normal(0, 0.1, (DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.seen = np.zeros(BUCKETS)  # squared slopes so far: n-grams met often move in smaller steps
        self.grams, self.words, self.starts = grams, words, starts
        self.per_word = np.array([len(g) for g in grams])
        self.sizes = np.add.reduceat(self.per_word[words], starts)
        self.ends = np.append(starts[1:], len(words))

    def margins(self) -> np.ndarray:
        """By how much each n-gram speaks for toxic; a window's margin is their average and the bias."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def scores(self) -> np.ndarray:
        of_word = np.add.reduceat(self.margins()[np.concatenate(self.grams)], np.cumsum(self.per_word) - self.per_word)
        return np.add.reduceat(of_word[self.words], self.starts) / self.sizes

    def learn(self, chosen: np.ndarray, labels: np.ndarray, rate: float, batch: int = 256) -> None:
        chosen = self.random.permutation(chosen)
        for part in np.array_split(chosen, max(1, len(chosen) // batch)):
            sizes = self.sizes[part]
            grams = np.concatenate([self.grams[w] for i in part for w in self.words[self.starts[i] : self.ends[i]]])
            means = np.add.reduceat(self.vectors[grams], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            logits = means @ self.softmax + self.bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            slope = np.repeat(error @ self.softmax.T / sizes[:, None], sizes, axis=0)
            self.softmax -= rate * means.T @ error / len(part)
            self.bias -= rate * error.mean(axis=0)
            met, place = np.unique(grams, return_inverse=True)
            total = np.stack([np.bincount(place, slope[:, k], len(met)) for k in range(DIMENSIONS)], axis=1)
            self.seen[met] += (total**2).mean(axis=1)
            self.vectors[met] -= rate * total / np.sqrt(self.seen[met] + 1e-8)[:, None]


def train(texts: list[str | None], labels: list[int], rounds: int = 20, rate: float = 0.3) -> ToxicityModel:
    """Fit the model to whole texts with labels 0 or 1.

    Only some windows of a toxic text are toxic, and nobody says which.  After a
    first pass over windows of all kinds, every round takes from each text the two
    windows that the model finds most toxic just now: toxic texts teach with their
    insults, clean ones with what was taken for one.  Clean texts add a window
    at random.
    """
    if not texts:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -4.0)
    numbers: dict[bytes, int] = {}
    words, starts, owner = [], [], []
    for i, text in enumerate(texts):
        own = [numbers.setdefault(w, len(numbers)) for w in _words(text) or [b""]]
        starts += range(len(words), len(words) + len(own), WINDOW)
        owner += [i] * -(-len(own) // WINDOW)
        words += own
    trainer = _Trainer([np.array(ngrams(w)) for w in numbers], np.array(words), np.array(starts))
    text_of = np.array(owner)
    toxic = np.array(labels, dtype=np.int64)[text_of]
    trainer.learn(trainer.random.permutation(len(starts))[: 8 * len(texts)], toxic, rate)
    rank = np.arange(len(text_of)) - np.searchsorted(text_of, text_of)
    for done in range(rounds):
        suspicious = np.lexsort((-trainer.scores(), text_of))[rank < 2]
        any_clean = np.lexsort((trainer.random.random(len(text_of)), text_of))[rank < 1]
        chosen = np.concatenate([suspicious, any_clean[toxic[any_clean] == 0]])
        trainer.learn(chosen, toxic, rate * (1 - done / rounds))
    return ToxicityModel(trainer.margins().astype(np.float32), float(trainer.bias[1] - trainer.bias[0]))


class _WordSums(dict):
    """Of each word, its n-grams' summed margins (real part) and their number (imaginary part)."""

    def __init__(self, margins: list[float]) -> None:
        super().__init__()
        self.margins = margins

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= REMEMBERED:
            self.clear()
        grams = ngrams(word)
        found = self[word] = complex(sum(map(self.margins.__getitem__, grams)), len(grams))
        return found


class Scorer:
    """Scores texts; remembers what each word adds, as most words come again and again."""

    def __init__(self, model: ToxicityModel) -> None:
        self.bias, self.known = model.bias, _WordSums(model.margins.tolist())

    def __reduce__(self):
        return Scorer, (ToxicityModel(np.array(self.known.margins, np.float32), self.bias),)

    def score(self, text: str | None) -> float:
        words = _words(text) or [b""]
        sums = np.zeros(len(words) + 1, np.complex128)
        np.cumsum(np.fromiter(map(self.known.__getitem__, words), np.complex128, len(words)), out=sums[1:])
        width = min(WINDOW, len(words))
        inside = sums[width:] - sums[:-width]
        margin = self.bias + float((inside.real / inside.imag).max())
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_clean: int = 3000) -> ToxicityModel:
    """Train on the whole texts of a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out).  At most
    ``most_toxic`` and ``most_clean`` documents of the two labels are drawn by a
    hash of their ids; training runs in one task and returns half a megabyte.
    Without labels every text gets one low score.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, most_toxic), (0, most_clean))]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values(["doc_id", "text"])
        model = train(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame({"margins": [model.margins.tobytes()], "bias": [model.bias]})

    trained = sample.repartition(1).mapInPandas(run, "margins binary, bias double").first()
    return ToxicityModel(np.frombuffer(trained["margins"], np.float32), trained["bias"]) if trained else train([], [])


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """The score of a text column of ``docs``, from 0 to 1; a null text counts as empty."""
    scorer = per_worker(docs.sparkSession, Scorer(model))

    @F.pandas_udf(T.DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([scorer().score(t) for t in batch], dtype="float64")

    return score(text)
