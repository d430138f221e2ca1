"""Toxicity, source mix and packing.  All texts here are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatledger.llm import jobs, mixing, packing, toxicity

ODD = [(None, None, None), (9001, None, "a"), (9002, "", "b"), (9003, " \n ", None), (9004, "word", None), (9004, "word", None), (9005, "é😀  x" * 3, "")]


def test_misspelt_insults_score_higher(spark):
    draw = random.Random(1)
    clean = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 8))) for _ in range(500)]
    rude = ["wretched", "blockhead", "nitwit", "numbskull"]
    rows = []
    for i in range(900):
        words = draw.choices(clean, k=draw.randint(5, 200))
        if i % 5 == 0:
            words[draw.randrange(len(words))] = draw.choice(rude[:3] if i < 600 else ["wretchedd", "blockheadz", "nitwitt"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 600] + [(-1, None), (None, 1), (5, 0), (10**9, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model, docs).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i], t) for i, _, t in rows if i >= 600]
    toxic, harmless = [s for s, t in held_out if t], [s for s, t in held_out if not t]
    assert np.mean([[a > b for b in harmless] for a in toxic]) > 0.95


@pytest.mark.parametrize(("letters", "rude", "between"), [
    ("abcdefghiklmnoprstu", "blockhead", "-"), ("abcdefghiklmnoprstu", "blockhead", "\u00a0"), ("天地人山水火木金土日月星風雨花", "笨蛋", "")])
def test_insults_count_anywhere_in_texts_without_spaces(letters, rude, between):
    draw = random.Random(6)

    def text(toxic, between):
        words = ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(60)]
        return between.join(words[:50] + [rude] * toxic + words[50:])

    labels = [int(i % 4 == 0) for i in range(600)]
    model = toxicity.train([text(t, " ") for t in labels], labels)
    scorer = toxicity.Scorer(model)
    toxic, harmless = ([scorer.score(text(t, between)) for _ in range(40)] for t in (1, 0))
    assert np.mean([[a > b for b in harmless] for a in toxic]) > 0.95


def test_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(r[0], 6) for r in docs.select(toxicity.toxicity(F.col("text"), model, docs)).collect()} == {0.017986}


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice("aaaabc")) for i in range(3000)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    assert sorted(str(r.doc_id) for r in mix) == sorted(str(r[0]) for r in rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:  # share what is left until no source exceeds its limit
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in order if x not in full) for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in mix:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and r.taken == r.copies * r.size <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 60 for s in order)
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    copies = Counter({r.doc_id: r.copies for r in mix if r.doc_id is not None and r.doc_id < 3000})
    assert Counter(r.doc_id for r in mixing.take_mix(docs).collect() if r.doc_id is not None and r.doc_id < 3000) == +copies


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    draw = random.Random(4)
    counts = {"large": 2000} | {f"small {i}": n for i, n in enumerate([40, 120, 190, 190, 199, 201, 230, 300])}
    rows = [(source, "w " * int(draw.lognormvariate(4, 1))) for source, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, text, source) for i, (source, text) in enumerate(rows)], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, weights=(30, 1, 2, 3)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == len(counts)
    assert {r.source: (r.taken, r.target) for r in found if abs(r.taken - r.target) > 10} == {}


def test_rows_that_share_an_id_are_taken_one_by_one(spark):
    rows = [(None if i % 2 else 7, "w " * (i % 50 + 1), "ab"[i % 3 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, taken = mixing.mix_sources(docs).collect(), Counter()
    for r in mixing.take_mix(docs).collect():
        taken[r.source] += len(r.text.split())
    assert {r.source for r in mix if abs(taken[r.source] - r.target) > 10} == set()


def test_pieces_give_back_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(draw.choices(["the ", "cat", " ", "\n", "  ", "é", "don't", "12", "\t x", "!?", "😀", " \u00a0 "], k=draw.choice([0, 5, 50, 900]))) for _ in range(300)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, None, None), (400, " ", "x"), (401, "<|endoftext|> a", "x"), (402, "a" + 2_000_000 * " " + "b", "x")]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece string"), path, length=256).collect()
    pieces, places = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, _ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for number, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            assert r.length == 256 or number == 0
            at += r.length
        assert at == len(ids)
    for held in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(places) <= 1.05 * sum(r.length for r in found) / 256 + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 0
    assert packing.pack_documents(docs, jobs.default_tokenizer()).count() == 0
