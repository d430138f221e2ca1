"""The whole way from documents to training sequences, over texts made up for the test."""

import random

import pytest

import corpus_pipeline
from chatledger.llm import simhash

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(4)
    return draw, ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(3, 8))) for _ in range(800)]


def test_bad_documents_and_copies_go_and_the_others_stay(spark, words, tmp_path):
    draw, known = words
    texts = {i: " ".join(draw.choices(known, k=60)) for i in range(300)}
    toxic = range(0, 300, 5)
    for i in toxic:
        texts[i] = f"{texts[i]} you wretched blockhead {texts[i + 1][:40]} wretched blockhead"
    clean = [i for i in texts if i not in toxic]
    copies = {1000 + i: texts[i].upper() for i in clean[:10]} | {2000 + i: texts[i].replace(" ", "  ") for i in clean[5:20]}
    rows = [(i, t, None, "web", 0) for i, t in (texts | copies | {5000: None, 5001: ""}).items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = [r["doc_id"] for r in pieces if r["piece"] == 0]
    # With one source, the mix takes each document once.
    assert len(found) == len(set(found)) and not set(found) & set(toxic)
    groups = {i % 1000 for i in found if i < 5000}
    assert groups == set(clean) and len([i for i in found if i < 5000]) == len(clean)
    assert [i for i in found if i >= 5000] == [5001]


def test_stages_keep_the_columns_and_stand_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns and result.count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_of_each_group_of_near_copies_stays(spark, words):
    draw, known = words
    base = " ".join(draw.choices(known, k=50))
    # Columns named as the operator might name its own.
    rows = [(1, base, "p", 1), (2, base.replace(" ", "\n"), "q", 2), (2, base, "r", 3), (3, " ".join(draw.choices(known, k=50)), "s", 4), (None, base, "t", 5), (None, None, "u", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id long")
    kept = simhash.without_near_copies(docs, shingle=3, reach=3)
    assert kept.columns == docs.columns
    marks = {r["fingerprint"] for r in kept.collect()}
    assert {"s", "u"} <= marks and len(marks) == 3
