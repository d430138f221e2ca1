"""Scorers, week labels and elapsed time on small hand-built rows."""

import datetime as dt

import pytest

from chatledger.functions import jaccard, register_similarity_functions, seconds_between, week_key, week_label
from chatledger.functions.timeparts import whole_units_between

# (a, b, word score, bigram score, unicode score)
CASES = [
    ("Hello World", "world hello", 1.0, 2 / 3, 1.0),
    ("hi hi", "hi", 1.0, 1 / 3, 1.0),
    ("hello!", "hello", 0.5, 4 / 5, 1.0),
    ("yes!", "no!", 1 / 3, 0.0, 0.0),
    ("नमस्ते", "धन्यवाद", 1.0, 0.0, 0.0),
    ("👍", "?", 1.0, 0.0, 0.0),
    (None, "", 1.0, 0.0, 0.0),
    ("café", "caf", 0.5, 2 / 3, 0.0),
    ("café", "cafe", 0.0, 0.5, 0.0),
    ("clear", "claer", 0.0, 1 / 7, 0.0),
    ("hello", "helllo", 0.0, 1.0, 0.0),
    ("a", "a", 1.0, 0.0, 1.0),
    ("a_b", "a b", 0.0, 0.0, 0.0),
    ("👍", "👍", 1.0, 0.0, 0.0),
    ("👍👍x", "x👍👍", 1.0, 1 / 3, 1.0),
    ("line\nbreak", "line break", 1.0, 7 / 11, 1.0),
    ("OK!", "ok", 0.5, 0.5, 1.0),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(a, b) for a, b, *_ in CASES], "a string, b string")


@pytest.mark.parametrize("scorer,idx", [("word", 2), ("bigram", 3), ("unicode", 4)])
def test_scores(cases, scorer, idx):
    got = [r[0] for r in cases.select(jaccard("a", "b", scorer)).collect()]
    want = [c[idx] for c in CASES]
    assert got == pytest.approx(want)


@pytest.mark.parametrize("scorer", ["word", "bigram", "unicode"])
def test_scores_symmetric_and_bounded(cases, scorer):
    rows = cases.select(jaccard("a", "b", scorer).alias("x"), jaccard("b", "a", scorer).alias("y")).collect()
    for r in rows:
        assert r.x == pytest.approx(r.y)
        assert 0.0 <= r.x <= 1.0


def test_sql_functions_match_column_functions(spark, cases):
    register_similarity_functions(spark)
    cases.createOrReplaceTempView("score_cases")
    sql = spark.sql(
        "SELECT word_jaccard(a, b) AS w, bigram_jaccard(a, b) AS g, unicode_jaccard(a, b) AS u FROM score_cases"
    ).collect()
    cols = cases.select(
        jaccard("a", "b", "word").alias("w"), jaccard("a", "b", "bigram").alias("g"),
        jaccard("a", "b", "unicode").alias("u"),
    ).collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in cols]


def test_persistent_sql_functions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS scoring_fns LOCATION '{tmp_path}/scoring_fns.db'")
    names = register_similarity_functions(spark, "scoring_fns")
    assert names == ["scoring_fns.word_jaccard", "scoring_fns.bigram_jaccard", "scoring_fns.unicode_jaccard"]
    assert spark.sql("SELECT scoring_fns.bigram_jaccard('clear', 'claer') AS s").first().s == pytest.approx(1 / 7)


@pytest.mark.parametrize("day,label,key", [
    ("2023-01-01", "2023-00", 202300),
    ("2023-07-01", "2023-26", 202326),
    ("2024-01-01", "2024-01", 202401),
    ("2024-12-30", "2024-53", 202453),
    ("2025-01-01", "2025-00", 202500),
    ("2025-01-06", "2025-01", 202501),
    ("2023-01-02", "2023-01", 202301),
    ("2028-12-31", "2028-52", 202852),
])
def test_week_label_and_key(spark, day, label, key):
    ts = dt.datetime.fromisoformat(day + " 23:59:59")
    row = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(
        week_label("t").alias("w"), week_key("t").alias("k")).first()
    assert (row.w, row.k) == (label, key)


def test_week_matches_strftime_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2040-12-31')) AS d")
    rows = days.select("d", week_label("d").alias("w")).collect()
    bad = [r for r in rows if r.d.strftime("%Y-%W") != r.w]
    assert not bad


@pytest.mark.parametrize("start,end,seconds,hours", [
    ("2024-01-01 00:59:59", "2024-01-01 01:00:01", 2, 0),
    ("2024-01-01 00:00:00.9", "2024-01-01 00:10:01.4", 600, 0),
    ("2024-01-01 02:00:00", "2024-01-01 01:30:00", -1800, 0),
    ("2024-01-01 02:00:00", "2024-01-01 00:30:00", -5400, -1),
    ("2024-01-01 00:00:00", "2024-01-01 01:59:59", 7199, 1),
])
def test_whole_units(spark, start, end, seconds, hours):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))],
                               "s timestamp_ntz, e timestamp_ntz")
    row = df.select(whole_units_between("SECOND", "s", "e").alias("sec"),
                    whole_units_between("HOUR", "s", "e").alias("hr")).first()
    assert (row.sec, row.hr) == (seconds, hours)


def test_seconds_between_keeps_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 1, 500000), dt.datetime(2024, 1, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(seconds_between("s", "e")).first()[0] == pytest.approx(-1.5)


def test_whole_units_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 55), dt.datetime(2024, 3, 10, 3, 5))],
                               "s timestamp_ntz, e timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(whole_units_between("SECOND", "s", "e")).first()[0] == 4200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-10 02:30:00' b, timestamp_ntz'2024-03-10 03:30:00.9' c")
        found = times.select(whole_units_between("SECOND", "a", "b"), whole_units_between("SECOND", "b", "c"), whole_units_between("HOUR", "c", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (3600, 3600, -2)
