"""Repeats found without pairs are the later sides of all pairs, and a burst of equal texts stays cheap."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from chatledger.operators import duplicates as dup
from chatledger.operators import pairs

SCHEMA = "uuid string, masked_from_addr string, masked_addressees string, content string, inserted_at timestamp_ntz"
START = dt.datetime(2024, 5, 1)


def ids(df):
    return sorted(r["uuid"] for r in df.collect())


def mixed_messages(spark):
    rng = random.Random(9)
    gaps = [0, 1, 599, 600, 600.999999, 601, 601.5, 1201, 1202]
    rows, at = [], START
    for i in range(1500):
        at = START + dt.timedelta(seconds=rng.choice(gaps)) if i % 40 == 0 else at + dt.timedelta(seconds=rng.choice(gaps) * rng.choice([0, 1, 0.5]))
        rows.append((f"m{rng.randrange(900)}", rng.choice("ab"), rng.choice(["l", None, "l"]), rng.choice(["Hi there", "there hi hi", "no", None, ""]), at))
    return spark.createDataFrame(rows, SCHEMA)


def test_same_ids_as_all_pairs(spark):
    messages = mixed_messages(spark)
    expected = ids(dup.repeated_message_ids(pairs.similar_pairs(messages)))
    assert len(expected) > 200
    assert ids(dup.find_repeats(messages)) == expected


def test_a_burst_of_equal_texts_takes_time_in_proportion(spark):
    def seconds(n):
        burst = spark.range(n).select(F.col("id").cast("string").alias("uuid"), F.lit("a").alias("masked_from_addr"), F.lit("l").alias("masked_addressees"),
                                      F.lit("hello").alias("content"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") / 1000)).alias("inserted_at"))
        start = time.time()
        assert dup.find_repeats(burst).count() == n - 1
        return time.time() - start

    seconds(1_000)
    assert seconds(200_000) < 40 * max(0.5, seconds(10_000))  # all pairs would take 400 times as long


def test_texts_move_once_in_the_search_for_repeats(spark):
    plan = dup.find_repeats(mixed_messages(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the messages, then the ids found


def test_copy_pairs_are_all_pairs_with_the_same_words(spark):
    messages = mixed_messages(spark)
    expected = sorted(map(tuple, pairs.similar_pairs(messages).where("similarity = 1").collect()))
    assert len(expected) > 200
    assert sorted(map(tuple, pairs.copy_pairs(messages).collect())) == expected


def test_different_texts_close_together_are_not_compared_pair_by_pair(spark):
    def seconds(n):
        busy = spark.range(n).select(F.col("id").cast("string").alias("uuid"), F.lit("a").alias("masked_from_addr"), F.lit("l").alias("masked_addressees"),
                                     F.concat(F.lit("lesson "), F.col("id")).alias("content"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") / 100)).alias("inserted_at"))
        start = time.time()
        assert pairs.copy_pairs(busy).count() == 0
        return time.time() - start

    seconds(100)
    assert seconds(20_000) < 10 * max(0.5, seconds(1_000))  # all pairs would take 400 times as long
