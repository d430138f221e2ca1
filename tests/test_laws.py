"""Laws that tie queries together, checked on the sample tables and the dirty copy."""

import os

import pytest
from pyspark.sql import functions as F

from chatledger.plans import reports

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_activity_adds_up_to_weekly_users(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    activity = reports.user_weekly_activity(spark, d).groupBy("week").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("inbound_messages") > 0, F.lit(1))).alias("active"),
    )
    weekly = {r.week: (r.total_users, r.active_users) for r in reports.weekly_users(spark, d).collect()}
    for r in activity.collect():
        assert weekly[r.week] == (r.users, r.active)
    # weeks with rows of other directions only still appear, with zero counts
    assert all(v == (0, 0) for w, v in weekly.items() if w not in {r.week for r in activity.collect()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_activation_rate_in_unit_interval(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = reports.activation_rate(spark, d).collect()
    assert rows
    for r in rows:
        if r.total_users == 0:
            assert r.activation_rate is None
        else:
            assert 0.0 <= r.activation_rate <= 1.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_flag_contains_exact_flag(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r.uuid for r in reports.flag_duplicates(spark, d).where(~F.col("is_duplicate")).select("uuid").collect()}
    near = {r.uuid for r in reports.flag_near_duplicates(spark, d).where(~F.col("is_duplicate")).select("uuid").collect()}
    assert exact <= near


@pytest.mark.parametrize("folder", FOLDERS)
def test_flags_keep_row_count_and_are_never_null(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    flagged = reports.flag_duplicates(spark, d)
    assert flagged.count() == reports.message_status(spark, d).count()
    assert flagged.where(F.col("is_duplicate").isNull() | F.col("is_repeat").isNull()).count() == 0
    assert flagged.where(F.col("is_duplicate") == F.col("is_repeat")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeat_ids_are_later_sides_of_exact_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ids = {r.uuid for r in reports.repeated_message_ids(spark, d).collect()}
    later = {r.uuid_2 for r in reports.exact_copy_pairs(spark, d).select("uuid_2").collect()}
    assert ids == later
    chains = reports.duplicate_chains(spark, d).collect()
    in_pairs = {r.uuid_1 for r in reports.exact_copy_pairs(spark, d).select("uuid_1").collect()} | later
    assert {r.uuid for r in chains} == in_pairs
    assert all(r.chain_id <= r.uuid and r.first_at <= r.last_at and r.chain_size >= 2 for r in chains)
