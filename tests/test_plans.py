"""Physical plans: no cartesian products, no Python outside the export decoders, pushdown reaches the scan."""

import inspect

import pytest

from chatledger.plans import reports

READ_ONLY_JOBS = [n for n, f in inspect.getmembers(reports, inspect.isfunction)
                  if f.__module__ == reports.__name__ and not n.startswith("_")]
DECODERS = {"csv_messages", "csv_statuses", "workbook_messages", "workbook_statuses"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_and_python_only_in_decoders(spark, sf001, name):
    plan = physical_plan(getattr(reports, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
    if name in DECODERS:
        assert any(node in plan for node in python_nodes)
    else:
        assert not any(node in plan for node in python_nodes)


def test_cutoff_and_direction_reach_the_scan(spark, sf001):
    plan = physical_plan(reports.weekly_read_rate(spark, sf001))
    assert "EqualTo(direction,outbound)" in plan
    assert "GreaterThanOrEqual(in" in plan
    # only the three message columns the metric needs are read
    assert "ReadSchema: struct<uuid:string,direction:string,inserted_at:timestamp_ntz>" in plan
    # status rows that cannot set a time are dropped at the scan
    assert "In(status, [deleted,delivered,failed,read,sent]" in plan


def test_pair_join_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(reports.similar_pairs(spark, sf001))
    assert "message_type" not in plan and "external_id" not in plan
