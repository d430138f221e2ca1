"""Sketch-based estimates against exact answers."""

import bisect
import os

import pytest

from chatledger.plans import plain_sql, reports
from rowcompare import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_weekly_users_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, exact = duck_rows(data_dir, plain_sql("weekly_users"))
    exact = {w: (t, a) for w, t, a in exact}
    approx = {r.week: (r.total_users, r.active_users) for r in reports.approx_weekly_users(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for week, (t, a) in exact.items():
        for est, true in zip(approx[week], (t, a)):
            if true == 0:
                assert est == 0
            else:
                assert abs(est - true) <= 0.05 * true


LATENCY_VALUES = """
WITH latest AS (
  SELECT message_uuid,
         max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
         max(CASE WHEN status = 'read' THEN "timestamp" END) AS read_at
  FROM raw_statuses GROUP BY message_uuid
)
SELECT DISTINCT CAST(strftime(CAST(m.inserted_at AS DATE), '%Y%W') AS BIGINT) AS week, m.uuid,
       CAST(epoch_us(l.read_at) - epoch_us(l.sent_at) AS DOUBLE) / 1e6 AS gap
FROM raw_messages m JOIN latest l ON m.uuid = l.message_uuid
WHERE m.direction = 'outbound' AND m.inserted_at >= TIMESTAMP '2024-01-01 00:00:00'
  AND l.sent_at IS NOT NULL AND l.read_at IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_latency_quantiles_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duck_rows(data_dir, LATENCY_VALUES)
    by_week = {}
    for week, _, gap in rows:
        by_week.setdefault(week, []).append(gap)
    got = {r.week: r for r in reports.read_latency_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_week)
    for week, values in by_week.items():
        values.sort()
        n = len(values)
        assert got[week].messages == n
        tolerance = max(1.0, 0.01 * n)
        for q, est in ((0.5, got[week].p50_seconds), (0.9, got[week].p90_seconds)):
            assert est in values
            lo, hi = bisect.bisect_left(values, est) + 1, bisect.bisect_right(values, est)
            assert min(abs(r - q * n) for r in range(lo, hi + 1)) <= tolerance
