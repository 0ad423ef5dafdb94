"""Approximate queries against exact answers computed the slow way, and anomaly flags on planted spikes."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from placement_analytics.operators import anomalies, approx
from placement_analytics.operators.delivery import line_item_performance
from placement_analytics.sources.schemas import METRICS_DAILY
from placement_analytics.sources.tables import read_report_tables
from tests.conftest import data_root

AS_OF = "2025-05-08T04:00:00Z"


@pytest.fixture(scope="module")
def tables(spark):
    return read_report_tables(spark, os.path.join(data_root(), "odd"))


def test_distinct_line_items_within_the_allowed_error(tables):
    est = approx.approx_distinct_line_items(tables.metrics_daily)
    exact = tables.metrics_daily.groupBy("sit_site_id", "event_local_dt").agg(
        F.countDistinct("line_item_id").alias("exact")
    )
    # The null site is a group of its own, so the keys are compared null-safely.
    cond = est["sit_site_id"].eqNullSafe(exact["sit_site_id"]) & (est["event_local_dt"] == exact["event_local_dt"])
    rows = est.join(exact, cond, "full").select(est["line_items"], exact["exact"]).collect()
    assert rows
    for r in rows:
        assert r.line_items is not None and r.exact is not None
        assert abs(r.line_items - r.exact) <= 0.08 * r.exact


def test_ctr_quantiles_are_group_values_near_the_target_rank(tables):
    got = approx.approx_ctr_quantiles(tables, "last_7_days", AS_OF).collect()
    values = (
        line_item_performance(tables, None, "all", "last_7_days", AS_OF)
        .filter("impressions > 0")
        .select("site_id", "priority_cluster", "line_item_id", "ctr")
        .distinct()
        .collect()
    )
    groups = {}
    for v in values:
        groups.setdefault((v.site_id, v.priority_cluster), []).append(v.ctr)
    assert {(r.site_id, r.priority_cluster) for r in got} == set(groups)
    for r in got:
        ordered = sorted(groups[(r.site_id, r.priority_cluster)])
        n = len(ordered)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == value]
            assert ranks, f"{value} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= slack


def test_top_line_items_are_the_exact_heaviest(tables):
    got = approx.approx_top_line_items(tables.metrics_daily, 5).collect()
    totals = (
        tables.metrics_daily.filter(F.col("sit_site_id").isin("MLA", "MLB", "MLM", "MLC", "MLU", "MCO", "MPE"))
        .groupBy("sit_site_id", "line_item_id")
        .agg(F.sum("prints_qty").alias("t"))
        .collect()
    )
    by_site = {}
    for t in totals:
        by_site.setdefault(t.sit_site_id, []).append((t.t if t.t is not None else -math.inf, t.line_item_id))
    for site, items in by_site.items():
        expected = sorted(items, key=lambda x: (-x[0], x[1]))[:5]
        mine = sorted((r for r in got if r.site_id == site), key=lambda r: r.rank)
        assert [r.line_item_id for r in mine] == [i for _t, i in expected]
        assert [r.rank for r in mine] == list(range(1, len(expected) + 1))


def test_anomaly_flags_find_a_planted_spike_and_drop(spark):
    # A made-up steady line item around 1,000 impressions a day, one spike and one near-empty day.
    start = dt.date(2025, 3, 1)
    loaded = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(30):
        prints = 1000 + (i % 5) * 10
        if i == 12:
            prints = 9000
        if i == 20:
            prints = 40
        rows.append((7, "MLA", start + dt.timedelta(days=i), prints, 3, None, None, None, loaded))
    # A short-lived line item without enough history is never judged.
    rows += [(8, "MLA", start + dt.timedelta(days=i), 10 if i else 5000, 0, None, None, None, loaded) for i in range(4)]
    metrics = spark.createDataFrame(rows, METRICS_DAILY)
    flagged = {(r.line_item_id, r.event_local_dt): r.direction for r in anomalies.delivery_anomaly_flags(metrics).collect()}
    assert flagged == {(7, start + dt.timedelta(days=12)): "spike", (7, start + dt.timedelta(days=20)): "drop"}
