"""Physical plans: filters reach the scan, no Python runs, and the fact table is read once."""

import os
import re

import pytest

from placement_analytics.operators import approx, quality, report, rollups
from placement_analytics.plans import summary_merge
from placement_analytics.sources.tables import read_report_tables
from tests.conftest import data_root

AS_OF = "2025-05-08T04:00:00Z"


@pytest.fixture(scope="module")
def tables(spark):
    return read_report_tables(spark, os.path.join(data_root(), "sf0.001"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_and_sites_are_pushed_to_the_fact_scan(tables):
    plan = plan_text(report.governance_report(tables, "MLA", as_of=AS_OF))
    # Today is May 7 or 8 depending on the zone; the literal bounds cover every zone.
    assert "GreaterThanOrEqual(event_local_dt,2025-05-07)" in plan
    assert "LessThanOrEqual(event_local_dt,2025-05-09)" in plan
    assert "In(sit_site_id, [MLA])" in plan or "EqualTo(sit_site_id,MLA)" in plan


def test_no_python_evaluation_in_the_report(tables):
    plan = plan_text(report.all_sites_report(tables, AS_OF))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_n_uses_a_group_limit_before_the_shuffle(tables):
    plan = plan_text(report.all_sites_report(tables, AS_OF))
    assert "WindowGroupLimit" in plan


def test_zone_table_is_broadcast(tables):
    plan = plan_text(report.governance_report(tables, "MLA", as_of=AS_OF))
    assert "BroadcastHashJoin" in plan


def test_fact_scan_reads_only_the_columns_it_needs(tables):
    plan = plan_text(report.governance_report(tables, "MLA", as_of=AS_OF))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "prints_qty" in s]
    assert fact
    for s in fact:
        assert "deal_type" not in s and "loaded_at" not in s and "ad_priority" not in s


def test_day_partitioned_facts_are_pruned_by_partition(spark, tables, scratch):
    import os

    from placement_analytics import jobs
    from placement_analytics.sources.schemas import METRICS_DAILY
    from placement_analytics.sources.tables import ReportTables

    table = os.path.join(scratch, "facts")
    jobs.ingest_metrics_daily(spark, os.path.join(data_root(), "sf0.001"), table, os.path.join(scratch, "q"))
    partitioned = ReportTables(
        line_item=tables.line_item,
        campaign=tables.campaign,
        metrics_daily=spark.read.parquet(table).select(*METRICS_DAILY.fieldNames()),
        site_timezone=tables.site_timezone,
    )
    plan = plan_text(report.governance_report(partitioned, "MLA", as_of=AS_OF))
    filters = [line for line in plan.split("\n") if "PartitionFilters: [" in line and "event_local_dt" in line]
    assert filters and "2025-05-07" in filters[0] and "2025-05-09" in filters[0]


@pytest.mark.parametrize(
    "rollup",
    [
        rollups.campaign_delivery_rollup,
        rollups.advertiser_delivery_rollup,
        rollups.top_line_items_global,
        rollups.owner_concentration,
        approx.approx_ctr_quantiles,
    ],
)
def test_live_delivery_is_read_once(tables, rollup):
    scans = re.findall(r"FileScan parquet .*", plan_text(rollup(tables, as_of=AS_OF)))
    # This one joins its own totals back, which plans the reading twice.
    branches = 2 if rollup is rollups.owner_concentration else 1
    assert sum("prints_qty" in scan for scan in scans) == branches
    assert sum("/line_item.parquet" in scan for scan in scans) == branches


@pytest.mark.parametrize("result", [report.all_sites_report, report.report_matrix, rollups.owner_concentration])
def test_rows_and_cluster_totals_share_one_scan_of_the_facts(spark, tables, result):
    # Adaptive execution shows what it reuses only once it has run; large tables are not broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = plan_text(result(tables, as_of=AS_OF))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum("prints_qty" in scan for scan in re.findall(r"FileScan parquet .*", plan)) == 1


def test_orphans_are_found_before_facts_are_summed(tables):
    below_join = plan_text(quality.orphan_delivery(tables.metrics_daily, tables.line_item)).split("ShuffledHashJoin")
    assert len(below_join) == 2 and "Aggregate" not in below_join[1] and "Sort" not in below_join[1]


def test_repeated_facts_are_counted_after_they_met(tables):
    _above, below_exchange = plan_text(quality.fact_duplicate_rows(tables.metrics_daily)).split("Exchange hashpartitioning")
    assert "Aggregate" not in below_exchange


def test_summary_rows_travel_once_per_merge(spark):
    parts = spark.createDataFrame([], "sit_site_id string, event_local_dt date, line_item_id long, row_count long, prints long, clicks long")
    assert plan_text(summary_merge.merge_parts(parts.union(parts))).count("Exchange") == 1
