"""Laws that tie the queries together, checked on the dirty sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from placement_analytics.operators import delivery, report, rollups
from placement_analytics.sources.tables import ReportTables, read_report_tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of

AS_OF = "2025-05-08T04:00:00Z"


@pytest.fixture(scope="module")
def tables(spark):
    return read_report_tables(spark, os.path.join(data_root(), "odd"))


def test_audience_modes_partition_all(tables):
    def rows(mode):
        df = delivery.line_item_performance(tables, None, mode, "today", AS_OF)
        return rows_of(df, ["site_id", "priority_cluster", "line_item_id", "impressions", "clicks", "is_ros"])

    assert_same_rows(rows("ros_only") + rows("segmented_only"), rows("all"))


def test_uncut_shares_sum_to_one(tables):
    df = delivery.line_item_performance(tables, None, "all", "last_7_days", AS_OF)
    sums = df.groupBy("site_id", "priority_cluster").agg(
        F.sum("impressions").alias("i"), F.sum("share_of_impressions").alias("s")
    )
    for r in sums.collect():
        if r.i:
            assert abs(r.s - 1) < 1e-9


def test_top_n_is_a_prefix_of_top_n_plus_one(tables):
    three = rows_of(report.governance_report(tables, "MLB", max_rows_per_cluster=3, as_of=AS_OF))
    four = rows_of(report.governance_report(tables, "MLB", max_rows_per_cluster=4, as_of=AS_OF))
    assert set(three) <= set(four)
    assert len(four) - len(three) <= 4


def test_all_sites_report_is_the_union_of_site_reports(tables):
    union = []
    for site in ("MLA", "MLB", "MLM", "MLC", "MLU", "MCO", "MPE"):
        union += [(site,) + r for r in rows_of(report.governance_report(tables, site, "all", "today", 200, AS_OF))]
    assert rows_of(report.all_sites_report(tables, AS_OF)) == union


def test_daily_series_sums_to_the_seven_day_window(tables):
    series = rollups.line_item_daily_series(tables, AS_OF, 7).groupBy("site_id", "line_item_id").agg(
        F.sum("impressions").alias("impressions")
    )
    perf = (
        delivery.line_item_performance(tables, None, "all", "last_7_days", AS_OF)
        .select("site_id", "line_item_id", "impressions")
        .distinct()
    )
    assert_same_rows(rows_of(series), rows_of(perf, series.columns))


def test_repartitioned_inputs_give_the_same_report(tables):
    shuffled = ReportTables(
        line_item=tables.line_item.repartition(5),
        campaign=tables.campaign.repartition(3),
        metrics_daily=tables.metrics_daily.repartition(7, "line_item_id"),
        site_timezone=tables.site_timezone,
    )
    assert rows_of(report.all_sites_report(shuffled, AS_OF)) == rows_of(report.all_sites_report(tables, AS_OF))


def test_report_matrix_modes_agree_with_all(tables):
    m = report.report_matrix(tables, AS_OF)
    for window in ("today", "last_7_days"):
        part = m.filter(F.col("time_window_label") == window)
        cols = ["site_id", "priority_cluster", "line_item_id", "impressions", "clicks"]
        split = rows_of(part.filter("ros_filter_applied != 'all'"), cols)
        assert_same_rows(split, rows_of(part.filter("ros_filter_applied = 'all'"), cols))


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Santiago"])
def test_results_do_not_depend_on_the_session_zone(spark, tables, zone):
    from placement_analytics.operators import quality

    def run():
        return (
            rows_of(report.all_sites_report(tables, AS_OF)),
            rows_of(quality.late_arrivals(tables.metrics_daily)),
            rows_of(quality.delivery_out_of_flight(tables.metrics_daily, tables.line_item, tables.site_timezone)),
        )

    expected = run()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == expected[0]
    assert_same_rows(got[1], expected[1])
    assert_same_rows(got[2], expected[2])


def test_feed_today_counters_equal_window_metrics(tables):
    from placement_analytics.operators.feed import multi_period_feed

    feed = multi_period_feed(tables, AS_OF, cap=None).select("site", "li", "impr_td", "clk_td").distinct()
    today = delivery.window_metrics(tables, None, "today", AS_OF)
    joined = feed.join(today, (feed.site == today.site_id) & (feed.li == today.line_item_id), "left").collect()
    assert joined
    for r in joined:
        assert r.impr_td == (r.impressions or 0)
        assert r.clk_td == (r.clicks or 0)
