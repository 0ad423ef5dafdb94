"""The hand-worked case: roll-ups, audits, timelines and feeds give the rows worked out by hand."""

import datetime as dt

import pytest

from placement_analytics.operators import audits, delivery, feed, inventory, report, rollups, timeline
from placement_analytics.operators.delivery import line_item_performance
from tests.golden import AS_OF, golden_tables
from tests.helpers import assert_same_rows, rows_of

PRINCIPAL, ALTA, MEDIA, FIRST = "PRIORIDAD_PRINCIPAL", "PRIORIDAD_ALTA", "PRIORIDAD_MEDIA", "PRIORIDAD_0"


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


ROLLUPS = {
    "campaign_delivery_rollup": [("MLA", 1, 5, 1040, 51, 51 / 1040), ("MLA", 2, 1, 50, 0, 0.0), ("MLM", 5, 1, 80, 2, 0.025)],
    "advertiser_delivery_rollup": [("MLA", 9, 1, 5, 1040, 51, 51 / 1040), ("MLA", 10, 1, 1, 50, 0, 0.0), ("MLM", 0, 1, 1, 80, 2, 0.025)],
    "top_line_items_global": [
        (1, "MLA", 104, 640, 41, 41 / 640),
        (2, "MLA", 101, 300, 6, 0.02),
        (3, "MLA", 102, 100, 1, 0.01),
        (4, "MLM", 111, 80, 2, 0.025),
        (5, "MLA", 106, 50, 0, 0.0),
        (6, "MLA", 103, 0, 0, None),
        (7, "MLA", 105, 0, 3, None),
    ],
    "idle_live_items": [("MLA", ALTA, 105, 1, dt.datetime(2024, 2, 1)), ("MLA", PRINCIPAL, 103, 1, dt.datetime(2024, 1, 16, 4))],
    "expired_still_delivering": [],
    "targeting_by_cluster": [
        ("MLA", FIRST, "ros", 1, 1, 50),
        ("MLA", ALTA, "segmented_dmp", 1, 1, 0),
        ("MLA", MEDIA, "segmented_context", 1, 1, 640),
        ("MLA", PRINCIPAL, "ros", 2, 2, 300),
        ("MLA", PRINCIPAL, "segmented_dmp", 1, 1, 100),
        ("MLM", PRINCIPAL, "ros", 1, 1, 80),
    ],
    "cluster_concentration": [
        ("MLA", FIRST, 1, 50, 1.0, 1.0, 1.0),
        ("MLA", ALTA, 1, 0, None, None, None),
        ("MLA", MEDIA, 1, 640, 1.0, 1.0, 1.0),
        ("MLA", PRINCIPAL, 3, 400, 0.75, 1.0, 0.75**2 + 0.25**2),
        ("MLM", PRINCIPAL, 1, 80, 1.0, 1.0, 1.0),
    ],
    # Line item 101 had 1000 impressions on the last day of the week before.
    "week_over_week": [
        ("MLA", FIRST, 1, 50, 0, None),
        ("MLA", ALTA, 1, 0, 0, None),
        ("MLA", MEDIA, 1, 640, 0, None),
        ("MLA", PRINCIPAL, 3, 1000, 1000, 0.0),
        ("MLM", PRINCIPAL, 1, 80, 0, None),
    ],
    "export_cap_overflow": [("MLA", c, n, n, 0, 0) for c, n in ((FIRST, 1), (ALTA, 1), (MEDIA, 1), (PRINCIPAL, 3))] + [("MLM", PRINCIPAL, 1, 1, 0, 0)],
    "expiring_live_items": [("MLA", PRINCIPAL, 103, 1, dt.datetime(2024, 1, 16, 4), 0.0, 0, 0)],
    "owner_concentration": [("MLA", 2, 1090, 9, 1040 / 1090, 1.0, (1040**2 + 50**2) / 1090**2), ("MLM", 1, 80, 0, 1.0, 1.0, 1.0)],
}


@pytest.mark.parametrize("name", sorted(ROLLUPS))
def test_rollup(tables, name):
    expected = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in ROLLUPS[name]]
    assert_same_rows(rows_of(getattr(rollups, name)(tables, as_of=AS_OF)), expected)


def test_daily_series_fills_days_without_delivery(tables):
    rows = rows_of(rollups.line_item_daily_series(tables, as_of=AS_OF))
    delivered = {r[:3]: r[3:] for r in rows if r[3:] != (0, 0)}
    assert len(rows) == 7 * 7
    day = lambda n: dt.date(2024, 1, n)
    assert delivered == {
        ("MLA", 101, day(10)): (100, 0),
        ("MLA", 101, day(16)): (300, 6),
        ("MLA", 102, day(15)): (500, 5),
        ("MLA", 102, day(16)): (100, 1),
        ("MLA", 104, day(16)): (640, 41),
        ("MLA", 105, day(16)): (0, 3),
        ("MLA", 106, day(16)): (50, 0),
        ("MLM", 111, day(15)): (80, 2),
    }
    # The site in Mexico is still on the fifteenth, so its week starts a day earlier.
    assert min(r[2] for r in rows if r[0] == "MLM") == day(9)


def test_live_items_and_their_clusters(tables):
    live = inventory.priority_clusters(tables.line_item, tables.campaign, None, AS_OF)
    clusters = {101: PRINCIPAL, 102: PRINCIPAL, 103: PRINCIPAL, 104: MEDIA, 105: ALTA, 106: FIRST, 111: PRINCIPAL}
    assert {r.line_item_id: r.priority_cluster for r in live.collect()} == clusters


def test_live_counts_over_time(tables):
    """Line item 103 ends at the first instant and is gone at the second."""
    rows = timeline.live_items_by_day(tables, [AS_OF, AS_OF + dt.timedelta(hours=1)]).filter("site_id = 'MLA'")
    counts = [(r.priority_cluster, r.live_rows, r.ros_line_items) for r in rows.orderBy("instant", "priority_cluster").collect()]
    assert counts == [(FIRST, 1, 1), (ALTA, 1, 0), (MEDIA, 1, 0), (PRINCIPAL, 3, 2), (FIRST, 1, 1), (ALTA, 1, 0), (MEDIA, 1, 0), (PRINCIPAL, 2, 1)]


def test_targeting_labels_and_their_audit(tables):
    labels = {r.line_item_id: r.targeting_type for r in inventory.classify_targeting(tables.line_item).collect()}
    segmented = {102: "segmented_dmp", 104: "segmented_context", 105: "segmented_dmp", 107: "segmented_geo", 108: "segmented_audience"}
    assert labels == {i: segmented.get(i, "ros") for i in range(101, 113)}
    counted = {"ros": 7, "segmented_audience": 1, "segmented_context": 1, "segmented_dmp": 2, "segmented_geo": 1}
    assert dict(rows_of(audits.audit_targeting_types(tables.line_item))) == counted


def test_active_levels(tables):
    rows = rows_of(audits.audit_active_levels(tables.line_item, tables.campaign, "MLA", AS_OF))
    assert_same_rows(rows, [("HIGH", "GUARANTEED", 1, 1), ("HIGH", "PROGRAMMATIC", 1, 1), ("MEDIUM", "PROGRAMMATIC", 1, 1), ("PRIMARY", "PROGRAMMATIC", 3, 1)])


def test_feed_counters_of_three_periods(tables):
    columns = ["site", "c", "li", "impr", "clk", "impr_yd", "clk_yd", "impr_td", "clk_td"]
    expected = [
        ("MLA", FIRST, 106, 50, 0, 0, 0, 50, 0),
        ("MLA", ALTA, 105, 0, 3, 0, 0, 0, 3),
        ("MLA", MEDIA, 104, 640, 41, 0, 0, 640, 41),
        ("MLA", PRINCIPAL, 101, 400, 6, 0, 0, 300, 6),
        ("MLA", PRINCIPAL, 102, 600, 6, 500, 5, 100, 1),
        ("MLA", PRINCIPAL, 103, 0, 0, 0, 0, 0, 0),
        ("MLM", PRINCIPAL, 111, 80, 2, 0, 0, 80, 2),
    ]
    assert_same_rows(rows_of(feed.multi_period_feed(tables, AS_OF), columns), expected)


def test_window_and_all_sites_rows(tables):
    today = {101: (300, 6), 102: (100, 1), 104: (640, 41), 105: (0, 3), 106: (50, None), 111: (80, 2)}
    assert {r.line_item_id: (r.impressions, r.clicks) for r in delivery.window_metrics(tables, as_of=AS_OF).collect()} == today
    everything = [106, 101, 102, 103, 105, 104, 111]
    assert [r.line_item_id for r in report.all_sites_report(tables, as_of=AS_OF).collect()] == everything
    assert sorted(r.line_item_id for r in line_item_performance(tables, as_of=AS_OF).collect()) == sorted(everything)
