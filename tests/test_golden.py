"""The hand-worked case: the report and the audits give the values worked out by hand."""

import pytest

from placement_analytics.operators import audits, report
from placement_analytics.operators.delivery import line_item_performance
from tests.golden import AS_OF, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def report_rows(tables, **kw):
    df = report.governance_report(tables, kw.pop("site_id", "MLA"), as_of=AS_OF, **kw)
    return [
        (r.priority_cluster, r.line_item_id, r.impressions, r.clicks, r.ctr, r.share_of_impressions, r.is_ros)
        for r in df.collect()
    ]


def test_golden_report_in_order(tables):
    assert report_rows(tables) == [
        ("PRIORIDAD_0", 106, 50, 0, 0.0, 1.0, True),
        ("PRIORIDAD_PRINCIPAL", 101, 300, 6, 0.02, 0.75, True),
        ("PRIORIDAD_PRINCIPAL", 102, 100, 1, 0.01, 0.25, False),
        ("PRIORIDAD_PRINCIPAL", 103, 0, 0, None, 0.0, True),
        ("PRIORIDAD_ALTA", 105, 0, 3, None, None, False),
        ("PRIORIDAD_MEDIA", 104, 640, 41, 0.064063, 1.0, False),
    ]


def test_one_row_per_cluster_keeps_shares_computed_before_the_cut(tables):
    rows = report_rows(tables, max_rows_per_cluster=1)
    assert [r[1] for r in rows] == [106, 101, 105, 104]
    assert rows[1][5] == 0.75


def test_ros_only_recomputes_shares_after_the_audience_filter(tables):
    rows = report_rows(tables, ros_filter="ros_only")
    assert [r[1] for r in rows] == [106, 101, 103]
    assert rows[1][5] == 1.0


def test_last_seven_days_excludes_the_eighth_day(tables):
    rows = report_rows(tables, time_window="last_7_days")
    principal = [(r[1], r[2], r[5]) for r in rows if r[0] == "PRIORIDAD_PRINCIPAL"]
    assert principal[:2] == [(102, 600, 0.6), (101, 400, 0.4)]


def test_site_a_day_behind_uses_its_own_today(tables):
    rows = report_rows(tables, site_id="MLM")
    assert [(r[1], r[2], r[3]) for r in rows] == [(111, 80, 2)]


def test_end_date_text_and_labels(tables):
    r = report.governance_report(tables, "MLA", as_of=AS_OF).filter("line_item_id = 103").collect()[0]
    assert r.end_date == "2024-01-16 04:00:00"
    assert (r.time_window_label, r.ros_filter_applied) == ("today", "all")


def test_uncut_shares_sum_to_one_per_delivering_cluster(tables):
    rows = line_item_performance(tables, ["MLA"], "all", "today", AS_OF).collect()
    sums = {}
    for r in rows:
        if r.share_of_impressions is not None:
            sums[r.priority_cluster] = sums.get(r.priority_cluster, 0) + r.share_of_impressions
    assert all(abs(v - 1) < 1e-12 for v in sums.values())


def test_audit_page_values(tables):
    got = {r.page_value: r.line_items_count for r in audits.audit_page_values(tables.line_item).collect()}
    assert got == {
        "ML_MAIN_SLIDER_PRIMARY": 6,
        "ML_MAIN_SLIDER_HIGH": 5,
        "ML_MAIN_SLIDER_MEDIUM": 1,
        "ML_MAIN_SLIDER_LOW": 1,
        "HOME_BANNER": 1,
    }


def test_audit_active_levels(tables):
    got = {
        (r.slider_level, r.campaign_type): (r.li_count, r.campaign_count)
        for r in audits.audit_active_levels(tables.line_item, tables.campaign, "MLA", AS_OF).collect()
    }
    assert got == {
        ("PRIMARY", "PROGRAMMATIC"): (3, 1),
        ("MEDIUM", "PROGRAMMATIC"): (1, 1),
        ("HIGH", "PROGRAMMATIC"): (1, 1),
        ("HIGH", "GUARANTEED"): (1, 1),
    }


def test_audit_targeting_types(tables):
    got = {r.targeting_type: r.li_count for r in audits.audit_targeting_types(tables.line_item).collect()}
    assert got == {"ros": 7, "segmented_dmp": 2, "segmented_audience": 1, "segmented_context": 1, "segmented_geo": 1}


def test_audit_campaign_priorities(tables):
    got = [r.priority for r in audits.audit_campaign_priorities(tables.campaign).collect()]
    assert got == ["BIDDING", "MARKETING", "MPLAY"]


def test_audit_deal_types_covers_eight_days(tables):
    rows = audits.audit_deal_types(tables.metrics_daily, tables.line_item, "MLA", AS_OF).collect()
    assert [(r.deal_type, r.row_count, r.prints) for r in rows] == [(None, 9, 2690)]


def test_audit_product_types(tables):
    rows = audits.audit_product_types(tables.line_item).collect()
    assert [(r.sub_type, r.product_type, r.type, r.cnt) for r in rows] == [("STANDARD", None, None, 12)]


def test_bad_parameters_fail_before_reading(tables):
    with pytest.raises(ValueError):
        report.governance_report(tables, "XXX", as_of=AS_OF)
    with pytest.raises(ValueError):
        report.governance_report(tables, "MLA", ros_filter="some", as_of=AS_OF)
    with pytest.raises(ValueError):
        report.governance_report(tables, "MLA", time_window="week", as_of=AS_OF)
    with pytest.raises(ValueError):
        report.governance_report(tables, "MLA", max_rows_per_cluster=0, as_of=AS_OF)
