"""The hand-worked case end to end: report tables, published document, loaded feed, dashboard figures."""

import os

import pytest
from placement_analytics.operators.feed import feed_load
from placement_analytics.plans.publish import publish_dashboard_feed, published_dashboard, read_feed_document
from tests.golden import AS_OF, golden_tables


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    target = os.path.join(str(tmp_path_factory.mktemp("feed")), "data.json")
    publish_dashboard_feed(spark, golden_tables(spark), target, AS_OF)
    return feed_load(read_feed_document(spark, target, snapshot_id=1)).cache()


def mla(df):
    rows = [r for r in df.collect() if r.site == "MLA"]
    assert len(rows) == 1
    return rows[0]


def test_dashboard_of_a_published_document(spark, records, tmp_path):
    target = str(tmp_path / "data.json")
    publish_dashboard_feed(spark, golden_tables(spark), target, AS_OF)
    views = {(r.site, r.ros_filter, r.period): r for r in published_dashboard(spark, target).collect()}
    assert len(views) == 63
    today = views["MLA", "all", "td"]
    assert (today.impressions, today.clicks, today.line_items, today.campaigns, today.ros_pct) == (1090, 51, 6, 2, 50)


def test_dashboard_documents_without_records_and_unreadable_ones(spark, tmp_path):
    def written(text):
        path = tmp_path / f"{abs(hash(text))}.json"
        path.write_text(text)
        return str(path)

    for empty in ("[]", '{"data": []}'):
        rows = published_dashboard(spark, written(empty)).collect()
        assert len(rows) == 63 and {(r.impressions, r.line_items, r.ctr) for r in rows} == {(0, 0, None)}
    for bad in ("", "{", '{"data": 1}', "7"):
        with pytest.raises(ValueError):
            published_dashboard(spark, written(bad))
