"""Fetched feed documents of every shape, parsed into records (all documents made up for the test)."""

import datetime as dt

import pytest

from placement_analytics.operators.feed import feed_load, feed_snapshot_diff, feed_snapshot_quarantine
from placement_analytics.sources.schemas import FEED_SNAPSHOT

T0 = dt.datetime(2025, 5, 8, 4, tzinfo=dt.timezone.utc)

DOCS = [
    (1, T0, '{"data": [{"site": "MLA", "li": 11, "camp": 5, "impr": "12", "clk": 3.7, "ctr": "0.25", "ros": true,'
            ' "li_name": "Caf\\u00e9 PRAIA", "impr_td": " 4 ", "owner": 77}], "generated_at": "x"}'),
    (2, T0 + dt.timedelta(hours=1), '[\n  {"site": "MLA", "li": 12.0, "camp": 5.5, "impr": "n/a", "ros": "true", "c": null},\n'
                                     '  "not a record",\n  {"site": "MLB", "li": 11, "impr": null, "clk": "", "ctr": "x"}\n]'),
    (3, T0 + dt.timedelta(hours=2), '{"data": []}'),
    (4, T0 + dt.timedelta(hours=3), '{"data": null, "error": "upstream timeout"}'),
    (5, T0 + dt.timedelta(hours=4), '{"data": [{"site": "MLA", "li": 11}'),
    (6, T0 + dt.timedelta(hours=5), "<html><body>502 Bad Gateway</body></html>"),
    (7, T0 + dt.timedelta(hours=6), '{"generated_at": "x"}'),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, FEED_SNAPSHOT)


def test_records_and_defaults(docs):
    rows = {(r.snapshot_id, r.record_index): r for r in feed_load(docs).collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 2)]
    first = rows[(1, 0)]
    assert (first.site, first.li, first.camp, first.impr, first.clk, first.ctr, first.ros) == ("MLA", 11, 5, 12, 3, 0.25, True)
    assert (first.li_name, first.praia, first.impr_td, first.owner, first.impr_yd) == ("Café PRAIA", 1, 4, "77", 0)
    second = rows[(2, 0)]
    assert (second.li, second.camp, second.impr, second.ros, second.c, second.praia) == (12, None, 0, False, None, 0)
    third = rows[(2, 2)]
    assert (third.site, third.impr, third.clk, third.ctr) == ("MLB", 0, 0, None)


def test_quarantine_reasons(docs):
    got = {r.snapshot_id: r.reason for r in feed_snapshot_quarantine(docs).collect()}
    assert got == {4: "wrong_shape", 5: "unparsable", 6: "unparsable", 7: "wrong_shape"}


def test_every_snapshot_is_either_loaded_or_quarantined(docs):
    loaded = {r.snapshot_id for r in feed_load(docs).select("snapshot_id").distinct().collect()}
    quarantined = {r.snapshot_id for r in feed_snapshot_quarantine(docs).collect()}
    assert not loaded & quarantined
    assert loaded | quarantined | {3} == {1, 2, 3, 4, 5, 6, 7}


def test_diff_between_consecutive_snapshots(docs):
    got = sorted(
        (r.snapshot_id, r.previous_snapshot_id, r.site, r.change, r.line_items)
        for r in feed_snapshot_diff(feed_load(docs)).collect()
    )
    assert got == [(2, 1, "MLA", "added", 1), (2, 1, "MLA", "removed", 1), (2, 1, "MLB", "added", 1)]


def test_snapshot_links_cross_days_and_break_ties_by_id(spark):
    from placement_analytics.operators.feed import snapshot_links

    day = dt.timedelta(days=1)
    snaps = spark.createDataFrame(
        [(10, T0), (9, T0), (11, T0 + dt.timedelta(hours=5)), (12, T0 + 3 * day), (13, T0 + 3 * day + dt.timedelta(minutes=1))],
        "snapshot_id long, fetched_at timestamp",
    )
    got = sorted((r.snapshot_id, r.previous_snapshot_id) for r in snapshot_links(snaps).collect())
    assert got == [(10, 9), (11, 10), (12, 11), (13, 12)]
