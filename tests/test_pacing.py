"""Pacing and site days on hand-worked rows; the instant is May 8 in MLA and still May 7 in MLM."""

import datetime as dt

import pytest

from placement_analytics.operators.pacing import pacing_against_flight
from placement_analytics.operators.quality import site_zone_change_audit

NOW = "2025-05-08T04:00:00Z"


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("MLA", "America/Argentina/Buenos_Aires"), ("MLM", "America/Mexico_City")], "site_id string, tz string")


@pytest.fixture(scope="module")
def facts(spark):
    def day(n):
        return dt.date(2025, 5, n)

    rows = [
        (1, "MLA", day(4), 1000),
        (1, "MLA", day(6), 30),
        (1, "MLA", day(8), 10),
        (1, "MLM", day(7), 5),
        (1, "MLM", day(8), 7),
        (1, "MLM", day(8), 7),
        (1, "MLM", day(8), None),
        (1, "other", day(7), 900),
        (2, "MLA", day(7), None),
        (3, "MLM", day(8), 4),
    ]
    return spark.createDataFrame(rows, "line_item_id long, sit_site_id string, event_local_dt date, prints_qty long")


def test_pacing(spark, zones, facts):
    flights = spark.sql(
        """select id line_item_id, timestamp(a) start_date, timestamp(b) end_date from values
        (1, '2025-05-06T04:00:00Z', '2025-05-10T04:00:00Z'), (1, '2025-05-06T04:00:00Z', '2025-05-10T04:00:00Z'),
        (2, '2025-05-08T04:00:00Z', '2025-05-09T00:00:00Z'), (4, '2025-05-07T04:00:00Z', '2025-05-09T04:00:00Z'),
        (3, '2025-05-01T00:00:00Z', '2025-05-02T00:00:00Z'), (3, null, '2025-06-01T00:00:00Z') t(id, a, b)"""
    )
    budget = spark.createDataFrame([(1, 60), (1, 30), (1, None), (2, 10), (4, 0)], "line_item_id long, planned_prints_qty long")
    found = {r.line_item_id: tuple(r)[3:] for r in pacing_against_flight(flights, budget, facts, zones, NOW).collect()}
    # Line item 1: 30 + 10 in MLA and 5 in MLM, whose May 8 has not begun.
    assert found == {1: (0.5, 90, 45, 0.5, 1.0), 2: (0.0, 10, 0, 0.0, None), 4: (0.5, 0, 0, None, None)}


def test_facts_ahead_of_their_site(zones, facts):
    rows = [tuple(r) for r in site_zone_change_audit(facts, zones, NOW).collect()]
    assert rows == [(1, "MLM", "MLA", dt.date(2025, 5, 7), dt.date(2025, 5, 8), 3, 14)]
    assert site_zone_change_audit(facts, zones, "2025-05-08T15:00:00Z").isEmpty()
