"""A small hand-worked case: five campaigns, twelve line items, twelve fact rows.

All rows are made up for the tests. At the reporting instant 2024-01-16
04:00 UTC the local date is Jan 16 in MLA but still Jan 15 in MLM, so code
that ignores the site's zone gives wrong sums.
"""

import datetime as dt

from pyspark.sql import SparkSession

from placement_analytics.sources.schemas import CAMPAIGN, LINE_ITEM, METRICS_DAILY, SITE_TIMEZONE
from placement_analytics.sources.tables import ReportTables

AS_OF = dt.datetime(2024, 1, 16, 4, 0, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def _ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


ZONES = [
    ("MLA", "America/Argentina/Buenos_Aires"),
    ("MLB", "America/Sao_Paulo"),
    ("MLM", "America/Mexico_City"),
    ("MLC", "America/Santiago"),
    ("MLU", "America/Montevideo"),
    ("MCO", "America/Bogota"),
    ("MPE", "America/Lima"),
]


def _campaign(cid, site, status, ctype, priority, tags, owner, goal=None):
    return (cid, f"Campaign {cid}", site, status, ctype, priority, tags, owner, 100, goal, _ts(2024, 1, 1))


CAMPAIGNS = [
    _campaign(1, "MLA", "active", "PROGRAMMATIC", "MARKETING", None, 9, '{"strategy":"reach"}'),
    _campaign(2, "MLA", "active", "GUARANTEED", "BIDDING", "null", 10, '{"strategy":"guaranteed"}'),
    _campaign(3, "MLA", "active", "PROGRAMMATIC", "MPLAY", "[]", 11),
    _campaign(4, "MLA", "paused", "PROGRAMMATIC", "MARKETING", None, 12),
    _campaign(5, "MLM", "active", "PROGRAMMATIC", "MARKETING", None, 0),
]


def _pages(*words):
    inner = ",".join(
        '{"page":"%s"}' % (w if w == "HOME_BANNER" else f"ML_MAIN_SLIDER_{w}") for w in words
    )
    return f"[{inner}]"


END = _ts(2024, 2, 1)


def _item(lid, cid, pages, end=END, name=None, dmp=None, audience=None, context=None, geo=None):
    return (
        lid, cid, name, pages, _ts(2024, 1, 1), end, dmp, audience, context, geo, None,
        "STANDARD", None, None, _ts(2024, 1, 1),
    )


LINE_ITEMS = [
    _item(101, 1, _pages("PRIMARY"), name="Praia one"),
    _item(102, 1, _pages("PRIMARY"), dmp="7"),
    _item(103, 1, _pages("PRIMARY"), end=_ts(2024, 1, 16, 4), audience="[ ]"),
    _item(104, 1, _pages("MEDIUM", "PRIMARY"), context="{}"),
    _item(105, 1, _pages("HOME_BANNER", "HIGH"), dmp="null"),
    _item(106, 2, _pages("HIGH"), name="praia two"),
    _item(107, 3, _pages("HIGH"), geo='["north"]'),
    _item(108, 4, _pages("HIGH"), audience="[1]"),
    _item(109, 1, _pages("HIGH"), end=_ts(2024, 1, 16, 3, 59, 59)),
    _item(110, 1, _pages("LOW")),
    _item(111, 5, _pages("PRIMARY")),
    _item(112, 99, _pages("PRIMARY")),
]


def _fact(lid, site, day, prints, clicks):
    return (lid, site, day, prints, clicks, None, None, None, _ts(2024, 1, 17, 6))


D = dt.date
FACTS = [
    _fact(101, "MLA", D(2024, 1, 16), 200, 4),
    _fact(101, "MLA", D(2024, 1, 16), 100, 2),
    _fact(101, "MLA", D(2024, 1, 10), 100, 0),
    _fact(101, "MLA", D(2024, 1, 9), 1000, 50),
    _fact(101, "MLB", D(2024, 1, 16), 5000, 5),
    _fact(102, "MLA", D(2024, 1, 16), 100, 1),
    _fact(102, "MLA", D(2024, 1, 15), 500, 5),
    _fact(104, "MLA", D(2024, 1, 16), 640, 41),
    _fact(105, "MLA", D(2024, 1, 16), 0, 3),
    _fact(106, "MLA", D(2024, 1, 16), 50, None),
    _fact(111, "MLM", D(2024, 1, 15), 80, 2),
    _fact(111, "MLM", D(2024, 1, 16), 999, 9),
]


def golden_tables(spark: SparkSession) -> ReportTables:
    return ReportTables(
        line_item=spark.createDataFrame(LINE_ITEMS, LINE_ITEM),
        campaign=spark.createDataFrame(CAMPAIGNS, CAMPAIGN),
        metrics_daily=spark.createDataFrame(FACTS, METRICS_DAILY),
        site_timezone=spark.createDataFrame(ZONES, SITE_TIMEZONE),
    )
