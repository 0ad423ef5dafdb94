"""Jobs over past instants, flights and daily series, against plain recomputation."""

import datetime as dt
import os
from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from placement_analytics import config, jobs
from placement_analytics.functions.dates import instant
from placement_analytics.operators import delivery, flights, forecast, outages, report, restatement, timeline
from placement_analytics.operators.inventory import priority_clusters
from placement_analytics.plans.campaign_history import campaign_versions, merge_campaigns, read_history
from placement_analytics.plans.distinct_items import add_facts, distinct_items
from placement_analytics.sources.schemas import CAMPAIGN
from placement_analytics.sources.tables import ReportTables, read_report_tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of

AS_OF = "2025-05-08T04:00:00Z"
INSTANTS = ["2025-03-17T12:00:00Z", "2025-04-02T12:00:00Z", "2025-04-03T12:00:00Z", "2025-05-08T12:00:00Z"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return read_report_tables(spark, os.path.join(data_root(), request.param))


def loaded_by(tables, when):
    return replace(tables, metrics_daily=tables.metrics_daily.filter(F.col("loaded_at") <= instant(when)))


def test_restatement_equals_one_report_per_instant(tables):
    got = {(r.instant, r.site_id, r.priority_cluster): tuple(r)[3:] for r in restatement.report_restatement(tables, INSTANTS).collect()}
    expected = {}
    for t in INSTANTS:
        then = {(r.site_id, r.line_item_id): r for r in delivery.window_metrics(loaded_by(tables, t), None, "last_7_days", t).collect()}
        now = {(r.site_id, r.line_item_id): r for r in delivery.window_metrics(tables, None, "last_7_days", t).collect()}
        live = defaultdict(set)
        for r in priority_clusters(tables.line_item, tables.campaign, None, t).collect():
            live[r.site_id, r.priority_cluster].add(r.line_item_id)
        for (site, cluster), items in live.items():

            def total(found, name):
                return [(getattr(found[site, i], name) or 0) if (site, i) in found else 0 for i in items]

            reported, settled = total(then, "impressions"), total(now, "impressions")
            figures = (
                len(items), sum(reported), sum(total(then, "clicks")), sum(settled), sum(total(now, "clicks")),
                sum(a != b for a, b in zip(reported, settled)), sum(settled) / sum(reported) - 1 if sum(reported) else None,
            )
            expected[config.to_instant(t).replace(tzinfo=None), site, cluster] = figures
    assert set(got) == set(expected)
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures), key


def test_report_as_it_was_equals_the_report_over_what_was_known(tables):
    versions = campaign_versions(tables.campaign)
    got = restatement.report_as_it_was(tables, versions, INSTANTS)
    expected = []
    for t in INSTANTS:
        now = instant(t)
        held = versions.filter((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        known = replace(loaded_by(tables, t), campaign=held.withColumnRenamed("valid_from", "updated_at").select(*CAMPAIGN.fieldNames()))
        report = delivery.line_item_performance(known, None, "all", "last_7_days", t).withColumn("instant", now)
        expected += rows_of(report, got.columns)
    assert_same_rows(rows_of(got), expected)


@pytest.mark.parametrize("most", [2, 200])
def test_reports_at_instants_equal_single_reports(tables, most):
    # Flights start and end between the instants of one local day.
    instants = ["2025-05-06T18:00:00Z", "2025-05-07T03:30:00Z", "2025-05-07T11:00:00Z", "2025-05-07T23:00:00Z"]
    columns = ["site_id", "priority_cluster", "line_item_id", "impressions", "clicks", "share_of_impressions"]
    expected = []
    for t in instants:
        clusters = defaultdict(list)
        for row in rows_of(report.all_sites_report(tables, t), columns):
            clusters[row[:2]].append((config.to_instant(t).replace(tzinfo=None), *row))
        for rows in clusters.values():
            expected += sorted(rows, key=lambda r: (-r[4], r[3]))[:most]
    assert_same_rows(rows_of(timeline.reports_at_instants(tables, instants, most), ["instant", *columns]), expected)


def made_up_campaign(number, status, day):
    updated = None if day is None else dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    return (number, None, "MLA", status, "PROGRAMMATIC", None, None, 1, 1, None, updated)


def test_campaign_history_does_not_depend_on_order_or_division(spark, scratch):
    rows = [
        made_up_campaign(1, "draft", 1), made_up_campaign(1, "active", 5), made_up_campaign(1, "paused", 3), made_up_campaign(1, "active", 5),
        made_up_campaign(1, "ACTIVE", 5), made_up_campaign(2, "draft", 2), made_up_campaign(2, "draft", None), made_up_campaign(2, "draft", None),
    ]
    expected = [(1, "draft", 1, 3), (1, "paused", 3, 5), (1, "active", 5, None), (1, "ACTIVE", 5, None), (2, "draft", 2, None)]
    for name, parts in {"at once": [rows], "late first": [rows[4:], rows[1:3], rows[:2], rows[4:]]}.items():
        history, quarantine = os.path.join(scratch, name, "h"), os.path.join(scratch, name, "q")
        for part in parts:
            merge_campaigns(spark, spark.createDataFrame(part, CAMPAIGN), history, quarantine)
        found = read_history(spark, history).collect()
        assert sorted((r.campaign_id, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found) == sorted(
            expected, key=lambda r: r[:3]
        ), name
        assert all(r.is_current == (r.valid_to is None) for r in found)
        assert spark.read.parquet(quarantine).count() == 1


def test_merging_a_campaign_table_again_changes_nothing(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    places = {"history_dir": os.path.join(scratch, "h"), "quarantine_dir": os.path.join(scratch, "q")}
    first = rows_of(jobs.campaign_history_merge(spark, folder, ["2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z"], **places))
    commits = os.listdir(os.path.join(scratch, "h", "_commits"))
    assert_same_rows(rows_of(jobs.campaign_history_merge(spark, folder, **places)), first)
    assert os.listdir(os.path.join(scratch, "h", "_commits")) == commits
    assert_same_rows(first, rows_of(campaign_versions(read_report_tables(spark, folder).campaign)))


def test_peaks_are_the_highest_counts_at_any_start(tables):
    starts = [r[0] for r in flights.slider_flights(tables.line_item, tables.campaign).select(F.unix_micros("start_date")).distinct().collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    counts = defaultdict(dict)
    for r in timeline.live_items_by_day(tables, [epoch + dt.timedelta(microseconds=t) for t in starts]).collect():
        counts[r.site_id, r.priority_cluster][r.instant] = r.live_line_items
    got = {(r.site_id, r.priority_cluster): (r.peak_line_items, r.peak_start) for r in flights.peak_live_items(tables.line_item, tables.campaign).collect()}
    assert got == {k: (max(v.values()), min(t for t, n in v.items() if n == max(v.values()))) for k, v in counts.items()}


@pytest.fixture(scope="module")
def made_up_flights(spark):
    """Line items of two owners in one cluster, by start and end hour of one day."""
    hours = [(1, 1, 0, 9), (1, 1, 5, 12), (2, 1, 9, 10), (3, 2, 13, 14), (4, 3, 0, 20), (5, 3, 11, 11), (5, 3, 11, 11)]
    page = '[{"page":"ML_MAIN_SLIDER_HIGH"}]'
    items = [(i, c, page, *(dt.datetime(2025, 1, 1 + h // 12, h % 12, tzinfo=dt.timezone.utc) for h in (a, b))) for i, c, a, b in hours]
    schema = "line_item_id long, campaign_id long, pages string, start_date timestamp, end_date timestamp"
    line_item = spark.createDataFrame(items, schema)
    for name in ("audience_dmp", "audience", "context", "geolocation"):
        line_item = line_item.withColumn(name, F.lit(None).cast("string"))
    owned = [(c, None, "MLA", "active", "PROGRAMMATIC", None, None, owner, 1, None, None) for c, owner in ((1, 7), (2, 0), (3, 7))]
    return line_item, spark.createDataFrame(owned, CAMPAIGN)


def test_peak_lasts_while_the_number_stays(made_up_flights):
    (row,) = flights.peak_live_items(*made_up_flights).collect()
    # Line items 1, 2 and 4 from hour 9 to 10; 1, 4 and 5 are live again together at hour 11.
    assert tuple(row) == ("MLA", "PRIORIDAD_ALTA", 3, dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 10))


@pytest.mark.parametrize("missing", ["start_date", "end_date"])
def test_flights_without_a_bound_are_never_live(made_up_flights, missing):
    items, campaign = made_up_flights
    tables = ReportTables(items.withColumn(missing, F.lit(None).cast("timestamp")), campaign, None, None)
    assert timeline.live_items_by_day(tables, ["2025-01-01T06:00:00Z"]).collect() == []


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_competitors_equal_all_pairs(spark, made_up_flights, source):
    if source == "odd":
        stored = read_report_tables(spark, os.path.join(data_root(), "odd"))
        made_up_flights = stored.line_item, stored.campaign
    rows = [tuple(r) for r in flights.slider_flights(*made_up_flights).collect()]
    expected = {r: [0, 0] for r in rows}
    for a, b in combinations(rows, 2):
        if a[:2] == b[:2] and a[2] != b[2] and a[4] <= b[5] and b[4] <= a[5]:
            for flight in (a, b):
                expected[flight][0] += 1
                expected[flight][1] += bool(a[3]) and a[3] == b[3]
    got = {tuple(r)[:6]: list(r)[6:] for r in flights.competing_flights(*made_up_flights).collect()}
    assert got == expected


def plain_series(tables):
    """Per site and line item: its days in flight up to yesterday, and impressions by day."""
    zones = {r.site_id: r.tz for r in tables.site_timezone.collect()}
    from zoneinfo import ZoneInfo

    local = {s: (lambda t, z=ZoneInfo(tz): t.replace(tzinfo=dt.timezone.utc).astimezone(z).date()) for s, tz in zones.items()}
    prints = defaultdict(lambda: defaultdict(int))
    for r in tables.metrics_daily.collect():
        if r.sit_site_id in config.SITE_CODES:
            prints[r.sit_site_id, r.line_item_id][r.event_local_dt] += r.prints_qty or 0
    spans = defaultdict(list)
    for r in tables.line_item.select("line_item_id", "start_date", "end_date").collect():
        if r.start_date and r.end_date:
            spans[r.line_item_id].append((r.start_date, r.end_date))
    for (site, item), by_day in prints.items():
        today = local[site](config.to_instant(AS_OF).replace(tzinfo=None))
        active = {d for d, n in by_day.items() if n > 0}
        if active:
            days = set()
            for start, end in spans[item]:
                day, last = max(local[site](start), min(active)), min(local[site](end), today - dt.timedelta(1))
                while day <= last:
                    days.add(day)
                    day += dt.timedelta(1)
            yield site, item, sorted(days), by_day, active, today


def test_gaps_equal_a_walk_over_the_days(tables):
    expected = []
    for site, item, days, _prints, active, today in plain_series(tables):
        quiet = [d for d in days if d not in active]
        for i, start in enumerate(quiet):
            if i and quiet[i - 1] == start - dt.timedelta(1):
                continue
            end = start
            while end + dt.timedelta(1) in quiet:
                end += dt.timedelta(1)
            expected.append((site, item, start, end, (end - start).days + 1, max(d for d in active if d < start), end == today - dt.timedelta(1)))
    assert expected
    assert_same_rows(rows_of(outages.delivery_gaps(tables.line_item, tables.metrics_daily, tables.site_timezone, AS_OF)), expected)


def plain_cuts(levels, shortest, price):
    """Every way to cut a series; cheapest, then fewest cuts, then earliest."""
    ways = []
    for count in range(len(levels) // shortest):
        for cuts in combinations(range(1, len(levels)), count):
            parts = np.split(np.array(levels), cuts)
            if min(map(len, parts)) >= shortest:
                spent = sum(int(np.abs(p - np.sort(p)[len(p) // 2]).sum()) for p in parts)
                ways.append((spent + price * count, count, cuts))
    return list(min(ways)[2])


def test_level_cuts_are_the_best_of_all_ways():
    random = np.random.default_rng(5)
    for _ in range(150):
        levels = np.repeat(random.integers(0, 5, 6), random.integers(1, 4, 6)) + random.integers(0, 2)
        if len(levels) >= 3:
            assert outages.level_cuts(levels, 3, 2) == plain_cuts(levels, 3, 2), levels


def test_series_searched_together_are_cut_as_if_alone():
    random = np.random.default_rng(6)
    series = [np.repeat(random.integers(0, 5, 4), random.integers(0, 5, 4)) for _ in range(200)]
    found = outages.all_level_cuts(series, 3, 2)
    assert any(found) and found == [plain_cuts(levels, 3, 2) if len(levels) >= 3 else [] for levels in series]


def test_lasting_shifts_are_found_and_single_spikes_are_not(spark):
    first = dt.date(2025, 1, 1)
    drop = [1000] * 10 + [10] * 10
    spike = [100] * 9 + [100_000] + [100] * 10
    facts = [(i, "MLA", first + dt.timedelta(d), n) for i, series in ((1, drop), (2, spike)) for d, n in enumerate(series)]
    metrics = spark.createDataFrame(facts, "line_item_id long, sit_site_id string, event_local_dt date, prints_qty long")
    spans = [(i, dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 3, 1, 12)) for i in (1, 2)]
    items = spark.createDataFrame(spans, "line_item_id long, start_date timestamp, end_date timestamp")
    zones = spark.createDataFrame([("MLA", "UTC")], "site_id string, tz string")
    found = outages.delivery_level_shifts(items, metrics, zones, "2025-01-21T12:00:00Z").collect()
    assert [tuple(r) for r in found] == [("MLA", 1, dt.date(2025, 1, 11), 1000.0, 10.0)]


def test_shifts_equal_cuts_of_the_plain_series(tables):
    expected = []
    for site, item, days, prints, _active, _today in plain_series(tables):
        if len(days) >= 14:
            values = [prints[d] for d in days]
            cuts = outages.level_cuts(np.array([int(v).bit_length() if v > 0 else 0 for v in values]), 7, 7)
            means = [float(np.mean(p)) for p in np.split(np.array(values), cuts)]
            expected += [(site, item, days[c], round(means[i], 9), round(means[i + 1], 9)) for i, c in enumerate(cuts)]
    assert_same_rows(rows_of(outages.delivery_level_shifts(tables.line_item, tables.metrics_daily, tables.site_timezone, AS_OF)), expected)


def test_forecast_ignores_later_facts_and_beats_repeating_the_last_week(spark):
    tables = read_report_tables(spark, os.path.join(data_root(), "sf0.01"))
    for as_of in ("2025-04-10T04:00:00Z", "2025-05-01T04:00:00Z"):
        got = forecast.delivery_forecast(tables, as_of).collect()
        today = {r.site_id: r.today for r in delivery.site_today(tables.site_timezone, config.SITE_CODES, as_of).collect()}
        past = replace(tables, metrics_daily=tables.metrics_daily.filter("event_local_dt < date'%s'" % min(today.values())))
        assert all(r.forecast_impressions >= 0 for r in got)
        weeks = defaultdict(float)
        for r in got:
            weeks[r.site_id, r.line_item_id] += r.forecast_impressions
        assert len(got) == 7 * len(weeks)
        same_day = [s for s, d in today.items() if d == min(today.values())]
        early = {tuple(r) for r in forecast.delivery_forecast(past, as_of).collect() if r.site_id in same_day}
        assert early == {tuple(r) for r in got if r.site_id in same_day}
        sums = defaultdict(lambda: [0, 0])
        for r in tables.metrics_daily.select("sit_site_id", "line_item_id", "event_local_dt", "prints_qty").collect():
            key = (r.sit_site_id, r.line_item_id)
            if key in weeks and -7 <= (r.event_local_dt - today[key[0]]).days < 7:
                sums[key][r.event_local_dt >= today[key[0]]] += r.prints_qty or 0
        error = sum(abs(weeks[k] - sums[k][1]) for k in weeks)
        assert error <= 1.1 * sum(abs(sums[k][0] - sums[k][1]) for k in weeks)


def test_distinct_items_of_any_period(spark, scratch):
    facts = read_report_tables(spark, os.path.join(data_root(), "odd")).metrics_daily
    # Late and repeated loads go into the same days.
    for part in (facts.filter("line_item_id % 2 = 0"), facts.filter("line_item_id % 3 > 0"), facts):
        add_facts(spark, part, scratch)
    first = dt.date(2025, 3, 8)
    periods = [(first + dt.timedelta(a), first + dt.timedelta(a + n)) for a in range(0, 60, 7) for n in (0, 1, 2, 6, 7, 30)]
    seen = defaultdict(set)
    for r in facts.collect():
        seen[r.sit_site_id].add((r.event_local_dt, r.line_item_id))
    got = distinct_items(spark, scratch, periods).collect()
    assert len(got) == len(periods) * len(seen)
    for r in got:
        exact = len({i for d, i in seen[r.sit_site_id] if d is not None and r.first_day <= d <= r.last_day})
        assert abs(r.line_items - exact) <= np.ceil(exact * 0.02), r
    assert "metrics_daily" not in distinct_items(spark, scratch, periods)._jdf.queryExecution().toString()
