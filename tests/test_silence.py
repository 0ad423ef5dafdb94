"""Alerts on silent line items, raised batch by batch, against a plain search over all facts."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from placement_analytics import jobs
from placement_analytics.operators.flights import slider_flights
from placement_analytics.sources.tables import read_report_tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of

SILENCE = dt.timedelta(hours=72)


def plain_alerts(tables):
    loads = defaultdict(set)
    for r in tables.metrics_daily.select("line_item_id", "loaded_at").distinct().collect():
        loads[r.line_item_id].add(r.loaded_at)
    first, last = min(map(min, loads.values())), max(map(max, loads.values()))
    flights = slider_flights(tables.line_item, tables.campaign).select("site_id", "line_item_id", "start_date", "end_date").distinct()
    for site, item, start, end in flights.collect():
        begin = max(start, first)
        for since in {begin, *(t for t in loads[item] if t > begin)}:
            if since + SILENCE <= min(end, last) and not any(since < t <= since + SILENCE for t in loads[item]):
                yield site, item, start, end, since, since + SILENCE


def test_alerts_do_not_depend_on_batches_or_a_restart(spark, scratch):
    source = os.path.join(data_root(), "odd")
    tables = read_report_tables(spark, source)
    expected = list(plain_alerts(tables))
    assert expected
    assert_same_rows(rows_of(jobs.silent_item_alerts(spark, source, SILENCE, os.path.join(scratch, "at once"))), expected)

    folder, out = os.path.join(scratch, "tables"), os.path.join(scratch, "in parts")
    tables.line_item.write.parquet(f"{folder}/line_item.parquet")
    tables.campaign.write.parquet(f"{folder}/campaign.parquet")
    cuts = ["2025-01-01", "2025-03-20", "2025-03-21", "2025-04-20", "2026-01-01"]
    for step, (after, until) in enumerate(zip(cuts, cuts[1:])):
        part = tables.metrics_daily.filter((F.col("loaded_at") > after) & (F.col("loaded_at") <= until))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/metrics_daily.parquet")
        # The stream stops between the first two parts and the last two.
        if step % 2:
            alerts = jobs.silent_item_alerts(spark, folder, SILENCE, out, max_files_per_trigger=1)
    assert_same_rows(rows_of(alerts), expected)
