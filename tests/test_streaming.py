"""Streams end where the batch jobs are, however the input is split and restarted."""

import os

from pyspark.sql import functions as F

from placement_analytics.operators.delivery import window_metrics
from placement_analytics.operators.feed import feed_load
from placement_analytics.operators.rollups import site_daily_delivery
from placement_analytics.sources.tables import read_report_tables, read_table
from placement_analytics.streaming.delivery_totals import streaming_site_day_totals, streaming_window_metrics
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of

AS_OF = "2025-05-08T04:00:00Z"


def split_into_files(df, target, parts):
    """Write ``df`` as several files, the way rows would land in a folder over time."""
    df.withColumn("_part", F.pmod(F.hash(*df.columns), F.lit(parts))).repartition("_part").drop("_part").write.parquet(target)


def test_site_day_totals_stream_equals_batch_after_a_restart(spark, scratch):
    metrics = read_table(spark, os.path.join(data_root(), "sf0.001"), "metrics_daily")
    landing = os.path.join(scratch, "landing")
    split_into_files(metrics, landing, 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming_site_day_totals(spark, landing, out, ck, max_files_per_trigger=1)
    snapshots = [n for n in os.listdir(os.path.join(out, "totals")) if n.startswith("batch_id=")]
    assert len(snapshots) == 1, snapshots
    result = streaming_site_day_totals(spark, landing, out, ck, max_files_per_trigger=1)
    expected = site_daily_delivery(metrics).select(*result.columns)
    assert_same_rows(rows_of(result), rows_of(expected))


def test_window_metrics_stream_equals_batch(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    tables = read_report_tables(spark, base)
    landing = os.path.join(scratch, "landing")
    split_into_files(tables.metrics_daily, landing, 3)
    # Each refresh may ask for another window and instant of the same stream.
    for window, as_of in (("today", AS_OF), ("last_7_days", AS_OF), ("today", "2025-05-02T12:00:00Z")):
        result = streaming_window_metrics(spark, tables, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), window, as_of)
        assert_same_rows(rows_of(result), rows_of(window_metrics(tables, None, window, as_of), result.columns))
