"""Delivery totals kept current while fact rows stream in, late rows included.

Both streams aggregate with Spark's state store and no watermark: every row
counts whenever it arrives, and the state holds one entry per output key
(site and day, with or without line item), not per fact.

Totals per site and day are few. Each micro-batch writes all of them under its
batch id; readers take the newest committed batch, and a replayed batch
overwrites its own earlier attempt. Totals per line item grow with the
inventory, so a batch merges only those it changed, into the days they belong
to. They replace the earlier totals of the same keys, so a replayed batch leaves
the same table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placement_analytics.operators.delivery import window_metrics
from placement_analytics.plans.versioned_table import VersionedTable
from placement_analytics.sources import storage
from placement_analytics.sources.schemas import METRICS_DAILY
from placement_analytics.sources.tables import ReportTables
from placement_analytics.streaming.runner import FILES_PER_BATCH, latest_batch, run_to_completion


def _fact_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(METRICS_DAILY)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(storage.stream_source_path(spark, source_path))
    )


def _start_complete(aggregated: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool):
    folder = f"{output_dir.rstrip('/')}/totals"
    spark = aggregated.sparkSession
    written: set[str] = set()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        # Once this batch's complete result is committed, earlier snapshots that
        # this run wrote are superseded; removing them keeps storage bounded.
        for older in sorted(written - {target}):
            storage.remove_written_this_run(spark, older, written)
        written.add(target)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def site_day_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("sit_site_id", "event_local_dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("prints_qty").alias("impressions"),
        F.sum("clicks_qty").alias("clicks"),
    )


def streaming_site_day_totals(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the per-site, per-day totals stream over the available facts and return the totals."""
    facts = _fact_stream(spark, source_path, max_files_per_trigger)
    run_to_completion(_start_complete(site_day_totals(facts), output_dir, checkpoint_dir, True))
    return read_totals(spark, output_dir, site_day_totals(spark.read.schema(METRICS_DAILY).parquet(source_path).limit(0)))


def item_day_totals(facts: DataFrame) -> DataFrame:
    """Sums per site, day and line item, under the fact table's own column names."""
    return facts.groupBy("sit_site_id", "event_local_dt", "line_item_id").agg(
        F.sum("prints_qty").alias("prints_qty"), F.sum("clicks_qty").alias("clicks_qty")
    )


ITEM_DAYS = T.StructType([f for f in METRICS_DAILY.fields if f.name in ("line_item_id", "sit_site_id", "event_local_dt", "prints_qty", "clicks_qty")])


def _start_merging(totals: DataFrame, table: VersionedTable, checkpoint_dir: str):
    keys = ["sit_site_id", "event_local_dt", "line_item_id"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times below.
        batch.persist()
        days = table.partitions_of(batch)
        if days:
            stored = table.read(days)
            same = [stored[k].eqNullSafe(batch[k]) for k in keys]
            table.replace(stored.join(batch, same, "left_anti").unionByName(batch))
        batch.unpersist()

    writer = totals.writeStream.outputMode("update").foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def streaming_window_metrics(
    spark: SparkSession,
    tables: ReportTables,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    time_window: str = "today",
    as_of: _dt.datetime | str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Take in the available facts, then return the window totals of the items live at ``as_of``.

    The stream knows nothing of windows or live items: both are applied to its
    totals on reading, so each refresh can ask for another instant or window.
    """
    # No window holds facts without a day.
    facts = _fact_stream(spark, source_path, max_files_per_trigger).filter("event_local_dt is not null")
    table = VersionedTable(spark, f"{output_dir.rstrip('/')}/item_days", ITEM_DAYS, "event_local_dt")
    run_to_completion(_start_merging(item_day_totals(facts), table, checkpoint_dir))
    return window_metrics(replace(tables, metrics_daily=table.read()), None, time_window, as_of)


def read_totals(spark: SparkSession, output_dir: str, empty: DataFrame) -> DataFrame:
    """The newest committed totals, or an empty frame of the same shape before any batch."""
    latest = latest_batch(spark, f"{output_dir.rstrip('/')}/totals")
    return empty if latest is None else latest.select(*empty.columns)
