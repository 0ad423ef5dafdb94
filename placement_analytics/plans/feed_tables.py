"""Storing fetched feed documents as parsed records and a quarantine of bad documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placement_analytics.operators.feed import feed_load, feed_snapshot_quarantine


def store_feed_snapshots(
    spark: SparkSession, feed_snapshot: DataFrame, records_dir: str, quarantine_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write parsed records and quarantined documents to their own tables; return both as stored."""
    feed_load(feed_snapshot).write.mode("overwrite").parquet(records_dir)
    feed_snapshot_quarantine(feed_snapshot).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(records_dir), spark.read.parquet(quarantine_dir)
