"""Publishing the feed: the export records and the dashboard document.

Both outputs are bounded by the export cap (at most 200 records per site and
cluster), so each is written as one file: the run writes it into a fresh
staging folder, and only after the write has succeeded is the file moved onto
the published name in one rename. A failed or stopped run leaves the previous
output untouched; readers never see a partial file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placement_analytics import config
from placement_analytics.functions.dates import utc_iso
from placement_analytics.operators.dashboard import dashboard_all_views
from placement_analytics.operators.feed import feed_export_records, feed_load, feed_snapshot_quarantine, multi_period_feed
from placement_analytics.operators.inventory import cluster_rank
from placement_analytics.operators.report import site_order
from placement_analytics.sources import storage
from placement_analytics.sources.schemas import DASHBOARD_RECORD, EXPORT_RECORD
from placement_analytics.sources.tables import ReportTables

EXPORT_FILE = "records.json"


def _publish_single_file(spark: SparkSession, df: DataFrame, target: str, fmt: str) -> None:
    staging = storage.staging_dir(target)
    try:
        writer = df.coalesce(1).write.mode("error")
        if fmt == "json":
            writer.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(staging)
            part = storage.single_part_file(spark, staging, ".json")
        else:
            writer.text(staging)
            part = storage.single_part_file(spark, staging, ".txt")
        storage.replace_file(spark, part, target)
    finally:
        if storage.exists(spark, staging):
            storage.remove_staging(spark, staging)


def publish_feed_export(
    spark: SparkSession, tables: ReportTables, output_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Export the all-sites report as JSON records into ``output_dir``, replacing the last export.

    The folder holds one JSON Lines file of records with null fields written
    out; the returned rows are read back from it.
    """
    as_of = config.to_instant(as_of)
    records = feed_export_records(tables, as_of)
    target = f"{output_dir.rstrip('/')}/{EXPORT_FILE}"
    _publish_single_file(spark, records, target, "json")
    return spark.read.schema(EXPORT_RECORD).json(target)


def feed_document(records: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """One row holding the dashboard document {"data": [records], "generated_at": ...}.

    The records are gathered into one array: this is bounded by the export cap.
    """
    order_key = F.struct(
        site_order(F.col("site")).alias("site"),
        cluster_rank(F.col("c")).alias("cluster"),
        (-F.col("impr")).alias("impr"),
        F.col("li").alias("li"),
    )
    keyed = records.select(order_key.alias("k"), F.struct(*DASHBOARD_RECORD.fieldNames()).alias("r"))
    doc = keyed.agg(F.array_sort(F.collect_list(F.struct("k", "r"))).alias("_pairs")).select(
        F.struct(
            F.transform(F.col("_pairs"), lambda p: p["r"]).alias("data"),
            F.lit(utc_iso(as_of)).alias("generated_at"),
        ).alias("doc")
    )
    return doc.select(F.to_json(F.col("doc"), {"ignoreNullFields": "false"}).alias("value"))


def publish_dashboard_feed(
    spark: SparkSession, tables: ReportTables, output_path: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """The hourly refresh: write the multi-period feed document to ``output_path`` atomically."""
    as_of = config.to_instant(as_of)
    records = multi_period_feed(tables, as_of)
    _publish_single_file(spark, feed_document(records, as_of), output_path, "text")
    return read_dashboard_records(spark, output_path)


def read_dashboard_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a published dashboard document, as written."""
    doc_schema = T.StructType(
        [T.StructField("data", T.ArrayType(DASHBOARD_RECORD)), T.StructField("generated_at", T.StringType())]
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.from_json("value", doc_schema).alias("doc"))
        .select(F.inline("doc.data"))
    )


def read_feed_document(spark: SparkSession, path: str, snapshot_id: int = 0) -> DataFrame:
    """A published document in the shape of fetched snapshots, for the feed loader."""
    return spark.read.text(path, wholetext=True).select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        F.current_timestamp().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def published_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """All 63 dashboard views of the feed document at ``path``; an unreadable document is an error."""
    document = read_feed_document(spark, path)
    if document.isEmpty():
        raise ValueError(f"{path} holds no feed document")
    fault = feed_snapshot_quarantine(document).first()
    if fault:
        raise ValueError(f"{path} is not a feed document: {fault['reason']}")
    return dashboard_all_views(feed_load(document), snapshots=document).drop("snapshot_id")


def read_feed_lines(spark: SparkSession, path: str, dashboard: bool = True) -> DataFrame:
    """Feed records written as JSON Lines (the export's format), read with the declared record schema."""
    return spark.read.schema(DASHBOARD_RECORD if dashboard else EXPORT_RECORD).json(path)
