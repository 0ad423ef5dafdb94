"""Backfill of the all-sites export at past instants, as the hourly refresh would have made it.

Instants are processed in batches; each batch is one plan over all its
instants (see operators.timeline) and is written with dynamic partition
overwrite under ``instant_key=<yyyyMMddTHHmmssZ>``. After each batch a record
lists the instants done, so a run that was stopped goes on where it was. A run
that completes clears the record: the next one reads the facts afresh.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from placement_analytics.functions.dates import utc_text
from placement_analytics.operators.timeline import (
    SNAPSHOT_COLUMNS,
    check_instants,
    ranked_snapshots,
    reports_at_instants,
    snapshot_rows,
)
from placement_analytics.sources import storage
from placement_analytics.sources.tables import ReportTables

# Ten days of hourly instants per plan: large enough that per-batch overhead is
# small, small enough that an interrupted batch costs little to redo.
DEFAULT_BATCH = 240


def instant_key(t: _dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%SZ")


def instant_key_column(t: F.Column) -> F.Column:
    """The same key as :func:`instant_key`, computed in UTC whatever the session zone."""
    text = utc_text(t)
    return F.concat(
        F.translate(F.substring(text, 1, 10), "-", ""),
        F.lit("T"),
        F.translate(F.substring(text, 12, 8), ":", ""),
        F.lit("Z"),
    )


def backfill_report_snapshots(
    spark: SparkSession,
    tables: ReportTables,
    instants: Sequence[_dt.datetime | str],
    output_dir: str,
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Write the export at each instant under that instant; return the rows of all of them."""
    instants = check_instants(instants)
    base = output_dir.rstrip("/")
    progress = f"{base}/_progress.json"
    finished = set(json.loads(storage.read_text(spark, progress))) if storage.exists(spark, progress) else set()
    pending = [t for t in instants if instant_key(t) not in finished]
    for i in range(0, len(pending), batch_size):
        batch = pending[i : i + batch_size]
        # Cluster sums and ranks both read the batch's live rows; keeping them for
        # the batch avoids parsing and joining the line items twice.
        live = snapshot_rows(tables, batch).persist(StorageLevel.MEMORY_AND_DISK)
        rows = ranked_snapshots(live).withColumn("instant_key", instant_key_column(F.col("instant")))
        # One file per instant: an instant's export is bounded by the cap however
        # large the tables are, and an explicit count keeps the writes parallel.
        (
            rows.repartition(len(batch), "instant_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("instant_key")
            .parquet(f"{base}/data")
        )
        live.unpersist()
        finished.update(instant_key(t) for t in batch)
        storage.write_text(spark, progress, json.dumps(sorted(finished)))
    storage.write_text(spark, progress, json.dumps([]))
    keys = [instant_key(t) for t in instants]
    empty = reports_at_instants(tables, instants).limit(0).select(*SNAPSHOT_COLUMNS)
    if not storage.exists(spark, f"{base}/data"):
        return empty
    # Instants at which nothing was live leave no file to take the columns from.
    stored = spark.read.schema(empty.withColumn("instant_key", F.lit("")).schema).parquet(f"{base}/data").filter(F.col("instant_key").isin(*keys))
    return stored.select(*SNAPSHOT_COLUMNS)
