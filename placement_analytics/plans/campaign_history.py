"""Every version of each campaign with the time it held.

The campaign table shows only how campaigns stand now. Merging it, or any part
of it, into the history keeps the versions it showed before, so that a past
report can use the status, type and site of its own day. A version holds from
its ``updated_at`` until the next later one of the same campaign; a version that
arrives late still ends the one before it. The history is a set of rows, so
neither the order nor the division of what is merged matters, and merging the
same rows again changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placement_analytics.functions.dates import instant
from placement_analytics.plans.versioned_table import VersionedTable
from placement_analytics.sources import storage
from placement_analytics.sources.schemas import CAMPAIGN

# Campaigns are dealt over this many partitions; a merge rewrites those whose campaigns changed.
PARTITIONS = 64

HISTORY = T.StructType(
    [f for f in CAMPAIGN.fields if f.name != "updated_at"]
    + [
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def campaign_versions(campaign: DataFrame) -> DataFrame:
    """The distinct dated rows of ``campaign`` with the time each held.

    Rows of one campaign with the same ``updated_at`` share their validity. Rows
    without ``updated_at`` are left out.
    """
    # From the latest version down, the smallest time seen before a row is the next later one.
    later = Window.partitionBy("campaign_id").orderBy(F.unix_micros("valid_from").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return (
        campaign.filter(F.col("updated_at").isNotNull())
        .distinct()
        .withColumnRenamed("updated_at", "valid_from")
        .withColumn("valid_to", F.min("valid_from").over(later))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def _table(spark: SparkSession, history_dir: str) -> VersionedTable:
    return VersionedTable(spark, history_dir, T.StructType(HISTORY.fields + [T.StructField("part", T.IntegerType())]), "part")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history as of the last completed merge."""
    return _table(spark, history_dir).read().drop("part")


def split_by_update(campaign: DataFrame, cut_points: Sequence[_dt.datetime]) -> list[DataFrame]:
    """Parts of ``campaign`` updated up to each cut point in turn; the last one holds the rest and undated rows."""
    parts, updated = [], F.col("updated_at")
    rest = F.lit(True)
    for point in cut_points:
        by_then = F.coalesce(updated <= instant(point), F.lit(False))
        parts.append(campaign.filter(rest & by_then))
        rest = ~by_then
    return [*parts, campaign.filter(rest)]


def merge_campaigns(spark: SparkSession, increment: DataFrame, history_dir: str, quarantine_dir: str) -> None:
    """Merge rows of the campaign table into the history; set rows without ``updated_at`` aside."""
    columns = CAMPAIGN.fieldNames()
    undated = increment.filter(F.col("updated_at").isNull()).select(*columns).distinct()
    if storage.exists(spark, quarantine_dir):
        undated = undated.subtract(spark.read.schema(CAMPAIGN).parquet(quarantine_dir))
    # Appending nothing still leaves a table that can be read.
    undated.write.mode("append").parquet(quarantine_dir)

    part = F.pmod(F.hash("campaign_id"), F.lit(PARTITIONS)).alias("part")
    table = _table(spark, history_dir)
    incoming = increment.filter(F.col("updated_at").isNotNull()).select(*columns, part)
    stored = table.read(table.partitions_of(incoming)).withColumnRenamed("valid_from", "updated_at").select(*columns, "part")
    changed = table.partitions_of(incoming.subtract(stored))
    if changed:
        rows = incoming.unionByName(stored).filter(F.col("part").isin(*map(int, changed)))
        table.replace(campaign_versions(rows))
