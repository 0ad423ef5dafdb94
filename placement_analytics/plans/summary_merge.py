"""An incrementally maintained delivery summary per site, day and line item.

Each increment takes the facts loaded after the last committed high mark, up
to a given instant, and records the newest load it held as its own mark, so
facts that land later are never taken for merged. It sums them per key and merges them into the summary: keys
already present are updated (late rows add to their day), new keys are added.

The summary is stored copy-on-write by day. An increment rewrites only the
days it touches: it reads the current rows of those days, adds the increment,
and writes the result as a new version under ``v=<n>/event_local_dt=<day>``.
Then a commit record ``_commits/<n>.json`` stores the increment's high mark
and, for every day, the version that holds it. Readers and later increments
use only committed records, so a stopped run is simply redone and no
increment is skipped or applied twice; the cost of an increment grows with
the days it touches, not with the whole summary.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, utc_iso
from placement_analytics.sources import storage

KEYS = ("sit_site_id", "event_local_dt", "line_item_id")
SUMMARY_COLUMNS = (*KEYS, "row_count", "prints", "clicks")
DAY_PREFIX = "event_local_dt="
# Tasks that share a large day, and so the most files it is written to.
SLICES_PER_DAY = 16


def _commits(spark: SparkSession, base: str) -> list[int]:
    names = storage.list_names(spark, f"{base}/_commits")
    return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n.split(".")[0].isdigit())


def last_commit(spark: SparkSession, summary_dir: str) -> tuple[int, str | None, dict[str, int]]:
    """The latest committed version, its loaded_at high mark and the version of every day."""
    base = summary_dir.rstrip("/")
    for version in reversed(_commits(spark, base)):
        record = json.loads(storage.read_text(spark, f"{base}/_commits/{version}.json"))
        # Records without a day map belong to an older layout and are passed over.
        if "days" in record:
            return version, record["high_mark"], {d: int(v) for d, v in record["days"].items()}
    return 0, None, {}


def _read_days(spark: SparkSession, base: str, days: dict[str, int]) -> DataFrame | None:
    if not days:
        return None
    paths = [f"{base}/v={version}/{DAY_PREFIX}{day}" for day, version in sorted(days.items())]
    df = spark.read.option("basePath", base).parquet(*paths)
    return df.select(*SUMMARY_COLUMNS)


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame | None:
    """The committed summary, or None before the first increment."""
    _version, _mark, days = last_commit(spark, summary_dir)
    return _read_days(spark, summary_dir.rstrip("/"), days)


def summarize(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("prints_qty").alias("prints"),
        F.sum("clicks_qty").alias("clicks"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Sum rows of the summary's columns per key.

    Dealt out by day and slice, rows of a key meet where their day is written, so they travel once.
    """
    return (
        parts.withColumn("slice", F.pmod(F.xxhash64("line_item_id"), F.lit(SLICES_PER_DAY)))
        .repartition("event_local_dt", "slice")
        .groupBy(*KEYS, "slice")
        .agg(*[F.sum(c).alias(c) for c in ("row_count", "prints", "clicks")])
        .select(*SUMMARY_COLUMNS)
    )


def merge_increment(
    spark: SparkSession, metrics: DataFrame, summary_dir: str, up_to: _dt.datetime | str
) -> int:
    """Merge facts loaded after the last high mark and at or before ``up_to``; return the version."""
    base = summary_dir.rstrip("/")
    up_to = config.to_instant(up_to)
    version, mark, days = last_commit(spark, base)
    if mark is not None and config.to_instant(mark) >= up_to:
        return version
    rows = metrics.filter(F.col("loaded_at") <= instant(up_to))
    if mark is not None:
        rows = rows.filter(F.col("loaded_at") > instant(mark))
    # At most one entry per day.
    loaded = rows.agg(
        F.unix_micros(F.max("loaded_at")).alias("newest"), F.collect_set(F.col("event_local_dt").cast("string")).alias("days")
    ).first()
    if loaded["newest"] is None:
        return version
    high_mark = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=loaded["newest"])
    parts = rows.select(*KEYS, F.lit(1).cast("bigint").alias("row_count"), F.col("prints_qty").alias("prints"), F.col("clicks_qty").alias("clicks"))
    previous = _read_days(spark, base, {day: days[day] for day in loaded["days"] if day in days})
    if previous is not None:
        parts = parts.unionByName(previous)
    new_version = version + 1
    folder = f"{base}/v={new_version}"
    merge_parts(parts).write.mode("overwrite").partitionBy("event_local_dt").parquet(folder)
    written = [n[len(DAY_PREFIX):] for n in storage.list_names(spark, folder) if n.startswith(DAY_PREFIX)]
    updated = {**days, **{day: new_version for day in written}}
    record = {"high_mark": utc_iso(high_mark), "version": new_version, "days": updated}
    storage.write_text(spark, f"{base}/_commits/{new_version}.json", json.dumps(record, sort_keys=True))
    return new_version


def delivery_summary_merge(
    spark: SparkSession, metrics: DataFrame, summary_dir: str, cut_points: Sequence[_dt.datetime | str]
) -> DataFrame:
    """Merge one increment per cut point, in order, and return the committed summary."""
    for point in sorted(config.to_instant(p) for p in cut_points):
        merge_increment(spark, metrics, summary_dir, point)
    summary = read_summary(spark, summary_dir)
    if summary is None:
        return summarize(metrics.limit(0)).select(*SUMMARY_COLUMNS)
    return summary
