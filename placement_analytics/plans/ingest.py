"""Loading delivery fact files into a day-partitioned table with a quarantine.

Every file is checked against the declared nine-column schema (a mismatch
fails the job before anything is written). Rows that no report can ever show —
an unknown site or a missing day — go to the quarantine with their reason.
Accepted rows are partitioned by day and by the input they came from. Loading
an input again replaces its own rows on the days it covers; what other inputs
brought for those days, late rows above all, stays.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.sources import storage
from placement_analytics.sources.schemas import METRICS_DAILY
from placement_analytics.sources.tables import check_every_file, read_declared


def rejection_reason() -> F.Column:
    return F.when(~F.coalesce(F.col("sit_site_id").isin(*config.SITE_CODES), F.lit(False)), F.lit("unknown_site")).when(
        F.col("event_local_dt").isNull(), F.lit("missing_day")
    )


def split_facts(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows unchanged, and rejected rows with their reason."""
    reasoned = metrics.withColumn("reason", rejection_reason())
    accepted = reasoned.filter(F.col("reason").isNull()).drop("reason")
    rejected = reasoned.filter(F.col("reason").isNotNull())
    return accepted, rejected


def source_key(spark: SparkSession, path: str) -> str:
    """A short key of an input, the same for every spelling of its path."""
    return hashlib.sha1(storage.resolved(spark, path).encode("utf-8")).hexdigest()[:16]


def ingest_metrics_daily(
    spark: SparkSession, source_path: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load ``source_path`` into ``table_dir``; return the accepted rows of this input."""
    metrics = read_declared(spark, source_path, METRICS_DAILY, "metrics_daily")
    check_every_file(metrics, METRICS_DAILY)
    accepted, rejected = split_facts(metrics)
    source = source_key(spark, source_path)
    # Rows of a day go together into few files, but a large day is split over tasks.
    (
        accepted.withColumn("source", F.lit(source))
        .hint("rebalance", "event_local_dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_local_dt", "source")
        .parquet(table_dir)
    )
    # Written even without a row, so that a mended input leaves nothing of its old rejects.
    rejected.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/source={source}")
    return accepted.select(*METRICS_DAILY.fieldNames())
