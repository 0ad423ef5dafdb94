"""Approximate distinct counts, quantiles and heavy hitters of delivery.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind percentile_approx; both merge map-side partial sketches, so a hot key
costs one sketch per task. Heavy hitters need no sketch at all: summing per
site and line item is a partially aggregated groupBy, and the per-site top k
is a group limit, so the exact answer is as cheap as an approximate one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.operators.delivery import live_delivery
from placement_analytics.sources.tables import ReportTables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_line_items(metrics: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct delivering line items per fact site (null is a group) and day."""
    return metrics.groupBy("sit_site_id", "event_local_dt").agg(
        F.approx_count_distinct("line_item_id", rsd).alias("line_items")
    )


def approx_ctr_quantiles(
    tables: ReportTables,
    time_window: str = "today",
    as_of: _dt.datetime | str | None = None,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated 50th, 90th and 99th CTR percentiles of delivering live line items per cluster."""
    rows = (
        live_delivery(tables, time_window, as_of)
        .filter(F.col("impressions") > 0)
        .select("site_id", "priority_cluster", "line_item_id", "ctr")
        .distinct()
    )
    quantiles = F.percentile_approx("ctr", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("site_id", "priority_cluster")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(
            "site_id",
            "priority_cluster",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_line_items(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The k heaviest line items by impressions per site over the whole fact history."""
    config.check_positive("k", k)
    totals = (
        metrics.filter(F.col("sit_site_id").isin(*config.SITE_CODES))
        .groupBy(F.col("sit_site_id").alias("site_id"), "line_item_id")
        .agg(F.sum("prints_qty").alias("impressions"))
    )
    w = Window.partitionBy("site_id").orderBy(F.col("impressions").desc_nulls_last(), F.col("line_item_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("site_id", "rank", "line_item_id", "impressions")
    )
