"""Delivery anomalies: line-item days far from the line item's own usual delivery.

Each line item learns a robust baseline from its own history on a site: the
median of its daily impressions and the median absolute deviation (MAD)
around it. A day is flagged when its robust z-score
|impressions - median| / (1.4826 * MAD) exceeds a threshold (3.5 by
default, the usual cut-off for the modified z-score), provided the line item
has enough days of history. Robust statistics keep one spike from hiding
itself by inflating the baseline, as a mean and standard deviation would.

Facts are first summed to one row per site, line item and day, so the hot
line item contributes at most one row per day; baselines are then a
groupBy with percentile_approx, joined back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scale that makes the MAD a consistent estimator of a normal standard deviation.
MAD_SCALE = 1.4826
DEFAULT_THRESHOLD = 3.5
DEFAULT_MIN_DAYS = 7


def daily_delivery(metrics: DataFrame) -> DataFrame:
    """Impressions per fact site, line item and local day (nulls skipped, all-null days dropped)."""
    return (
        metrics.filter(F.col("sit_site_id").isNotNull())
        .groupBy("sit_site_id", "line_item_id", "event_local_dt")
        .agg(F.sum("prints_qty").alias("impressions"))
        .filter(F.col("impressions").isNotNull())
    )


def delivery_anomaly_flags(
    metrics: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_days: int = DEFAULT_MIN_DAYS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Line-item days whose impressions depart strongly from that line item's own pattern.

    Returns sit_site_id, line_item_id, event_local_dt, impressions, baseline
    (median daily impressions), mad, history_days, robust_z and direction
    ('spike' or 'drop'). Line items whose MAD is 0 are flagged only on days
    that differ from the median, with an infinite score.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    if min_days < 3:
        raise ValueError("min_days must be at least 3")
    keys = ["sit_site_id", "line_item_id"]
    daily = daily_delivery(metrics)
    medians = daily.groupBy(*keys).agg(
        F.percentile_approx("impressions", 0.5, accuracy).alias("baseline"),
        F.count(F.lit(1)).alias("history_days"),
    ).filter(F.col("history_days") >= min_days)
    with_median = daily.join(medians, keys, "inner").withColumn(
        "_deviation", F.abs(F.col("impressions") - F.col("baseline"))
    )
    mads = with_median.groupBy(*keys).agg(F.percentile_approx("_deviation", 0.5, accuracy).alias("mad"))
    scored = with_median.join(mads, keys, "inner").withColumn(
        "robust_z",
        F.when(
            F.col("mad") > 0,
            (F.col("impressions") - F.col("baseline")) / (F.lit(MAD_SCALE) * F.col("mad")),
        ).when(F.col("_deviation") > 0, F.signum(F.col("impressions") - F.col("baseline")) * F.lit(float("inf"))),
    )
    return scored.filter(F.abs(F.col("robust_z")) > threshold).select(
        "sit_site_id",
        "line_item_id",
        "event_local_dt",
        "impressions",
        "baseline",
        "mad",
        "history_days",
        "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
