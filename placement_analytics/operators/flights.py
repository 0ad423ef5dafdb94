"""Slider flights of all time: when sites and clusters are crowded, and who competes with whom.

A flight is the time from a line item's start to its end, both inclusive, on the
site and in the cluster of an eligible campaign. Nothing here pairs flights with
each other or with instants: overlaps follow from how many flights have started
and how many have ended by a given moment. Those running counts are taken day by
day, so a site's busiest cluster is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import MICROS_PER_DAY
from placement_analytics.operators.inventory import cluster_of, eligible_campaigns, slider_line_items


def slider_flights(line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """Distinct flights that are live at some instant, with site, cluster, line item and owner."""
    items = slider_line_items(line_item, None, ("start_date",)).filter(F.col("start_date") <= F.col("end_date"))
    return (
        items.join(eligible_campaigns(campaign, config.SITE_CODES), "campaign_id")
        .select("site_id", cluster_of().alias("priority_cluster"), "line_item_id", "owner", "start_date", "end_date")
        .distinct()
    )


def _day(micros: Column) -> Column:
    return F.floor(micros / MICROS_PER_DAY)


def peak_live_items(line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """The most line items ever live at once per site and cluster, and the first time that lasted.

    Overlapping flights of one line item count it once. ``peak_end`` is the last
    microsecond before the number changes, even if one line item replaces another.
    """
    group = ["site_id", "priority_cluster"]
    ends = F.array(
        F.struct(F.unix_micros("start_date").alias("time"), F.lit(1).alias("change")),
        F.struct((F.unix_micros("end_date") + 1).alias("time"), F.lit(-1).alias("change")),
    )
    item = Window.partitionBy(*group, "line_item_id").orderBy("time")
    live = F.sum("change").over(item) > 0
    changes = (
        slider_flights(line_item, campaign)
        .select(*group, "line_item_id", F.inline(ends))
        .groupBy(*group, "line_item_id", "time")
        .agg(F.sum("change").alias("change"))
        .select(*group, "line_item_id", "time", live.cast("int").alias("live"))
        .select(*group, "time", (F.col("live") - F.lag("live", 1, 0).over(item)).alias("change"))
        .groupBy(*group, "time")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("day", _day(F.col("time")))
    )
    days = Window.partitionBy(*group).orderBy("day")
    by_day = (
        changes.groupBy(*group, "day")
        .agg(F.sum("change").alias("change"), F.min("time").alias("first"))
        .select(
            *group,
            "day",
            F.coalesce(F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lead("first").over(days).alias("next_day"),
        )
    )
    within = Window.partitionBy(*group, "day").orderBy("time")
    levels = changes.join(by_day, [*group, "day"]).select(
        *group,
        (F.col("before") + F.sum("change").over(within)).alias("live"),
        "time",
        F.coalesce(F.lead("time").over(within), F.col("next_day")).alias("until"),
    )
    # The highest number first, then the earliest time.
    peak = F.max_by(F.struct("live", "time", "until"), F.struct("live", -F.col("time")))
    return levels.groupBy(*group).agg(peak.alias("peak")).select(
        *group,
        F.col("peak.live").alias("peak_line_items"),
        F.timestamp_micros("peak.time").alias("peak_start"),
        F.timestamp_micros(F.col("peak.until") - 1).alias("peak_end"),
    )


def _overlapping(bounds: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add to each flight's two bounds its share of the number of flights with equal keys that it overlaps.

    At its end, the flights started by then; at its start, minus those that ended before.
    The two add up to the flights that share an instant with it, itself among them.
    """
    keys = list(keys)
    days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = bounds.groupBy(*keys, "day").agg(F.sum("starts").alias("starts"), F.count(F.lit(1)).alias("rows")).select(
        *keys,
        "day",
        F.coalesce(F.sum("starts").over(days), F.lit(0)).alias("_started"),
        F.coalesce(F.sum(F.col("rows") - F.col("starts")).over(days), F.lit(0)).alias("_ended"),
    )
    within = Window.partitionBy(*keys, "day").orderBy("time")
    started = F.sum("starts").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ended = F.coalesce(F.sum(1 - F.col("starts")).over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.when(F.col("starts") == 1, -F.col("_ended") - ended).otherwise(F.col("_started") + started)
    return bounds.join(before, [*keys, "day"]).withColumn(name, share).drop("_started", "_ended")


def competing_flights(line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """For every flight, the flights of other line items it overlaps in its site and cluster.

    ``same_owner_flights`` counts those of the same advertiser; an owner that is null or 0 is none.
    """
    group = ["site_id", "priority_cluster"]
    flight = [*group, "line_item_id", "owner", "start_date", "end_date"]
    ends = F.array(
        F.struct(F.unix_micros("start_date").alias("time"), F.lit(1).alias("starts")),
        F.struct(F.unix_micros("end_date").alias("time"), F.lit(0).alias("starts")),
    )
    bounds = (
        slider_flights(line_item, campaign)
        .select("*", F.coalesce("owner", F.lit(0)).alias("_owner"), F.inline(ends))
        .withColumn("day", _day(F.col("time")))
    )
    for name, keys in {
        "_all": group,
        "_own": [*group, "line_item_id"],
        "_all_of_owner": [*group, "_owner"],
        "_own_of_owner": [*group, "_owner", "line_item_id"],
    }.items():
        bounds = _overlapping(bounds, keys, name)
    same_owner = F.when(F.coalesce("owner", F.lit(0)) == 0, 0).otherwise(F.sum(F.col("_all_of_owner") - F.col("_own_of_owner")))
    return bounds.groupBy(*flight).agg(
        F.sum(F.col("_all") - F.col("_own")).alias("competing_flights"), same_owner.cast("bigint").alias("same_owner_flights")
    )
