"""The live inventory and the export report at many instants in one plan.

Counts of live items follow from where flights begin and end in the list of
instants, so they cost the same for one instant a day as for one an hour. The export
needs its rows at every instant, but ranks most of them once a day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, local_date, utc_text
from placement_analytics.functions.numbers import ratio, round6, zero_if_null
from placement_analytics.operators.inventory import (
    cluster_of,
    cluster_rank,
    eligible_campaigns,
    slider_line_items,
)
from placement_analytics.operators.report import site_order
from placement_analytics.sources.tables import ReportTables


def check_instants(instants: Iterable[_dt.datetime | str]) -> list[_dt.datetime]:
    out = sorted({config.to_instant(t) for t in instants})
    if not out:
        raise ValueError("instants must not be empty")
    return out


def hourly_instants(first: _dt.datetime | str, last: _dt.datetime | str, step_hours: int = 1) -> list[_dt.datetime]:
    """Every ``step_hours`` from ``first`` through ``last`` inclusive."""
    start, end = config.to_instant(first), config.to_instant(last)
    out, t = [], start
    while t <= end:
        out.append(t)
        t += _dt.timedelta(hours=step_hours)
    return out


def daily_instants(first_day: _dt.date, last_day: _dt.date, at: _dt.time) -> list[_dt.datetime]:
    """The same UTC time of day on every day from ``first_day`` through ``last_day``."""
    out, d = [], first_day
    while d <= last_day:
        out.append(_dt.datetime.combine(d, at, tzinfo=_dt.timezone.utc))
        d += _dt.timedelta(days=1)
    return out


def instant_array(instants: Sequence[_dt.datetime]) -> Column:
    return F.array(*[instant(t) for t in instants])


def live_positions(instants: Sequence[_dt.datetime]) -> tuple[Column, Column]:
    """Position of the first instant within a row's flight, and of the first one after it."""
    requested = instant_array(instants)
    return F.size(F.filter(requested, lambda t: t < F.col("start_date"))), F.size(F.filter(requested, lambda t: t <= F.col("end_date")))


def entering_and_leaving(name: str) -> Column:
    """Two changes of the count ``name``: up where a row ``begins``, down where it ``ends``."""
    return F.inline(
        F.array(
            F.struct(F.col("begins").alias("position"), F.lit(1).alias(name)), F.struct(F.col("ends").alias("position"), F.lit(-1).alias(name))
        )
    )


def figures_at_instants(changes: DataFrame, keys: Sequence[str], figures: Sequence[str], instants: Sequence[_dt.datetime]) -> DataFrame:
    """Running totals of changes by position, one row per key and instant.

    ``changes`` has one row per key and position, so no more than keys x instants.
    """
    through = Window.partitionBy(*keys).orderBy("position")
    levels = changes.select(
        *keys,
        "position",
        F.lead("position", 1, len(instants)).over(through).alias("until"),
        *[F.sum(n).over(through).cast("bigint").alias(n) for n in figures],
    ).filter(F.col("position") < len(instants))
    held = F.slice(instant_array(instants), F.col("position") + 1, F.col("until") - F.col("position"))
    return levels.select(F.explode(held).alias("instant"), *keys, *figures)


def live_items_by_day(
    tables: ReportTables, instants: Sequence[_dt.datetime | str], sites: Iterable[str] | None = None
) -> DataFrame:
    """Live rows, line items, campaigns and ROS line items per instant, site and cluster."""
    instants = check_instants(instants)
    begins, ends = live_positions(instants)
    cluster = ["site_id", "priority_cluster"]
    live = (
        slider_line_items(tables.line_item, None, ("start_date",))
        # A flight without a start is never live; one without an end has no instant before it.
        .filter("start_date is not null")
        .withColumns({"begins": begins, "ends": ends})
        .filter("begins < ends")
        .join(eligible_campaigns(tables.campaign, config.check_sites(sites)), "campaign_id")
        .withColumn("priority_cluster", cluster_of())
        .select(*cluster, "line_item_id", "campaign_id", F.when(F.col("is_ros"), F.col("line_item_id")).alias("ros_line_item_id"), "begins", "ends")
    )

    def changes(name: str, counted: str) -> DataFrame:
        """Changes of the number of different values that are live."""
        own = Window.partitionBy(*cluster, counted).orderBy("position")
        at_once = live.filter(F.col(counted).isNotNull()).select(*cluster, counted, entering_and_leaving("rows"))
        held = at_once.groupBy(*cluster, counted, "position").agg(F.sum("rows").alias("rows"))
        held = held.withColumn("live", (F.sum("rows").over(own) > 0).cast("int"))
        return held.select(*cluster, "position", (F.col("live") - F.lag("live", 1, 0).over(own)).alias(name))

    parts = live.select(*cluster, entering_and_leaving("live_rows"))
    counted = {"live_line_items": "line_item_id", "campaigns": "campaign_id", "ros_line_items": "ros_line_item_id"}
    for name, column in counted.items():
        parts = parts.unionByName(changes(name, column), allowMissingColumns=True)
    figures = ["live_rows", *counted]
    summed = parts.groupBy(*cluster, "position").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in figures])
    return figures_at_instants(summed, cluster, figures, instants).filter("live_rows > 0")


SNAPSHOT_COLUMNS = (
    "instant",
    "site_id",
    "priority_cluster",
    "line_item_id",
    "campaign_id",
    "impressions",
    "clicks",
    "ctr",
    "owner",
    "end_date",
    "is_ros",
    "share_of_impressions",
)


def snapshot_rows(tables: ReportTables, instants: Sequence[_dt.datetime | str]) -> DataFrame:
    """Live rows per local day of their site, with the day's impressions and clicks, zero-filled.

    ``at`` holds the requested instants of the day at which the row is live, and
    ``whole_day`` says whether that is all of them.
    """
    instants = check_instants(instants)
    sites = config.SITE_CODES
    # At most one row per site and requested instant.
    days = (
        tables.site_timezone.filter(F.col("site_id").isin(*sites))
        .select("site_id", "tz", F.explode(instant_array(instants)).alias("instant"))
        .groupBy("site_id", local_date(F.col("instant"), F.col("tz")).alias("today"))
        .agg(F.sort_array(F.collect_list("instant")).alias("day_instants"))
    )
    meets_day = (F.col("start_date") <= F.element_at("day_instants", -1)) & (F.col("end_date") >= F.element_at("day_instants", 1))
    live_at = F.filter("day_instants", lambda t: (t >= F.col("start_date")) & (t <= F.col("end_date")))
    items = slider_line_items(tables.line_item, None, ("start_date",)).filter(
        (F.col("start_date") <= instant(instants[-1])) & (F.col("end_date") >= instant(instants[0]))
    )
    live = (
        items.join(eligible_campaigns(tables.campaign, sites), "campaign_id")
        .join(F.broadcast(days), "site_id")
        .filter(meets_day)
        .withColumn("at", live_at)
        .filter(F.size("at") > 0)
        .withColumn("priority_cluster", cluster_of())
    )
    first, last = instants[0].date() - _dt.timedelta(days=1), instants[-1].date() + _dt.timedelta(days=1)
    daily = (
        tables.metrics_daily.filter(F.col("event_local_dt").between(F.lit(first), F.lit(last)) & F.col("sit_site_id").isin(*sites))
        .groupBy(F.col("sit_site_id").alias("site_id"), "line_item_id", F.col("event_local_dt").alias("today"))
        .agg(F.sum("prints_qty").alias("_impr"), F.sum("clicks_qty").alias("_clk"))
    )
    return live.join(daily, ["site_id", "line_item_id", "today"], "left").select(
        "site_id",
        "today",
        "at",
        (F.size("at") == F.size("day_instants")).alias("whole_day"),
        "priority_cluster",
        cluster_rank(F.col("priority_cluster")).alias("cluster_rank"),
        "line_item_id",
        "campaign_id",
        zero_if_null(F.col("_impr")).alias("impressions"),
        zero_if_null(F.col("_clk")).alias("clicks"),
        "owner",
        "end_date",
        "is_ros",
    )


def ranked_snapshots(rows: DataFrame, max_rows_per_cluster: int = config.EXPORT_ROWS_PER_CLUSTER) -> DataFrame:
    """The top N of every instant, site and cluster from the live rows per day, with rounded shares.

    Rows that are live all day keep their order all day, so those beyond the first N
    of them can never show and are dropped once a day. Only the rest, and rows that
    start or end during the day, are looked at instant by instant.
    """
    config.check_positive("max_rows_per_cluster", max_rows_per_cluster)
    day, keys = ["site_id", "priority_cluster", "today"], ["instant", "site_id", "priority_cluster"]
    best_first = [F.col("impressions").desc(), F.col("line_item_id").asc()]

    def top(candidates: DataFrame, group: Sequence[str]) -> DataFrame:
        ranked = candidates.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first)))
        return ranked.filter(F.col("_rn") <= max_rows_per_cluster)

    whole, part = rows.filter("whole_day"), rows.filter("not whole_day")
    shown = top(whole, day).drop("_rn").unionByName(part).withColumn("instant", F.explode("at"))
    all_day = whole.groupBy(*day).agg(F.sum("impressions").alias("_all_day"))
    at_times = part.withColumn("instant", F.explode("at")).groupBy(*keys).agg(F.sum("impressions").alias("_at_times"))
    in_cluster = zero_if_null(F.col("_all_day")) + zero_if_null(F.col("_at_times"))
    return top(shown, keys).join(all_day, day, "left").join(at_times, keys, "left").select(
        "instant",
        "site_id",
        "priority_cluster",
        "line_item_id",
        "campaign_id",
        "impressions",
        "clicks",
        round6(ratio(F.col("clicks"), F.col("impressions"))).alias("ctr"),
        "owner",
        utc_text(F.col("end_date")).alias("end_date"),
        "is_ros",
        round6(ratio(F.col("impressions"), in_cluster)).alias("share_of_impressions"),
        site_order(F.col("site_id")).alias("_site_order"),
        "cluster_rank",
        "_rn",
    )


def reports_at_instants(
    tables: ReportTables,
    instants: Sequence[_dt.datetime | str],
    max_rows_per_cluster: int = config.EXPORT_ROWS_PER_CLUSTER,
) -> DataFrame:
    """The all-sites export (all audiences, today, capped) at every requested instant.

    Rows equal all_sites_report at each instant, tagged with it; facts are read
    as they stand now, so rows loaded after an instant still count.
    """
    return ranked_snapshots(snapshot_rows(tables, instants), max_rows_per_cluster)


def snapshot_order() -> list:
    return [
        F.col("instant").asc(),
        F.col("_site_order").asc(),
        F.col("cluster_rank").asc(),
        F.col("share_of_impressions").desc_nulls_last(),
        F.col("_rn").asc(),
    ]
