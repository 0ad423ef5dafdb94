"""Delivery of live line items over each site's local days.

Facts carry a day that is already local to the site of delivery, so they are
never shifted; only the instant of the run is turned into each site's local
"today". The day range is first bounded by literals that hold for every zone
on Earth, so the scan prunes files and row groups, and the exact per-site day
test follows after a broadcast join with the (at most seven-row) zone table.

Facts are summed per site and line item before they meet the live items: the
partial aggregation collapses a hot line item inside each map task, and the
summed side then has one row per key, so repeated live rows cannot multiply
sums and a skewed key cannot overload one join task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, local_date, utc_day, utc_text
from placement_analytics.functions.numbers import ratio, zero_if_null
from placement_analytics.operators.inventory import priority_clusters
from placement_analytics.sources.tables import ReportTables

# Any zone's local date lies within a day of the UTC date (offsets span -12h to +14h).
_ZONE_SLACK_DAYS = 1


def site_today(
    site_timezone: DataFrame, sites: Iterable[str], as_of: _dt.datetime | str
) -> DataFrame:
    """One row per requested site with its local date at ``as_of``.

    site_id is unique in the zone table, so this holds at most len(sites) rows
    and is safe to broadcast.
    """
    return site_timezone.filter(F.col("site_id").isin(*sites)).select(
        "site_id", local_date(instant(as_of), F.col("tz")).alias("today")
    )


def facts_by_day_offset(
    metrics: DataFrame,
    site_timezone: DataFrame,
    sites: Iterable[str],
    as_of: _dt.datetime | str,
    max_offset: int,
    columns: Iterable[str] = ("prints_qty", "clicks_qty"),
) -> DataFrame:
    """Fact rows of the requested sites from local today minus ``max_offset`` through today.

    Adds ``site_id`` (the fact's exact site) and ``day_offset`` = today - event_local_dt.
    """
    sites = tuple(sites)
    day = utc_day(as_of)
    lo = day - _dt.timedelta(days=max_offset + _ZONE_SLACK_DAYS)
    hi = day + _dt.timedelta(days=_ZONE_SLACK_DAYS)
    facts = metrics.filter(
        F.col("event_local_dt").between(F.lit(lo), F.lit(hi)) & F.col("sit_site_id").isin(*sites)
    ).select("line_item_id", "sit_site_id", "event_local_dt", *columns)
    today = F.broadcast(site_today(site_timezone, sites, as_of))
    return (
        facts.join(today, facts["sit_site_id"] == today["site_id"], "inner")
        .withColumn("day_offset", F.datediff(F.col("today"), F.col("event_local_dt")))
        .filter(F.col("day_offset").between(0, max_offset))
        .drop("sit_site_id")
    )


def summed_by_offsets(facts: DataFrame, windows: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Sum prints and clicks per site and line item over day-offset ranges.

    ``windows`` maps a suffix to an inclusive (first, last) offset range; the
    result has impressions_<suffix> and clicks_<suffix> (null when all null).
    """
    aggs = []
    for suffix, (first, last) in windows.items():
        inside = F.col("day_offset").between(first, last)
        aggs.append(F.sum(F.when(inside, F.col("prints_qty"))).alias(f"impressions_{suffix}"))
        aggs.append(F.sum(F.when(inside, F.col("clicks_qty"))).alias(f"clicks_{suffix}"))
    return facts.groupBy("site_id", "line_item_id").agg(*aggs)


def window_totals(
    metrics: DataFrame,
    site_timezone: DataFrame,
    sites: Iterable[str],
    time_window: str,
    as_of: _dt.datetime | str,
) -> DataFrame:
    """Sums of every line item delivering in the window, live or not."""
    days = config.WINDOW_DAYS[time_window]
    facts = facts_by_day_offset(metrics, site_timezone, sites, as_of, days - 1)
    return facts.groupBy("site_id", "line_item_id").agg(
        F.sum("prints_qty").alias("impressions"), F.sum("clicks_qty").alias("clicks")
    )


def window_metrics(
    tables: ReportTables,
    sites: Iterable[str] | None = None,
    time_window: str = "today",
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Impressions and clicks of each live line item over its site's local window.

    One row per site and live line item with at least one fact row in the
    window; all-null sums stay null.
    """
    sites = config.check_sites(sites)
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    as_of = config.to_instant(as_of)
    live = (
        priority_clusters(tables.line_item, tables.campaign, sites, as_of)
        .select("site_id", "line_item_id")
        .distinct()
    )
    totals = window_totals(tables.metrics_daily, tables.site_timezone, sites, time_window, as_of)
    return totals.join(live, ["site_id", "line_item_id"], "inner").select(
        "site_id", "line_item_id", "impressions", "clicks"
    )


def audience_filter(rows: DataFrame, ros_filter: str) -> DataFrame:
    config.check_choice("ros_filter", ros_filter, config.ROS_FILTERS)
    if ros_filter == "ros_only":
        return rows.filter(F.col("is_ros"))
    if ros_filter == "segmented_only":
        return rows.filter(~F.col("is_ros"))
    return rows


def with_cluster_share(rows: DataFrame, keys: Iterable[str] = ("site_id", "priority_cluster")) -> DataFrame:
    """Add share_of_impressions = impressions / sum over the same site and cluster.

    The sums are a groupBy with at most sites x 4 rows, broadcast back, rather
    than a window, so the rows never collect into a handful of window tasks.
    """
    keys = list(keys)
    sums = rows.groupBy(*keys).agg(F.sum("impressions").alias("_cluster_impressions"))
    return (
        rows.join(F.broadcast(sums), keys, "inner")
        .withColumn("share_of_impressions", ratio(F.col("impressions"), F.col("_cluster_impressions")))
        .drop("_cluster_impressions")
    )


PERFORMANCE_COLUMNS = (
    "site_id",
    "priority_cluster",
    "line_item_id",
    "campaign_id",
    "campaign_type",
    "campaign_priority",
    "impressions",
    "clicks",
    "ctr",
    "owner",
    "end_date",
    "is_ros",
    "share_of_impressions",
    "time_window_label",
    "ros_filter_applied",
)


def live_rows_with_totals(
    tables: ReportTables,
    sites: Iterable[str],
    windows: Mapping[str, tuple[int, int]],
    as_of: _dt.datetime | str,
    extras: Iterable[str] = (),
) -> DataFrame:
    """Every live row with zero-filled sums for each named offset range.

    The sums travel as one array. A plan that needs them twice, for rows and for
    cluster totals, then sums the same columns in both places, so Spark reads the
    facts once and uses the result again.
    """
    max_offset = max(last for _first, last in windows.values())
    clustered = priority_clusters(tables.line_item, tables.campaign, sites, as_of, extras)
    facts = facts_by_day_offset(tables.metrics_daily, tables.site_timezone, sites, as_of, max_offset)
    names = [f"{counter}_{suffix}" for suffix in windows for counter in ("impressions", "clicks")]
    totals = summed_by_offsets(facts, windows).select("site_id", "line_item_id", F.array(*names).alias("_sums"))
    rows = clustered.join(totals, ["site_id", "line_item_id"], "left")
    return rows.withColumns({name: zero_if_null(F.col("_sums")[i]) for i, name in enumerate(names)}).drop("_sums")


def performance_rows(
    rows: DataFrame, suffix: str, ros_filter: str, time_window: str
) -> DataFrame:
    """Report rows for one window and audience mode from live rows with totals."""
    kept = audience_filter(rows, ros_filter).select(
        "site_id",
        "priority_cluster",
        "cluster_rank",
        "line_item_id",
        "campaign_id",
        "campaign_type",
        "campaign_priority",
        F.col(f"impressions_{suffix}").alias("impressions"),
        F.col(f"clicks_{suffix}").alias("clicks"),
        "owner",
        utc_text(F.col("end_date")).alias("end_date"),
        "is_ros",
    )
    return with_cluster_share(kept.withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))).select(
        *PERFORMANCE_COLUMNS[:-2],
        "cluster_rank",
        F.lit(time_window).alias("time_window_label"),
        F.lit(ros_filter).alias("ros_filter_applied"),
    )


def window_range(time_window: str) -> tuple[int, int]:
    return (0, config.WINDOW_DAYS[time_window] - 1)


def live_delivery(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Every live row of all sites with its impressions, clicks and CTR in the window.

    Without cluster shares, which need the rows a second time, so the facts and
    the line items are each read once.
    """
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    rows = live_rows_with_totals(
        tables, config.SITE_CODES, {"w": window_range(time_window)}, config.to_instant(as_of)
    ).withColumnsRenamed({"impressions_w": "impressions", "clicks_w": "clicks"})
    return rows.withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))


def line_item_performance(
    tables: ReportTables,
    sites: Iterable[str] | None = None,
    ros_filter: str = "all",
    time_window: str = "today",
    as_of: _dt.datetime | str | None = None,
    keep_rank: bool = False,
) -> DataFrame:
    """Uncut report rows: window totals, CTR and share of the cluster's impressions.

    Shares come after the audience filter, so an idle row in a delivering
    cluster gets 0 and a cluster with no delivery gets null. No rounding.
    """
    sites = config.check_sites(sites)
    config.check_choice("ros_filter", ros_filter, config.ROS_FILTERS)
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    as_of = config.to_instant(as_of)
    rows = live_rows_with_totals(tables, sites, {"w": window_range(time_window)}, as_of)
    out = performance_rows(rows, "w", ros_filter, time_window)
    return out if keep_rank else out.drop("cluster_rank")
