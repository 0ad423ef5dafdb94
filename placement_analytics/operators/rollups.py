"""Roll-ups and derived views of live delivery, for all seven sites at once.

All of them start from the same live rows with zero-filled window sums (one
fact scan, aggregated per site and line item before any join), then group by
small keys. Per-group top-k uses row_number with a ``<= k`` filter so Spark
keeps a local top k per task before shuffling.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant
from placement_analytics.functions.numbers import ratio, zero_if_null
from placement_analytics.operators.delivery import (
    facts_by_day_offset,
    live_delivery,
    live_rows_with_totals,
    site_today,
    window_range,
    window_totals,
)
from placement_analytics.operators.inventory import priority_clusters
from placement_analytics.sources.tables import ReportTables


def _first_per(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Flag one row per key combination, so per-line-item values are counted once."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return rows.withColumn("_first", F.row_number().over(w) == 1)


def campaign_delivery_rollup(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Per site and campaign: distinct live line items and their window delivery."""
    rows = live_delivery(tables, time_window, as_of)
    flagged = _first_per(rows, ["site_id", "campaign_id", "line_item_id"], "line_item_id")
    return (
        flagged.groupBy("site_id", "campaign_id")
        .agg(
            F.countDistinct("line_item_id").alias("live_line_items"),
            F.sum(F.when(F.col("_first"), F.col("impressions"))).alias("impressions"),
            F.sum(F.when(F.col("_first"), F.col("clicks"))).alias("clicks"),
        )
        .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
    )


def advertiser_delivery_rollup(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Per site and owner (null and 0 are separate groups): campaigns, line items, delivery."""
    rows = live_delivery(tables, time_window, as_of)
    flagged = _first_per(rows, ["site_id", "owner", "line_item_id"], "campaign_id")
    return (
        flagged.groupBy("site_id", "owner")
        .agg(
            F.countDistinct("campaign_id").alias("campaigns"),
            F.countDistinct("line_item_id").alias("live_line_items"),
            F.sum(F.when(F.col("_first"), F.col("impressions"))).alias("impressions"),
            F.sum(F.when(F.col("_first"), F.col("clicks"))).alias("clicks"),
        )
        .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
    )


def site_daily_delivery(metrics: DataFrame) -> DataFrame:
    """Total delivery per fact site (null is a group) and local day, every row counted."""
    return (
        metrics.groupBy("sit_site_id", "event_local_dt")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("line_item_id").alias("line_items"),
            F.sum("prints_qty").alias("impressions"),
            F.sum("clicks_qty").alias("clicks"),
        )
        .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
    )


def line_item_daily_series(
    tables: ReportTables, as_of: _dt.datetime | str | None = None, days: int = 7
) -> DataFrame:
    """Zero-filled daily delivery of every live line item over its site's last ``days`` days.

    The date grid is one small row per site and day (sites x days), joined
    to the distinct live keys; facts are summed per site, line item and day.
    """
    config.check_positive("days", days)
    sites = config.SITE_CODES
    as_of = config.to_instant(as_of)
    live = priority_clusters(tables.line_item, tables.campaign, sites, as_of).select("site_id", "line_item_id").distinct()
    grid = site_today(tables.site_timezone, sites, as_of).select(
        "site_id",
        F.explode(F.sequence(F.date_sub(F.col("today"), days - 1), F.col("today"))).alias("event_local_dt"),
    )
    daily = (
        facts_by_day_offset(tables.metrics_daily, tables.site_timezone, sites, as_of, days - 1)
        .groupBy("site_id", "line_item_id", "event_local_dt")
        .agg(F.sum("prints_qty").alias("impressions"), F.sum("clicks_qty").alias("clicks"))
    )
    return (
        live.join(F.broadcast(grid), "site_id", "inner")
        .join(daily, ["site_id", "line_item_id", "event_local_dt"], "left")
        .select(
            "site_id",
            "line_item_id",
            "event_local_dt",
            zero_if_null(F.col("impressions")).alias("impressions"),
            zero_if_null(F.col("clicks")).alias("clicks"),
        )
    )


def top_line_items_global(
    tables: ReportTables,
    k: int = 100,
    time_window: str = "today",
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """The k live line items with the most window impressions across all sites.

    A global ordered limit keeps a local top k per partition and merges only
    those, so a single task ever sees at most k rows per partition.
    """
    config.check_positive("k", k)
    rows = live_delivery(tables, time_window, as_of).select(
        "site_id", "line_item_id", "impressions", "clicks"
    ).distinct()
    order = [F.col("impressions").desc(), F.col("line_item_id").asc(), F.col("site_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "site_id",
        "line_item_id",
        "impressions",
        "clicks",
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


def idle_live_items(tables: ReportTables, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Distinct live rows with no impressions on their site's local today."""
    rows = live_rows_with_totals(tables, config.SITE_CODES, {"td": (0, 0)}, config.to_instant(as_of))
    return (
        rows.filter(F.col("impressions_td") == 0)
        .select("site_id", "priority_cluster", "line_item_id", "campaign_id", "end_date")
        .distinct()
    )


def expired_still_delivering(tables: ReportTables, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Line items whose every flight has ended but which still deliver on local today."""
    as_of = config.to_instant(as_of)
    ended = (
        tables.line_item.groupBy("line_item_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("end_date").alias("_ends"),
            F.max("end_date").alias("end_date"),
        )
        .filter((F.col("_rows") == F.col("_ends")) & (F.col("end_date") < instant(as_of)))
        .select("line_item_id", "end_date")
    )
    today = window_totals(tables.metrics_daily, tables.site_timezone, config.SITE_CODES, "today", as_of)
    return (
        today.filter(F.col("impressions") > 0)
        .join(ended, "line_item_id", "inner")
        .select("site_id", "line_item_id", "end_date", "impressions", "clicks")
    )


def targeting_by_cluster(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Per site and cluster: live rows, distinct line items and impressions by targeting label."""
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    rows = live_rows_with_totals(
        tables, config.SITE_CODES, {"w": window_range(time_window)}, config.to_instant(as_of), ("targeting_type",)
    )
    return rows.groupBy("site_id", "priority_cluster", "targeting_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_item_id").alias("line_items"),
        F.sum("impressions_w").alias("impressions"),
    )


def cluster_concentration(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Top-one share, top-five share and Herfindahl index of each site and cluster.

    Totals and the sum of squares come from one groupBy; the five largest
    rows come from a per-cluster group limit, so no cluster's rows are ever
    gathered whole.
    """
    rows = live_delivery(tables, time_window, as_of).select(
        "site_id", "priority_cluster", "line_item_id", "impressions"
    )
    keys = ["site_id", "priority_cluster"]
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").alias("impressions"),
        F.max("impressions").alias("_top1"),
        F.sum(F.col("impressions").cast("double") * F.col("impressions").cast("double")).alias("_squares"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col("impressions").desc(), F.col("line_item_id").asc())
    top5 = (
        rows.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= 5)
        .groupBy(*keys)
        .agg(F.sum("impressions").alias("_top5"))
    )
    positive = F.col("impressions") > 0
    total = F.col("impressions").cast("double")
    return totals.join(top5, keys, "inner").select(
        *keys,
        "rows",
        "impressions",
        F.when(positive, F.col("_top1") / total).alias("top1_share"),
        F.when(positive, F.col("_top5") / total).alias("top5_share"),
        F.when(positive, F.col("_squares") / (total * total)).alias("hhi"),
    )


def week_over_week(tables: ReportTables, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Impressions of each site and cluster's live line items this local week and the week before."""
    as_of = config.to_instant(as_of)
    sites = config.SITE_CODES
    live = priority_clusters(tables.line_item, tables.campaign, sites, as_of).select(
        "site_id", "priority_cluster", "line_item_id"
    ).distinct()
    facts = facts_by_day_offset(tables.metrics_daily, tables.site_timezone, sites, as_of, 13, ("prints_qty",))
    sums = facts.groupBy("site_id", "line_item_id").agg(
        F.sum(F.when(F.col("day_offset") <= 6, F.col("prints_qty"))).alias("_cur"),
        F.sum(F.when(F.col("day_offset") >= 7, F.col("prints_qty"))).alias("_prev"),
    )
    out = (
        live.join(sums, ["site_id", "line_item_id"], "left")
        .groupBy("site_id", "priority_cluster")
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            zero_if_null(F.sum("_cur")).alias("current_impressions"),
            zero_if_null(F.sum("_prev")).alias("previous_impressions"),
        )
    )
    return out.withColumn(
        "change",
        F.when(
            F.col("previous_impressions") != 0,
            F.col("current_impressions") / F.col("previous_impressions").cast("double") - 1.0,
        ),
    )


def export_cap_overflow(
    tables: ReportTables, as_of: _dt.datetime | str | None = None, cap: int = config.EXPORT_ROWS_PER_CLUSTER
) -> DataFrame:
    """Per site and cluster: live rows the export cap leaves out and their impressions.

    Dropped impressions are the cluster total minus the kept top ``cap``,
    so only the kept rows are ranked (with a group limit).
    """
    config.check_positive("cap", cap)
    rows = live_delivery(tables, "today", as_of).select(
        "site_id", "priority_cluster", "line_item_id", "impressions"
    )
    keys = ["site_id", "priority_cluster"]
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("live_rows"), F.sum("impressions").alias("_total")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("impressions").desc(), F.col("line_item_id").asc())
    kept = (
        rows.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= cap)
        .groupBy(*keys)
        .agg(F.sum("impressions").alias("_kept"))
    )
    return totals.join(kept, keys, "inner").select(
        *keys,
        "live_rows",
        F.least(F.col("live_rows"), F.lit(cap).cast("bigint")).alias("exported_rows"),
        (F.col("live_rows") - F.least(F.col("live_rows"), F.lit(cap).cast("bigint"))).alias("dropped_rows"),
        (F.col("_total") - F.col("_kept")).alias("dropped_impressions"),
    )


def expiring_live_items(
    tables: ReportTables, as_of: _dt.datetime | str | None = None, within_hours: int = 72
) -> DataFrame:
    """Live rows whose flight ends within ``within_hours`` of ``as_of``, with today's delivery.

    These are the slider slots about to free up: one row per live row, with
    hours_left = (end_date - as_of) in hours and today's impressions and clicks.
    """
    config.check_positive("within_hours", within_hours)
    as_of = config.to_instant(as_of)
    rows = live_rows_with_totals(tables, config.SITE_CODES, {"td": (0, 0)}, as_of)
    seconds_left = F.unix_micros(F.col("end_date")) - F.unix_micros(instant(as_of))
    return rows.filter(seconds_left <= F.lit(within_hours * 3_600_000_000)).select(
        "site_id",
        "priority_cluster",
        "line_item_id",
        "campaign_id",
        "end_date",
        (seconds_left / 3_600_000_000.0).alias("hours_left"),
        F.col("impressions_td").alias("impressions"),
        F.col("clicks_td").alias("clicks"),
    )


def owner_concentration(
    tables: ReportTables, time_window: str = "today", as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """How much of each site's live slider delivery its largest advertisers hold.

    Builds on advertiser_delivery_rollup (owner totals over distinct live line
    items; a null owner is one group). Per site: owners, impressions, the top
    owner (most impressions, ties to the lower id, null last), the top-one
    and top-five owner shares and the Herfindahl index over owners; the three
    ratios are null when the site's impressions are not positive.
    """
    owners = advertiser_delivery_rollup(tables, time_window, as_of).select("site_id", "owner", "impressions")
    totals = owners.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.col("impressions").cast("double") * F.col("impressions").cast("double")).alias("_squares"),
    )
    w = Window.partitionBy("site_id").orderBy(
        F.col("impressions").desc(), F.col("owner").asc_nulls_last()
    )
    top = (
        owners.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= 5)
        .groupBy("site_id")
        .agg(
            F.sum("impressions").alias("_top5"),
            F.max(F.when(F.col("_rn") == 1, F.col("impressions"))).alias("_top1"),
            F.max(F.when(F.col("_rn") == 1, F.col("owner"))).alias("top_owner"),
        )
    )
    positive = F.col("impressions") > 0
    total = F.col("impressions").cast("double")
    return totals.join(top, "site_id", "inner").select(
        "site_id",
        "owners",
        "impressions",
        "top_owner",
        F.when(positive, F.col("_top1") / total).alias("top1_share"),
        F.when(positive, F.col("_top5") / total).alias("top5_share"),
        F.when(positive, F.col("_squares") / (total * total)).alias("hhi"),
    )
