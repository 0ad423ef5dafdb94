"""The dashboard feed: export records, the multi-period feed and fetched documents.

Feed documents arrive as one JSON text per fetch. Parsing keeps everything in
Spark: the body is parsed once into a variant, its records are exploded with
their position, and each field is read with the dashboard's defaulting rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import local_date, utc_date, utc_text
from placement_analytics.functions.json import (
    array_elements,
    counter_or_zero,
    double_or_null,
    integral_or_null,
    json_value,
    member,
    text_or_null,
)
from placement_analytics.functions.numbers import ratio, round6, zero_if_null
from placement_analytics.operators.delivery import live_rows_with_totals
from placement_analytics.operators.inventory import cluster_rank, eligible_campaigns, slider_line_items
from placement_analytics.operators.report import all_sites_report, site_order
from placement_analytics.sources.tables import ReportTables

EXPORT_FIELDS = ("site", "c", "li", "camp", "impr", "clk", "ctr", "owner", "end", "ros")
DASHBOARD_FIELDS = EXPORT_FIELDS + ("impr_yd", "clk_yd", "impr_td", "clk_td", "li_name", "camp_name")
COUNTER_FIELDS = ("impr", "clk", "impr_yd", "clk_yd", "impr_td", "clk_td")
TEXT_FIELDS = ("site", "c", "owner", "end", "li_name", "camp_name")


def owner_text(owner: Column) -> Column:
    """Owner as decimal text; empty when null or 0."""
    return F.when(owner.isNull() | (owner == 0), F.lit("")).otherwise(owner.cast("string"))


def feed_export_records(tables: ReportTables, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """The all-sites report as ten short-named fields, duplicates kept, in report order."""
    report = all_sites_report(tables, as_of)
    return report.select(
        F.col("site_id").alias("site"),
        F.col("priority_cluster").alias("c"),
        F.col("line_item_id").alias("li"),
        F.col("campaign_id").alias("camp"),
        F.col("impressions").alias("impr"),
        F.col("clicks").alias("clk"),
        "ctr",
        owner_text(F.col("owner")).alias("owner"),
        F.col("end_date").alias("end"),
        F.col("is_ros").alias("ros"),
    )


def multi_period_feed(
    tables: ReportTables,
    as_of: _dt.datetime | str | None = None,
    cap: int | None = config.EXPORT_ROWS_PER_CLUSTER,
) -> DataFrame:
    """One dashboard record per live row with 7-day, yesterday and today counters and names.

    All three periods come from one fact scan. Within each site and cluster
    the ``cap`` records with most 7-day impressions are kept (ties by line
    item); ``cap=None`` keeps all.
    """
    if cap is not None:
        config.check_positive("cap", cap)
    as_of = config.to_instant(as_of)
    windows = {"7d": (0, 6), "yd": (1, 1), "td": (0, 0)}
    rows = live_rows_with_totals(tables, config.SITE_CODES, windows, as_of, ("li_name", "camp_name"))
    if cap is not None:
        w = Window.partitionBy("site_id", "priority_cluster").orderBy(
            F.col("impressions_7d").desc(), F.col("line_item_id").asc()
        )
        rows = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap).drop("_rn")
    return rows.select(
        F.col("site_id").alias("site"),
        F.col("priority_cluster").alias("c"),
        F.col("line_item_id").alias("li"),
        F.col("campaign_id").alias("camp"),
        F.col("impressions_7d").alias("impr"),
        F.col("clicks_7d").alias("clk"),
        round6(ratio(F.col("clicks_7d"), F.col("impressions_7d"))).alias("ctr"),
        owner_text(F.col("owner")).alias("owner"),
        utc_text(F.col("end_date")).alias("end"),
        F.col("is_ros").alias("ros"),
        F.col("impressions_yd").alias("impr_yd"),
        F.col("clicks_yd").alias("clk_yd"),
        F.col("impressions_td").alias("impr_td"),
        F.col("clicks_td").alias("clk_td"),
        "li_name",
        "camp_name",
    )


def feed_order() -> list[Column]:
    """A stable order for written feeds: site, cluster, impressions, line item."""
    return [
        site_order(F.col("site")).asc(),
        cluster_rank(F.col("c")).asc(),
        F.col("impr").desc(),
        F.col("li").asc(),
    ]


def _records(body: Column) -> Column:
    """Records of a feed document: the data array of an object, or a bare array; else null."""
    value = json_value(body)
    return F.coalesce(array_elements(value), array_elements(member(value, "data")))


def keyword_flag(name: Column, keyword: str = config.CAMPAIGN_KEYWORD) -> Column:
    """1 when the upper-cased name contains the keyword, else 0 (null name: 0)."""
    return F.when(F.upper(F.coalesce(name, F.lit(""))).contains(keyword), F.lit(1)).otherwise(F.lit(0))


def spread_documents(feed_snapshot: DataFrame) -> DataFrame:
    """Spread documents over the cores when the scan yields fewer tasks than cores.

    Each document is parsed in one task; a few large files (or one row group)
    would otherwise leave most of the cluster idle while one task parses all.
    """
    cores = feed_snapshot.sparkSession.sparkContext.defaultParallelism
    if feed_snapshot.rdd.getNumPartitions() < cores:
        return feed_snapshot.repartition(cores, "snapshot_id")
    return feed_snapshot


def feed_load(feed_snapshot: DataFrame) -> DataFrame:
    """Typed dashboard records of every readable fetched document, with their position.

    Counters default to 0, CTR stays nullable, ids must be integral numbers,
    ros is true only for JSON true, and praia flags the campaign keyword.
    """
    exploded = spread_documents(feed_snapshot).select(
        "snapshot_id", "fetched_at", F.posexplode(_records(F.col("body"))).alias("record_index", "r")
    ).filter(F.schema_of_variant(F.col("r")).startswith("OBJECT"))
    r = F.col("r")
    fields = {name: text_or_null(member(r, name)) for name in TEXT_FIELDS}
    ros = member(r, "ros")
    return exploded.select(
        "snapshot_id",
        "fetched_at",
        F.col("record_index").cast("int").alias("record_index"),
        fields["site"].alias("site"),
        fields["c"].alias("c"),
        integral_or_null(member(r, "li")).alias("li"),
        integral_or_null(member(r, "camp")).alias("camp"),
        counter_or_zero(member(r, "impr")).alias("impr"),
        counter_or_zero(member(r, "clk")).alias("clk"),
        double_or_null(member(r, "ctr")).alias("ctr"),
        fields["owner"].alias("owner"),
        fields["end"].alias("end"),
        F.coalesce(
            (F.schema_of_variant(ros) == "BOOLEAN") & F.try_variant_get(ros, "$", "boolean"), F.lit(False)
        ).alias("ros"),
        counter_or_zero(member(r, "impr_yd")).alias("impr_yd"),
        counter_or_zero(member(r, "clk_yd")).alias("clk_yd"),
        counter_or_zero(member(r, "impr_td")).alias("impr_td"),
        counter_or_zero(member(r, "clk_td")).alias("clk_td"),
        fields["li_name"].alias("li_name"),
        fields["camp_name"].alias("camp_name"),
        keyword_flag(fields["li_name"]).alias("praia"),
    )


def feed_snapshot_quarantine(feed_snapshot: DataFrame) -> DataFrame:
    """Fetched documents that are not a readable feed, with the reason and their length."""
    value = json_value(F.col("body"))
    reason = F.when(value.isNull(), F.lit("unparsable")).when(
        _records(F.col("body")).isNull(), F.lit("wrong_shape")
    )
    return feed_snapshot.select(
        "snapshot_id",
        "fetched_at",
        reason.alias("reason"),
        F.length("body").cast("bigint").alias("body_chars"),
    ).filter(F.col("reason").isNotNull())


def snapshot_links(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with its predecessor in (fetched_at, snapshot_id) order.

    Snapshots are ordered within their UTC fetch day, each day in its own
    window partition; the first snapshot of a day takes the last snapshot of
    the previous day that has any. Only the per-day summary (one row per
    day) is ordered as a whole, never the snapshots themselves.
    """
    day = utc_date(F.col("fetched_at"))
    order_key = F.struct(F.col("fetched_at"), F.col("snapshot_id"))
    dated = snapshots.withColumn("_day", day)
    within = Window.partitionBy("_day").orderBy(F.col("fetched_at").asc(), F.col("snapshot_id").asc())
    ordered = dated.select(
        "snapshot_id", "_day", F.lag("snapshot_id").over(within).alias("_previous_same_day")
    )
    last_of_day = dated.groupBy("_day").agg(F.max_by("snapshot_id", order_key).alias("_last"))
    days = Window.orderBy(F.col("_day").asc())
    previous_day = last_of_day.select("_day", F.lag("_last").over(days).alias("_previous_day_last"))
    return (
        ordered.join(previous_day, "_day", "inner")
        .select(
            "snapshot_id",
            F.coalesce(F.col("_previous_same_day"), F.col("_previous_day_last")).alias("previous_snapshot_id"),
        )
        .filter(F.col("previous_snapshot_id").isNotNull())
    )


def feed_snapshot_diff(records: DataFrame) -> DataFrame:
    """Line items added to or removed from the feed between consecutive snapshots, per site.

    Pairs are compared with anti joins keyed by snapshot; see snapshot_links
    for how each snapshot finds its predecessor.
    """
    links = snapshot_links(records.select("snapshot_id", "fetched_at").distinct())
    pairs = records.filter(F.col("site").isNotNull() & F.col("li").isNotNull()).select(
        "snapshot_id", "site", "li"
    ).distinct()
    current = pairs.join(links, "snapshot_id", "inner")
    previous = pairs.withColumnRenamed("snapshot_id", "previous_snapshot_id").join(
        links, "previous_snapshot_id", "inner"
    )
    keys = ["snapshot_id", "previous_snapshot_id", "site", "li"]
    added = current.join(previous, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = previous.join(current, keys, "left_anti").withColumn("change", F.lit("removed"))
    return (
        added.unionByName(removed)
        .groupBy("snapshot_id", "previous_snapshot_id", "site", "change")
        .agg(F.count(F.lit(1)).alias("line_items"))
    )


def feed_reconciliation(records: DataFrame, tables: ReportTables) -> DataFrame:
    """Each record's today impressions against the facts at its snapshot's fetch instant.

    A record's line item must be live for its site at that instant; its facts
    are those of the site's local day at the instant. Line items and facts are
    joined by key, never scanned per instant, and only the days around the
    snapshots' fetch times are read.
    """
    fetched = records.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    # A site's local day is at most a day off the one in UTC.
    days = fetched.select(F.date_sub(utc_date(F.col("first")), 1), F.date_add(utc_date(F.col("last")), 1)).first()
    recs = records.filter(F.col("site").isNotNull() & F.col("li").isNotNull())
    keys = recs.select("snapshot_id", "fetched_at", "site", "li").distinct()
    zones = F.broadcast(
        tables.site_timezone.filter(F.col("site_id").isin(*config.SITE_CODES)).select(
            F.col("site_id").alias("site"), "tz"
        )
    )
    keyed = keys.join(zones, "site", "inner").withColumn("today", local_date(F.col("fetched_at"), F.col("tz")))
    items = slider_line_items(tables.line_item, None, ("start_date",)).select(
        F.col("line_item_id").alias("li"), "campaign_id", "start_date", "end_date"
    )
    campaigns = eligible_campaigns(tables.campaign, config.SITE_CODES).select(
        "campaign_id", F.col("site_id").alias("site")
    )
    live = (
        keyed.join(items, "li", "inner")
        .filter((F.col("start_date") <= F.col("fetched_at")) & (F.col("end_date") >= F.col("fetched_at")))
        .join(campaigns, ["campaign_id", "site"], "inner")
        .select("snapshot_id", "site", "li", "today")
        .distinct()
    )
    facts = (
        tables.metrics_daily.filter(F.col("event_local_dt").between(F.lit(days[0]), F.lit(days[1])) & F.col("sit_site_id").isin(*config.SITE_CODES))
        .groupBy(F.col("sit_site_id").alias("site"), F.col("line_item_id").alias("li"), F.col("event_local_dt").alias("today"))
        .agg(F.sum("prints_qty").alias("_impr"))
    )
    computed = live.join(facts, ["site", "li", "today"], "left").select(
        "snapshot_id", "site", "li", zero_if_null(F.col("_impr")).alias("_computed")
    )
    out = recs.join(computed, ["snapshot_id", "site", "li"], "left").select(
        "snapshot_id",
        "record_index",
        "site",
        "li",
        F.col("impr_td").alias("feed_impr_td"),
        F.when(F.col("site").isin(*config.SITE_CODES), zero_if_null(F.col("_computed"))).alias(
            "computed_impr_td"
        ),
    )
    return out.withColumn("matches", F.col("feed_impr_td") == F.col("computed_impr_td"))
