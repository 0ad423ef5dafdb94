"""Data-quality checks on the dimension and fact tables.

Most checks are a single aggregation (or a join of pre-aggregated sides), so they
run with map-side partial aggregation and never gather a key's rows in one
task: the hot line item that carries a tenth of all facts is collapsed before
any shuffle. Where hardly any rows share a key, rows are brought together first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import local_date, utc_date
from placement_analytics.functions.json import json_class
from placement_analytics.operators.delivery import site_today

JSON_COLUMNS = {
    "campaign": ("tags", "goal"),
    "line_item": ("pages", "audience_dmp", "audience", "context", "geolocation"),
}
JSON_CLASSES = ("sql_null", "malformed", "json_null", "empty_array", "other")


def _unpivot(aggregated: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one aggregated row into several, one struct per output row."""
    return aggregated.select(F.inline(F.array(*rows)))


def json_validity_audit(campaign: DataFrame, line_item: DataFrame) -> DataFrame:
    """Class counts of every JSON text column: one scan per table, one row per column."""
    parts = []
    for table_name, df in (("campaign", campaign), ("line_item", line_item)):
        columns = JSON_COLUMNS[table_name]
        classed = df.select(*[json_class(c).alias(c) for c in columns])
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in columns:
            aggs += [F.count_if(F.col(c) == k).alias(f"{c}__{k}") for k in JSON_CLASSES]
        totals = classed.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                *[F.col(f"{c}__{k}").alias(k) for k in JSON_CLASSES],
            )
            for c in columns
        ]
        parts.append(_unpivot(totals, rows))
    return parts[0].unionByName(parts[1])


def duplicate_key_audit(campaign: DataFrame, line_item: DataFrame) -> DataFrame:
    """Keys occurring in more than one row, with their number of distinct versions.

    Repeated keys are found from the key column alone; only their rows are then
    compared as a whole (nulls equal).
    """
    parts = []
    for table_name, df, key in (
        ("campaign", campaign, "campaign_id"),
        ("line_item", line_item, "line_item_id"),
    ):
        repeated = df.groupBy(F.col(key).alias("_key")).count().filter("count > 1")
        rows = df.join(repeated, df[key].eqNullSafe(repeated["_key"]), "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            versions.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .select(
                F.lit(table_name).alias("table_name"),
                "key_value",
                "copies",
                "versions",
                (F.col("versions") == 1).alias("exact_repeat"),
            )
        )
    return parts[0].unionByName(parts[1])


def orphan_line_items(line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """Line items whose campaign_id names no campaign, which the report's inner join drops."""
    known = campaign.select("campaign_id").distinct()
    return (
        line_item.groupBy("line_item_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "campaign_id", "left_anti")
        .select("line_item_id", "campaign_id", "rows")
    )


def orphan_delivery(metrics: DataFrame, line_item: DataFrame) -> DataFrame:
    """Facts whose line item is unknown, per site and day, repeats included.

    Only the keys of known line items are held in memory; facts stream past them,
    and only those of unknown line items are summed.
    """
    known = line_item.select("line_item_id").hint("shuffle_hash")
    return (
        metrics.join(known, "line_item_id", "left_anti")
        # A step of its own, so that the join may split the facts of a hot line item.
        .repartition("sit_site_id", "event_local_dt", "line_item_id")
        .groupBy("sit_site_id", "event_local_dt", "line_item_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("prints_qty").alias("prints"), F.sum("clicks_qty").alias("clicks"))
        .groupBy("sit_site_id", "event_local_dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("line_item_id").alias("line_items"),
            F.sum("prints").alias("prints"),
            F.sum("clicks").alias("clicks"),
        )
    )


FACT_COLUMNS = (
    "line_item_id",
    "sit_site_id",
    "event_local_dt",
    "prints_qty",
    "clicks_qty",
    "deal_type",
    "line_item_type",
    "ad_priority",
    "loaded_at",
)


def fact_duplicate_rows(metrics: DataFrame) -> DataFrame:
    """Whole fact rows that occur more than once, nulls equal to nulls.

    Few rows repeat, so counting them before they are dealt out would hold nearly
    every row of a file in memory; equal rows are brought together first.
    """
    return (
        metrics.repartition(*FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_arrivals(metrics: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per site and day: rows loaded after the grace period, their prints and the worst delay.

    A row is late when loaded_at is at or after 00:00 UTC of
    event_local_dt + grace_days + 1.
    """
    if isinstance(grace_days, bool) or not isinstance(grace_days, int) or grace_days < 0:
        raise ValueError(f"grace_days must be an integer >= 0, got {grace_days!r}")
    deadline = F.date_add(F.col("event_local_dt"), grace_days + 1)
    late = utc_date(F.col("loaded_at")) >= deadline
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("event_local_dt"))
    return metrics.groupBy("sit_site_id", "event_local_dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("prints_qty"))).alias("late_prints"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def site_mismatch_delivery(metrics: DataFrame, line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """Delivery recorded on a site that none of the line item's campaigns belongs to.

    Facts are summed per line item and site first; campaign sites per line
    item are a small distinct set, so the anti join and the sorted site list
    never gather a hot line item's fact rows.
    """
    item_sites = (
        line_item.select("line_item_id", "campaign_id")
        .join(
            campaign.filter(F.col("site_id").isNotNull()).select("campaign_id", "site_id"),
            "campaign_id",
            "inner",
        )
        .select("line_item_id", "site_id")
        .distinct()
    )
    site_lists = item_sites.groupBy("line_item_id").agg(
        F.sort_array(F.collect_list("site_id")).alias("campaign_sites")
    )
    delivered = (
        metrics.filter(F.col("sit_site_id").isNotNull())
        .groupBy("sit_site_id", "line_item_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("prints_qty").alias("prints"))
    )
    mismatched = delivered.join(
        item_sites.withColumnRenamed("site_id", "sit_site_id"),
        ["line_item_id", "sit_site_id"],
        "left_anti",
    )
    return mismatched.join(site_lists, "line_item_id", "inner").select(
        "sit_site_id", "line_item_id", "row_count", "prints", "campaign_sites"
    )


def flight_anomalies(line_item: DataFrame) -> DataFrame:
    """Rows whose flight is incomplete or inverted; first issue that applies."""
    issue = (
        F.when(F.col("start_date").isNull(), F.lit("missing_start"))
        .when(F.col("end_date").isNull(), F.lit("missing_end"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("inverted"))
    )
    return (
        line_item.select("line_item_id", "campaign_id", "start_date", "end_date", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def delivery_out_of_flight(
    metrics: DataFrame, line_item: DataFrame, site_timezone: DataFrame
) -> DataFrame:
    """Delivery on local days outside every complete flight of the line item.

    Facts are summed per site, line item and day first (at most one row per
    day for a hot line item), then compared with each flight in the zone of
    the fact's site; a day is out of flight when no flight covers it.
    """
    zones = F.broadcast(
        site_timezone.filter(F.col("site_id").isin(*config.SITE_CODES)).select(
            F.col("site_id").alias("sit_site_id"), "tz"
        )
    )
    daily = (
        metrics.filter(F.col("sit_site_id").isin(*config.SITE_CODES))
        .groupBy("sit_site_id", "line_item_id", "event_local_dt")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("prints_qty").alias("_prints"))
    )
    flights = (
        line_item.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("line_item_id", "start_date", "end_date")
        .distinct()
    )
    compared = (
        daily.join(zones, "sit_site_id", "inner")
        .join(flights, "line_item_id", "inner")
        .withColumn(
            "_inside",
            F.col("event_local_dt").between(
                local_date(F.col("start_date"), F.col("tz")), local_date(F.col("end_date"), F.col("tz"))
            ),
        )
        .groupBy("sit_site_id", "line_item_id", "event_local_dt")
        .agg(F.max("_inside").alias("_inside"), F.max("_rows").alias("_rows"), F.max("_prints").alias("_prints"))
        .filter(~F.col("_inside"))
    )
    return compared.groupBy("sit_site_id", "line_item_id").agg(
        F.sum("_rows").alias("out_rows"),
        F.sum("_prints").alias("out_prints"),
        F.min("event_local_dt").alias("first_day"),
        F.max("event_local_dt").alias("last_day"),
    )


SUSPICIOUS_ISSUES = {
    "clicks_exceed_prints": lambda: (F.col("clicks_qty") > F.col("prints_qty")),
    "negative_prints": lambda: F.col("prints_qty") < 0,
    "negative_clicks": lambda: F.col("clicks_qty") < 0,
    "missing_prints": lambda: F.col("prints_qty").isNull(),
    "missing_clicks": lambda: F.col("clicks_qty").isNull(),
}


def suspicious_counts(metrics: DataFrame) -> DataFrame:
    """Fact rows per site and kind of impossible or missing counter; one aggregation."""
    counts = metrics.groupBy("sit_site_id").agg(
        *[F.count_if(F.coalesce(test(), F.lit(False))).alias(name) for name, test in SUSPICIOUS_ISSUES.items()]
    )
    rows = [
        F.struct(F.col("sit_site_id"), F.lit(name).alias("issue"), F.col(name).alias("row_count"))
        for name in SUSPICIOUS_ISSUES
    ]
    return counts.select(F.inline(F.array(*rows))).filter(F.col("row_count") > 0)


def unknown_site_values(campaign: DataFrame, metrics: DataFrame, site_timezone: DataFrame) -> DataFrame:
    """Site values that are not exactly a known code, SQL null included, with row counts."""
    valid = site_timezone.select(F.col("site_id").alias("site_value")).distinct()
    parts = []
    for table_name, df, column in (
        ("campaign", campaign, "site_id"),
        ("metrics_daily", metrics, "sit_site_id"),
    ):
        counted = df.groupBy(F.col(column).alias("site_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counted.join(valid, "site_value", "left_anti").select(
                F.lit(table_name).alias("table_name"), "site_value", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


def site_zone_change_audit(
    metrics: DataFrame, site_timezone: DataFrame, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Line items delivering on two sites whose local today differs, with facts dated ahead of the later site.

    ``suspect_rows`` are the facts that the site still on the earlier date
    already holds for the other site's today, as when booked in the wrong zone.
    """
    today = F.broadcast(site_today(site_timezone, config.SITE_CODES, config.to_instant(as_of)))
    days_ahead = F.datediff(F.col("event_local_dt"), F.col("today"))
    # Zones span 26 hours, so the dates of two sites are at most two days apart.
    ahead = [
        F.struct(
            F.count_if(days_ahead == days).alias("rows"),
            F.coalesce(F.sum(F.when(days_ahead == days, F.col("prints_qty"))), F.lit(0)).alias("prints"),
        )
        for days in (1, 2)
    ]
    per_site = (
        metrics.select("line_item_id", F.col("sit_site_id").alias("site_id"), "event_local_dt", "prints_qty")
        .join(today, "site_id")
        .groupBy("line_item_id", "site_id", "today")
        .agg(F.array(*ahead).alias("ahead"))
    )
    # No more than seven sites per line item.
    per_item = per_site.groupBy("line_item_id").agg(F.collect_list(F.struct("site_id", "today", "ahead")).alias("sites"))
    pairs = per_item.select("line_item_id", "sites", F.explode("sites").alias("behind")).select(
        "line_item_id", "behind", F.explode("sites").alias("other")
    )
    days = F.datediff(F.col("other.today"), F.col("behind.today"))
    suspect = F.get(F.col("behind.ahead"), days - 1)
    return pairs.filter(days > 0).select(
        "line_item_id",
        F.col("behind.site_id").alias("behind_site"),
        F.col("other.site_id").alias("ahead_site"),
        F.col("behind.today").alias("behind_today"),
        F.col("other.today").alias("ahead_today"),
        suspect["rows"].alias("suspect_rows"),
        suspect["prints"].alias("suspect_impressions"),
    )
