"""The live inventory: line items serving in the main slider right now.

A line item is live when its campaign is active, programmatic or guaranteed,
carries no flag and belongs to a requested site, when its serialized pages
name a recognised slider level, and when the instant falls inside its flight.
Repeated keys in either table repeat rows on purpose: nothing here
deduplicates, so the audits can see the dirt the report inherits.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant
from placement_analytics.functions.json import json_is_blank, json_text, json_value


def targeting_type() -> Column:
    """First targeting signal of a line-item row, or 'ros' when it has none.

    Any stored DMP value counts, even the text 'null' or '[]'; the other three
    columns count when their JSON is neither null, an empty array nor empty.
    """
    return (
        F.when(F.col("audience_dmp").isNotNull(), F.lit("segmented_dmp"))
        .when(~json_is_blank("audience"), F.lit("segmented_audience"))
        .when(~json_is_blank("context"), F.lit("segmented_context"))
        .when(~json_is_blank("geolocation"), F.lit("segmented_geo"))
        .otherwise(F.lit("ros"))
    )


def is_ros() -> Column:
    """True exactly when a line item carries no targeting signal; never null."""
    return F.col("audience_dmp").isNull() & json_is_blank("audience") & json_is_blank(
        "context"
    ) & json_is_blank("geolocation")


def classify_targeting(line_item: DataFrame) -> DataFrame:
    """Label every line-item row by its first targeting signal; repeats kept."""
    return line_item.select(
        "line_item_id",
        targeting_type().alias("targeting_type"),
        (targeting_type() == "ros").alias("is_ros"),
    )


def _plain_json(text: Column) -> Column:
    """True when the text has no escape sequence.

    For valid JSON without escapes, J(x) has the same string contents in the
    same order and differs only in white space outside strings, where neither
    pattern can match; so the raw text can be matched instead of J(x), and
    only the strict parse (for validity) remains per row.
    """
    return ~text.contains("\\")


def _valid_json(text: Column) -> Column:
    return json_value(text).isNotNull()


def loose_slider_match() -> Column:
    """The audits' wide test: J(pages) LIKE '%MAIN_SLIDER%', '_' matching any one character."""
    pages = F.col("pages")
    matched = F.when(_plain_json(pages), pages.like(config.LOOSE_SLIDER_PATTERN)).otherwise(
        json_text(pages).like(config.LOOSE_SLIDER_PATTERN)
    )
    return F.coalesce(matched, F.lit(False)) & _valid_json(pages)


def slider_level() -> Column:
    """The captured level of the first slider match in J(pages); '' when there is none."""
    pages = F.col("pages")
    return F.when(_plain_json(pages), F.regexp_extract(pages, config.SLIDER_PATTERN, 1)).otherwise(
        F.regexp_extract(json_text(pages), config.SLIDER_PATTERN, 1)
    )


def strict_slider_match() -> Column:
    """J(pages) contains a recognised slider level."""
    return F.coalesce(slider_level() != "", F.lit(False)) & _valid_json(F.col("pages"))


def unflagged_campaign() -> Column:
    """Tags that are SQL null, JSON null or unreadable; an empty array is a flag list and fails."""
    return json_text("tags") == "null"


def eligible_campaigns(campaign: DataFrame, sites: Iterable[str], extras: Iterable[str] = ()) -> DataFrame:
    """Campaigns that may serve: active, programmatic or guaranteed, unflagged, on a site."""
    extras = [e for e in extras if e in _CAMPAIGN_EXTRAS]
    return campaign.filter(
        (F.col("status") == config.ACTIVE_STATUS)
        & F.col("campaign_type").isin(*config.ELIGIBLE_CAMPAIGN_TYPES)
        & F.col("site_id").isin(*sites)
        & unflagged_campaign()
    ).select(
        "campaign_id",
        "site_id",
        "campaign_type",
        F.col("priority").alias("campaign_priority"),
        F.col("advertiser_id").alias("owner"),
        "account_id",
        *[_CAMPAIGN_EXTRAS[e]().alias(e) for e in extras],
    )


def in_flight(as_of: _dt.datetime | str) -> Column:
    """start_date <= as_of <= end_date, both inclusive; a null bound excludes."""
    now = instant(as_of)
    return (F.col("start_date") <= now) & (F.col("end_date") >= now)


# Optional line-item columns some jobs carry through the inventory.
_ITEM_EXTRAS = {
    "targeting_type": lambda: targeting_type(),
    "li_name": lambda: F.col("name"),
    "start_date": lambda: F.col("start_date"),
}
_CAMPAIGN_EXTRAS = {
    "camp_name": lambda: F.col("name"),
    # Present in the campaign history only.
    "valid_from": lambda: F.col("valid_from"),
    "valid_to": lambda: F.col("valid_to"),
}


def slider_line_items(
    line_item: DataFrame, as_of: _dt.datetime | str | None, extras: Iterable[str] = ()
) -> DataFrame:
    """Line-item rows in flight whose pages name a live slider level, with that level.

    The level is the captured word of the first match in the serialized pages,
    not the highest level present. With ``as_of`` None the flight is not
    tested, for callers that test it against their own instants.
    """
    extras = [e for e in extras if e in _ITEM_EXTRAS]
    rows = line_item if as_of is None else line_item.filter(in_flight(as_of))
    return rows.filter(strict_slider_match()).select(
        "line_item_id",
        "campaign_id",
        slider_level().alias("slider_level"),
        "end_date",
        is_ros().alias("is_ros"),
        *[_ITEM_EXTRAS[e]().alias(e) for e in extras],
    )


def active_line_items(
    line_item: DataFrame,
    campaign: DataFrame,
    sites: Iterable[str] | None = None,
    as_of: _dt.datetime | str | None = None,
    extras: Iterable[str] = (),
) -> DataFrame:
    """Line items serving in the main slider at ``as_of`` on the given sites.

    One row per pair of a line-item row and a campaign row with the same key.
    The line-item side streams through the join; the campaign side, a tenth
    of its size, is the one a skewed campaign key would have to buffer.
    """
    sites = config.check_sites(sites)
    as_of = config.to_instant(as_of)
    extras = tuple(extras)
    items = slider_line_items(line_item, as_of, extras)
    campaigns = eligible_campaigns(campaign, sites, extras)
    return items.join(campaigns, "campaign_id", "inner").select(
        "site_id",
        "line_item_id",
        "campaign_id",
        "campaign_type",
        "campaign_priority",
        "owner",
        "account_id",
        "slider_level",
        "end_date",
        "is_ros",
        *extras,
    )


def cluster_of() -> Column:
    """Priority cluster: guaranteed campaigns first at any level, then by slider level."""
    expr = F.when(F.col("campaign_type") == config.GUARANTEED_TYPE, F.lit(config.GUARANTEED_CLUSTER))
    for cluster, _rank, level in config.CLUSTER_CATALOGUE:
        if level is not None:
            expr = expr.when(F.col("slider_level") == level, F.lit(cluster))
    return expr


def cluster_rank(cluster: Column) -> Column:
    """Catalogue position 1-4 of a cluster, 5 for anything else."""
    expr = None
    for cluster_id, rank, _level in config.CLUSTER_CATALOGUE:
        expr = (F if expr is None else expr).when(cluster == cluster_id, F.lit(rank))
    return expr.otherwise(F.lit(5)).cast("int")


def priority_clusters(
    line_item: DataFrame,
    campaign: DataFrame,
    sites: Iterable[str] | None = None,
    as_of: _dt.datetime | str | None = None,
    extras: Iterable[str] = (),
) -> DataFrame:
    """Live line items with their priority cluster and its catalogue rank."""
    live = active_line_items(line_item, campaign, sites, as_of, extras)
    return (
        live.filter(F.col("slider_level").isNotNull())
        .withColumn("priority_cluster", cluster_of())
        .withColumn("cluster_rank", cluster_rank(F.col("priority_cluster")))
    )
