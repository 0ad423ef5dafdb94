"""Data audits that check the report's assumptions against the tables.

Most audits look at line items that loosely mention the main slider — the
wide LIKE match, wider than the report's regular expression — so they show
what the report's own filter would miss.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import utc_day
from placement_analytics.functions.json import (
    array_elements,
    json_text,
    json_value,
    member,
    scalar_text,
)
from placement_analytics.operators.inventory import (
    active_line_items,
    loose_slider_match,
    slider_level,
    strict_slider_match,
    targeting_type,
)


def loose_line_items(line_item: DataFrame) -> DataFrame:
    """Line-item rows whose serialized pages loosely match the main slider; repeats kept."""
    return line_item.filter(loose_slider_match())


def audit_page_values(line_item: DataFrame) -> DataFrame:
    """Placement values in loosely matching rows, sibling placements included.

    Every element of a JSON array of pages counts once; the page member is
    text when it is a string or number and null otherwise.
    """
    elements = loose_line_items(line_item).select(
        F.explode(array_elements(json_value("pages"))).alias("element")
    )
    return (
        elements.select(scalar_text(member(F.col("element"), "page")).alias("page_value"))
        .groupBy("page_value")
        .agg(F.count(F.lit(1)).alias("line_items_count"))
        .orderBy(F.col("line_items_count").desc(), F.col("page_value").asc_nulls_first())
    )


def active_levels_by_site(
    line_item: DataFrame,
    campaign: DataFrame,
    sites: tuple[str, ...] = config.SITE_CODES,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """audit_active_levels for several sites in one pass, keyed by site_id."""
    live = active_line_items(line_item, campaign, sites, as_of)
    return live.groupBy("site_id", "slider_level", "campaign_type").agg(
        F.countDistinct("line_item_id").alias("li_count"),
        F.countDistinct("campaign_id").alias("campaign_count"),
    )


def audit_active_levels(
    line_item: DataFrame,
    campaign: DataFrame,
    site_id: str = "MLA",
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Distinct live line items and campaigns per slider level and campaign type for one site."""
    config.check_choice("site_id", site_id, config.SITE_CODES)
    return (
        active_levels_by_site(line_item, campaign, (site_id,), as_of)
        .drop("site_id")
        .orderBy(F.col("li_count").desc(), "slider_level", "campaign_type")
    )


def audit_targeting_types(line_item: DataFrame) -> DataFrame:
    """Loosely matching rows per targeting label, with no site, status or flight filter."""
    return (
        loose_line_items(line_item)
        .select(targeting_type().alias("targeting_type"))
        .groupBy("targeting_type")
        .agg(F.count(F.lit(1)).alias("li_count"))
        .orderBy(F.col("li_count").desc(), "targeting_type")
    )


def goal_strategy() -> F.Column:
    """The strategy member of goal when it is a JSON string or number; null otherwise."""
    return scalar_text(member(json_value("goal"), "strategy"))


def audit_goal_strategies(line_item: DataFrame, campaign: DataFrame) -> DataFrame:
    """Distinct loosely matching line items of active campaigns per type, strategy and priority."""
    items = loose_line_items(line_item).select("line_item_id", "campaign_id")
    campaigns = campaign.filter(F.col("status") == config.ACTIVE_STATUS).select(
        "campaign_id", "campaign_type", goal_strategy().alias("goal_strategy"), "priority"
    )
    return (
        items.join(campaigns, "campaign_id", "inner")
        .groupBy("campaign_type", "goal_strategy", "priority")
        .agg(F.countDistinct("line_item_id").alias("li_count"))
        .orderBy(
            F.col("li_count").desc(),
            F.col("campaign_type").asc_nulls_first(),
            F.col("goal_strategy").asc_nulls_first(),
            F.col("priority").asc_nulls_first(),
        )
    )


def audit_campaign_priorities(campaign: DataFrame) -> DataFrame:
    """Distinct priorities of programmatic and guaranteed campaigns of any status, nulls first."""
    return (
        campaign.filter(F.col("campaign_type").isin(*config.ELIGIBLE_CAMPAIGN_TYPES))
        .select("priority")
        .distinct()
        .orderBy(F.col("priority").asc_nulls_first())
    )


DEAL_DIMENSIONS = ("deal_type", "line_item_type", "ad_priority")


def deal_types_by_site(
    metrics: DataFrame,
    line_item: DataFrame,
    sites: tuple[str, ...] = config.SITE_CODES,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """audit_deal_types for several sites in one fact scan, keyed by site_id.

    The days are the UTC date of ``as_of`` and the seven before it, with no
    site zone. Facts are first summed per site, line item and dimensions, so
    a hot line item is collapsed inside each task before it meets the
    line-item keys, which are deduplicated so repeated rows multiply nothing.
    """
    today = utc_day(config.to_instant(as_of))
    first = today - _dt.timedelta(days=7)
    dims = list(DEAL_DIMENSIONS)
    facts = (
        metrics.filter(
            F.col("sit_site_id").isin(*sites) & F.col("event_local_dt").between(F.lit(first), F.lit(today))
        )
        .groupBy(F.col("sit_site_id").alias("site_id"), "line_item_id", *dims)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("prints_qty").alias("_prints"))
    )
    ids = loose_line_items(line_item).select("line_item_id").distinct()
    return (
        facts.join(ids, "line_item_id", "inner")
        .groupBy("site_id", *dims)
        .agg(F.sum("_rows").alias("row_count"), F.sum("_prints").alias("prints"))
    )


def audit_deal_types(
    metrics: DataFrame,
    line_item: DataFrame,
    site_id: str = "MLA",
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Fact rows and prints per deal type, line-item type and ad priority over eight UTC days."""
    config.check_choice("site_id", site_id, config.SITE_CODES)
    return (
        deal_types_by_site(metrics, line_item, (site_id,), as_of)
        .drop("site_id")
        .orderBy(
            F.col("prints").desc_nulls_last(),
            *[F.col(d).asc_nulls_first() for d in DEAL_DIMENSIONS],
        )
    )


def audit_product_types(line_item: DataFrame) -> DataFrame:
    """Loosely matching rows per sub-type, product type and type."""
    return (
        loose_line_items(line_item)
        .groupBy("sub_type", "product_type", "type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(
            F.col("cnt").desc(),
            F.col("sub_type").asc_nulls_first(),
            F.col("product_type").asc_nulls_first(),
            F.col("type").asc_nulls_first(),
        )
    )


def placement_regex_gaps(line_item: DataFrame) -> DataFrame:
    """Rows that loosely mention the main slider but carry no level the report recognises."""
    return line_item.filter(loose_slider_match() & ~strict_slider_match()).select(
        "line_item_id", "campaign_id", "pages"
    )


# Slider levels from highest to lowest priority.
LEVEL_ORDER = ("PRIMARY", "HIGH", "MEDIUM")


def slider_level_conflicts(line_item: DataFrame) -> DataFrame:
    """Line-item rows whose pages name more than one recognised slider level.

    The report takes the first level in the serialized pages, not the highest,
    so these are the rows whose cluster depends on the order of their pages.
    Columns: line_item_id, campaign_id, first_level, highest_level, levels
    (the distinct levels named, highest first) and order_decides (true when
    the first level is not the highest).
    """
    pages = F.col("pages")
    text = F.when(~pages.contains("\\"), pages).otherwise(json_text(pages))
    named = F.array_distinct(F.regexp_extract_all(text, F.lit(config.SLIDER_PATTERN), 1))
    order = F.array(*[F.lit(level) for level in LEVEL_ORDER])
    ranked = F.filter(order, lambda level: F.array_contains(F.col("_named"), level))
    return (
        line_item.filter(strict_slider_match())
        .select("line_item_id", "campaign_id", named.alias("_named"), slider_level().alias("first_level"))
        .filter(F.size("_named") > 1)
        .select(
            "line_item_id",
            "campaign_id",
            "first_level",
            ranked[0].alias("highest_level"),
            ranked.alias("levels"),
            (F.col("first_level") != ranked[0]).alias("order_decides"),
        )
    )
