"""Declared schemas of the input tables and of the feed records.

Inputs are always read against these schemas, never inferred, so a file whose
columns drift from the declared ones fails loudly instead of reporting silently
wrong numbers.
"""

from pyspark.sql import types as T

CAMPAIGN = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("goal", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LINE_ITEM = T.StructType(
    [
        T.StructField("line_item_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("pages", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("audience_dmp", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("geolocation", T.StringType()),
        T.StructField("segmentation_strategy", T.StringType()),
        T.StructField("sub_type", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

METRICS_DAILY = T.StructType(
    [
        T.StructField("line_item_id", T.LongType()),
        T.StructField("sit_site_id", T.StringType()),
        T.StructField("event_local_dt", T.DateType()),
        T.StructField("prints_qty", T.LongType()),
        T.StructField("clicks_qty", T.LongType()),
        T.StructField("deal_type", T.StringType()),
        T.StructField("line_item_type", T.StringType()),
        T.StructField("ad_priority", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SITE_TIMEZONE = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("tz", T.StringType()),
    ]
)

BUDGET = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("line_item_id", T.LongType()),
        T.StructField("planned_prints_qty", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FEED_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "budget": BUDGET,
    "campaign": CAMPAIGN,
    "line_item": LINE_ITEM,
    "metrics_daily": METRICS_DAILY,
    "site_timezone": SITE_TIMEZONE,
    "feed_snapshot": FEED_SNAPSHOT,
}

# Ten fields of an exported report record.
EXPORT_RECORD = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("c", T.StringType()),
        T.StructField("li", T.LongType()),
        T.StructField("camp", T.LongType()),
        T.StructField("impr", T.LongType()),
        T.StructField("clk", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("owner", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("ros", T.BooleanType()),
    ]
)

# The dashboard record adds yesterday's and today's counters and the two names.
DASHBOARD_RECORD = T.StructType(
    EXPORT_RECORD.fields
    + [
        T.StructField("impr_yd", T.LongType()),
        T.StructField("clk_yd", T.LongType()),
        T.StructField("impr_td", T.LongType()),
        T.StructField("clk_td", T.LongType()),
        T.StructField("li_name", T.StringType()),
        T.StructField("camp_name", T.StringType()),
    ]
)
