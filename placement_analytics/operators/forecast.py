"""Expected impressions of live slider line items on the coming days.

Single days vary too widely to repeat: one day can bring a hundred times another.
The forecast therefore learns three steadier things from the last four weeks: the
typical size of a line item's delivering days (their geometric mean), the share of
its days that deliver at all, and how each weekday compares on the site. A line
item with little or no past leans on the site's usual figures instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import local_date
from placement_analytics.operators.delivery import facts_by_day_offset, site_today
from placement_analytics.operators.inventory import priority_clusters
from placement_analytics.sources.tables import ReportTables

HISTORY_DAYS = 28
# The site's usual figures weigh as much as so many days of the line item's own.
USUAL_DAYS = 0.5


def delivery_forecast(tables: ReportTables, as_of: _dt.datetime | str | None = None, days: int = 7) -> DataFrame:
    """One row per site, live line item and coming local day, today first.

    Facts of today and later are not used. Days after the flight's end get 0.
    """
    as_of = config.to_instant(as_of)
    config.check_positive("days", days)
    sites = config.SITE_CODES
    # At most one row per site.
    zones = F.broadcast(tables.site_timezone.filter(F.col("site_id").isin(*sites)).select("site_id", "tz"))
    today = F.broadcast(site_today(tables.site_timezone, sites, as_of))
    item = ["site_id", "line_item_id"]

    past = (
        facts_by_day_offset(tables.metrics_daily, tables.site_timezone, sites, as_of, HISTORY_DAYS, ("prints_qty",))
        .filter("day_offset > 0")
        .groupBy(*item, "event_local_dt")
        .agg(F.sum("prints_qty").alias("prints"))
        .filter("prints > 0")
        .select(*item, F.dayofweek("event_local_dt").alias("weekday"), F.log("prints").alias("size"))
    )
    flights = (
        priority_clusters(tables.line_item, tables.campaign, sites, as_of, ("start_date",))
        .groupBy(*item)
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
        .join(zones, "site_id")
        .join(today, "site_id")
        .select(
            *item,
            "today",
            local_date(F.col("end_date"), "tz").alias("last_day"),
            F.least(F.datediff("today", local_date(F.col("start_date"), "tz")), F.lit(HISTORY_DAYS)).alias("days_live"),
        )
    )
    known = flights.join(past.groupBy(*item).agg(F.count("size").alias("active"), F.sum("size").alias("sizes")), item, "left").fillna(
        0, ["active", "sizes"]
    )
    # One row per site, and one per site and weekday.
    usual = F.broadcast(
        known.groupBy("site_id").agg(
            F.coalesce(F.try_divide(F.sum("sizes"), F.sum("active")), F.lit(0.0)).alias("usual_size"),
            F.coalesce(F.try_divide(F.sum("active"), F.sum("days_live")), F.lit(0.0)).alias("usual_share"),
        )
    )
    by_weekday = past.groupBy("site_id", "weekday").agg((F.exp(F.avg("size")) * F.count("size")).alias("weight"))
    average = by_weekday.groupBy("site_id").agg(F.avg("weight").alias("average"))
    weekdays = F.broadcast(
        by_weekday.join(F.broadcast(average), "site_id").select("site_id", "weekday", (F.col("weight") / F.col("average")).alias("weekday_factor"))
    )

    own = F.lit(USUAL_DAYS)
    size = F.exp((F.col("sizes") + own * F.col("usual_size")) / (F.col("active") + own))
    share = F.least((F.col("active") + own * F.col("usual_share")) / (F.col("days_live") + own), F.lit(1.0))
    expected = size * share * F.coalesce("weekday_factor", F.lit(1.0))
    return (
        known.join(usual, "site_id")
        .select("*", F.explode(F.sequence("today", F.date_add("today", days - 1))).alias("event_local_dt"))
        .withColumn("weekday", F.dayofweek("event_local_dt"))
        .join(weekdays, ["site_id", "weekday"], "left")
        .select(*item, "event_local_dt", F.when(F.col("event_local_dt") <= F.col("last_day"), expected).otherwise(0.0).alias("forecast_impressions"))
    )
