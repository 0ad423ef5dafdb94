"""Delivery of live line items against their planned impressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, local_date, utc_date, utc_day
from placement_analytics.functions.numbers import ratio, zero_if_null


def pacing_against_flight(
    line_item: DataFrame,
    budget: DataFrame,
    metrics: DataFrame,
    site_timezone: DataFrame,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Share of each running flight elapsed, and the share of its planned impressions delivered so far.

    One row per line item and flight; ``pacing`` above 1 means over-delivery.
    Days count in the zone of the site that delivered. Facts are summed per
    line item, site and day before they meet the flights, so a line item with
    many fact rows loads no single task. Facts from before the earliest running
    flight are not read.
    """
    as_of = config.to_instant(as_of)
    now = instant(as_of)
    flight = ["line_item_id", "start_date", "end_date"]
    running = (
        line_item.filter((F.col("start_date") <= now) & (F.col("end_date") >= now) & (F.col("start_date") < F.col("end_date")))
        .select(*flight)
        .distinct()
    )
    # At most one row per site.
    zones = F.broadcast(site_timezone.filter(F.col("site_id").isin(*config.SITE_CODES)).select("site_id", "tz"))
    slack = _dt.timedelta(days=1)
    earliest = running.agg(utc_date(F.min("start_date"))).first()[0] or utc_day(as_of)
    days = F.col("event_local_dt").between(F.lit(earliest - slack), F.lit(utc_day(as_of) + slack))
    daily = (
        metrics.filter(days & F.col("sit_site_id").isin(*config.SITE_CODES))
        .join(running.select("line_item_id").distinct(), "line_item_id", "left_semi")
        .groupBy("line_item_id", F.col("sit_site_id").alias("site_id"), "event_local_dt")
        .agg(F.sum("prints_qty").alias("prints"))
    )
    so_far = daily.join(zones, "site_id").filter(F.col("event_local_dt") <= local_date(now, "tz"))
    delivered = (
        running.join(so_far, "line_item_id")
        .filter(F.col("event_local_dt") >= local_date(F.col("start_date"), "tz"))
        .groupBy(*flight)
        .agg(F.sum("prints").alias("delivered"))
    )
    planned = budget.groupBy("line_item_id").agg(F.sum("planned_prints_qty").alias("planned_impressions"))
    elapsed = F.unix_micros(now) - F.unix_micros("start_date")
    length = F.unix_micros("end_date") - F.unix_micros("start_date")
    share = F.when(F.col("planned_impressions") > 0, ratio(F.col("delivered_impressions"), F.col("planned_impressions")))
    return (
        running.join(planned, "line_item_id", "left")
        .join(delivered, flight, "left")
        .select(
            *flight,
            ratio(elapsed, length).alias("elapsed_share"),
            "planned_impressions",
            zero_if_null(F.col("delivered")).alias("delivered_impressions"),
        )
        .withColumn("delivered_share", share)
        .withColumn("pacing", ratio(F.col("delivered_share"), F.col("elapsed_share")))
    )
