"""Seven-day reports at past instants: as they read then, and how they have moved since.

Facts keep landing after a report was made, so a figure depends on two times: the
days it covers and what had been loaded when it was read. Both are turned into
positions in the list of requested instants. A fact then enters a line item's sum
at one position and leaves it at another, and the sum at an instant is the running
total of those changes. The work grows with the facts and the line items, not with
either times the number of instants.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, local_date, utc_text
from placement_analytics.functions.numbers import ratio, zero_if_null
from placement_analytics.operators.delivery import PERFORMANCE_COLUMNS, with_cluster_share
from placement_analytics.operators.flights import slider_flights
from placement_analytics.operators.inventory import cluster_of, eligible_campaigns, slider_line_items
from placement_analytics.operators.timeline import check_instants, entering_and_leaving, figures_at_instants, instant_array, live_positions
from placement_analytics.sources.tables import ReportTables

REPORT_DAYS = config.WINDOW_DAYS["last_7_days"]
REPORTED = ("reported_impressions", "reported_clicks")
SETTLED = ("settled_impressions", "settled_clicks")


def _days_in_reports(site_timezone: DataFrame, instants: Sequence[_dt.datetime]) -> DataFrame:
    """Per site and local day, the first and last position of an instant whose report covers the day.

    At most sites x instants x days of a report rows, whatever the tables hold.
    """
    today = local_date(F.col("t"), F.col("tz"))
    return (
        site_timezone.filter(F.col("site_id").isin(*config.SITE_CODES))
        .select("site_id", "tz", F.posexplode(instant_array(instants)).alias("position", "t"))
        .select("site_id", "position", F.explode(F.sequence(F.date_sub(today, REPORT_DAYS - 1), today)).alias("day"))
        .groupBy("site_id", "day")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )


def delivery_changes(metrics: DataFrame, site_timezone: DataFrame, instants: Sequence[_dt.datetime]) -> DataFrame:
    """How each line item's seven-day sums change from one instant's position to the next, per site.

    Reported sums take a fact in once it is loaded, settled ones at once.
    """
    slack = _dt.timedelta(days=1)
    covered = F.broadcast(_days_in_reports(site_timezone, instants))
    facts = metrics.filter(
        F.col("event_local_dt").between(F.lit(instants[0].date() - REPORT_DAYS * slack), F.lit(instants[-1].date() + slack))
        & F.col("sit_site_id").isin(*config.SITE_CODES)
    )
    facts = facts.join(covered, (F.col("sit_site_id") == F.col("site_id")) & (F.col("event_local_dt") == F.col("day")))
    # Only the instants whose reports cover the day are compared with the load time.
    own = F.slice(instant_array(instants), F.col("first") + 1, F.col("last") - F.col("first") + 1)
    loaded = F.col("first") + F.size(F.filter(own, lambda t: t < F.col("loaded_at")))
    prints, clicks, none = zero_if_null(F.col("prints_qty")), zero_if_null(F.col("clicks_qty")), F.lit(0).cast("bigint")

    def change(position: Column, *amounts: Column) -> Column:
        return F.struct(position.alias("position"), *[a.alias(n) for n, a in zip((*REPORTED, *SETTLED), amounts)])

    changes = F.array(
        change(F.col("first"), none, none, prints, clicks),
        change(loaded, prints, clicks, none, none),
        change(F.col("last") + 1, -prints, -clicks, -prints, -clicks),
    )
    return (
        facts.select("site_id", "line_item_id", F.inline(changes))
        .groupBy("site_id", "line_item_id", "position")
        .agg(*[F.sum(n).alias(n) for n in (*REPORTED, *SETTLED)])
    )


def report_restatement(tables: ReportTables, instants: Sequence[_dt.datetime | str]) -> DataFrame:
    """Reported and settled seven-day delivery per instant, site and cluster with live line items.

    Reported figures count the facts loaded by the instant, settled ones all facts
    of the same days. ``restated_line_items`` counts the line items whose
    impressions moved; ``change`` is the relative move, null where nothing was reported.
    """
    instants = check_instants(instants)
    sums = (*REPORTED, *SETTLED)
    cluster, item = ["site_id", "priority_cluster"], ["site_id", "priority_cluster", "line_item_id"]

    begins, ends = live_positions(instants)
    live = (
        slider_flights(tables.line_item, tables.campaign)
        .select(*item, begins.alias("begins"), ends.alias("ends"))
        .filter("begins < ends")
        .select(*item, entering_and_leaving("live"))
    )
    delivered = delivery_changes(tables.metrics_daily, tables.site_timezone, instants).join(
        live.select(*item).distinct(), ["site_id", "line_item_id"]
    )
    over_time = Window.partitionBy(*item).orderBy("position")
    states = (
        live.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*item, "position")
        .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("live", *sums)])
        .select(*item, "position", *[F.sum(n).over(over_time).alias(n) for n in ("live", *sums)])
    )
    shown = F.col("live") > 0
    figures = {
        "line_items": F.lit(1),
        **{n: F.col(n) for n in sums},
        "restated_line_items": (F.col("reported_impressions") != F.col("settled_impressions")).cast("int"),
    }
    shown_figures = states.select(*item, "position", *[F.when(shown, f).otherwise(0).alias(n) for n, f in figures.items()])
    steps = (
        shown_figures.select(*cluster, "position", *[(F.col(n) - F.lag(n, 1, 0).over(over_time)).alias(n) for n in figures])
        .groupBy(*cluster, "position")
        .agg(*[F.sum(n).alias(n) for n in figures])
    )
    moved = ratio(F.col("settled_impressions"), F.col("reported_impressions")) - 1
    return figures_at_instants(steps, cluster, list(figures), instants).filter("line_items > 0").withColumn("change", moved)


def report_as_it_was(tables: ReportTables, campaign_versions: DataFrame, instants: Sequence[_dt.datetime | str]) -> DataFrame:
    """The uncut seven-day report at each instant from what was known then.

    ``campaign_versions`` is the campaign history: each instant uses the versions
    that held at it, and the facts loaded by it. Line items have no history and are
    taken as they stand.
    """
    instants = check_instants(instants)
    requested, count = instant_array(instants), len(instants)
    until = Window.partitionBy("site_id", "line_item_id").orderBy("position")
    sums = delivery_changes(tables.metrics_daily, tables.site_timezone, instants).select(
        "site_id",
        "line_item_id",
        "position",
        F.lead("position", 1, count).over(until).alias("until"),
        *[F.sum(n).over(until).alias(n) for n in REPORTED],
    )
    totals = sums.filter(f"position < {count} and (reported_impressions != 0 or reported_clicks != 0)").select(
        "site_id",
        "line_item_id",
        F.explode(F.slice(requested, F.col("position") + 1, F.col("until") - F.col("position"))).alias("instant"),
        *REPORTED,
    )

    items = slider_line_items(tables.line_item, None, ("start_date",)).filter(
        (F.col("start_date") <= instant(instants[-1])) & (F.col("end_date") >= instant(instants[0]))
    )
    campaigns = eligible_campaigns(campaign_versions, config.SITE_CODES, ("valid_from", "valid_to"))

    def holds(t: Column) -> Column:
        ended = F.coalesce(F.col("valid_to") <= t, F.lit(False))
        return (t >= F.col("start_date")) & (t <= F.col("end_date")) & (t >= F.col("valid_from")) & ~ended

    rows = (
        items.join(campaigns, "campaign_id")
        .select("*", cluster_of().alias("priority_cluster"), F.explode(F.filter(requested, holds)).alias("instant"))
        .join(totals, ["site_id", "line_item_id", "instant"], "left")
        .withColumn("impressions", zero_if_null(F.col("reported_impressions")))
        .withColumn("clicks", zero_if_null(F.col("reported_clicks")))
        .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
        .withColumn("end_date", utc_text(F.col("end_date")))
    )
    return with_cluster_share(rows, ("instant", "site_id", "priority_cluster")).select("instant", *PERFORMANCE_COLUMNS[:-2])
