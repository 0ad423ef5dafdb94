"""The governance report: live slider line items by cluster, top N per cluster.

Ranking uses row_number over (site, cluster) followed by a ``rank <= n``
filter, which Spark plans as a group limit: each task keeps only its local top
n per cluster before the shuffle, so the exchange moves at most n rows per
cluster per task however many line items are live.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.numbers import ratio, round6
from placement_analytics.operators.delivery import (
    line_item_performance,
    live_rows_with_totals,
    window_range,
)
from placement_analytics.sources.tables import ReportTables

REPORT_COLUMNS = (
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


def site_order(site: Column) -> Column:
    """Position of a site in the export order MLA, MLB, MLM, MLC, MLU, MCO, MPE."""
    return F.array_position(F.array(*[F.lit(s) for s in config.SITE_CODES]), site)


def top_per_cluster(rows: DataFrame, n: int) -> DataFrame:
    """Keep ranks 1..n per site and cluster: impressions descending, then line_item_id."""
    w = Window.partitionBy("site_id", "priority_cluster").orderBy(
        F.col("impressions").desc(), F.col("line_item_id").asc()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)


def rounded(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ctr", round6(F.col("ctr"))).withColumn(
        "share_of_impressions", round6(F.col("share_of_impressions"))
    )


def report_order() -> list[Column]:
    return [
        F.col("cluster_rank").asc(),
        F.col("share_of_impressions").desc_nulls_last(),
        F.col("_rn").asc(),
    ]


def check_report_parameters(
    site_id: str, ros_filter: str, time_window: str, max_rows_per_cluster: int
) -> None:
    config.check_choice("site_id", site_id, config.SITE_CODES)
    config.check_choice("ros_filter", ros_filter, config.ROS_FILTERS)
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    config.check_positive("max_rows_per_cluster", max_rows_per_cluster)


def governance_report(
    tables: ReportTables,
    site_id: str,
    ros_filter: str = "all",
    time_window: str = "today",
    max_rows_per_cluster: int = config.DEFAULT_ROWS_PER_CLUSTER,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """The flagship report for one site, in report order.

    Shares are computed before the cut, so kept shares may sum to less than 1;
    CTR and share are rounded half away from zero to 6 decimals at the end.
    """
    check_report_parameters(site_id, ros_filter, time_window, max_rows_per_cluster)
    as_of = config.to_instant(as_of)
    rows = line_item_performance(tables, [site_id], ros_filter, time_window, as_of, keep_rank=True)
    top = rounded(top_per_cluster(rows, max_rows_per_cluster))
    return top.orderBy(*report_order()).select(*REPORT_COLUMNS)


def all_sites_report(
    tables: ReportTables,
    as_of: _dt.datetime | str | None = None,
    max_rows_per_cluster: int = config.EXPORT_ROWS_PER_CLUSTER,
    sites: Iterable[str] | None = None,
) -> DataFrame:
    """The export-sized report for every site in one plan, in site then report order.

    Equal to the union of one governance_report per site with 'all', 'today'
    and the export cap, but with one fact scan keyed by site.
    """
    sites = config.check_sites(sites)
    config.check_positive("max_rows_per_cluster", max_rows_per_cluster)
    as_of = config.to_instant(as_of)
    rows = line_item_performance(tables, sites, "all", "today", as_of, keep_rank=True)
    top = rounded(top_per_cluster(rows, max_rows_per_cluster))
    return top.orderBy(site_order(F.col("site_id")), *report_order()).select("site_id", *REPORT_COLUMNS)


MATRIX_COLUMNS = (
    "site_id",
    "time_window_label",
    "ros_filter_applied",
    "priority_cluster",
    "line_item_id",
    "campaign_id",
    "impressions",
    "clicks",
    "ctr",
    "share_of_impressions",
    "is_ros",
)


def report_matrix(
    tables: ReportTables,
    as_of: _dt.datetime | str | None = None,
    sites: Iterable[str] | None = None,
) -> DataFrame:
    """Both windows and all three audience modes, uncut and unrounded, in one job.

    One fact scan gives both windows' sums; one grouped aggregation gives every
    cluster total for the six combinations (each audience mode is a condition
    on is_ros), joined back once. Each live row then yields its four result
    rows: 'all' and its own audience mode, for each window.
    """
    sites = config.check_sites(sites)
    as_of = config.to_instant(as_of)
    windows = {w: window_range(w) for w in config.TIME_WINDOWS}
    rows = live_rows_with_totals(tables, sites, windows, as_of)
    keys = ["site_id", "priority_cluster"]
    ros = F.col("is_ros")
    totals = rows.groupBy(*keys).agg(
        *[
            F.sum(F.when(kept, F.col(f"impressions_{w}"))).alias(f"_total_{w}_{mode}")
            for w in config.TIME_WINDOWS
            for mode, kept in (("all", F.lit(True)), ("ros_only", ros), ("segmented_only", ~ros))
        ]
    )
    joined = rows.join(F.broadcast(totals), keys, "inner")
    own_mode = F.when(ros, F.lit("ros_only")).otherwise(F.lit("segmented_only"))

    def result(window: str, mode: Column) -> Column:
        impressions = F.col(f"impressions_{window}")
        clicks = F.col(f"clicks_{window}")
        if isinstance(mode, str):
            total = F.col(f"_total_{window}_{mode}")
            mode = F.lit(mode)
        else:
            total = F.when(ros, F.col(f"_total_{window}_ros_only")).otherwise(F.col(f"_total_{window}_segmented_only"))
        return F.struct(
            F.lit(window).alias("time_window_label"),
            mode.alias("ros_filter_applied"),
            impressions.alias("impressions"),
            clicks.alias("clicks"),
            ratio(clicks, impressions).alias("ctr"),
            ratio(impressions, total).alias("share_of_impressions"),
        )

    combos = [result(w, m) for w in config.TIME_WINDOWS for m in ("all", own_mode)]
    return joined.select(
        "site_id", "priority_cluster", "line_item_id", "campaign_id", "is_ros", F.inline(F.array(*combos))
    ).select(*MATRIX_COLUMNS)
