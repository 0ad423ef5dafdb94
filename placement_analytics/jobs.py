"""Job entry points: each reads the tables under one folder and returns a DataFrame.

A job takes the Spark session and the folder holding ``<table>.parquet``
for each input, plus its own parameters. Parameters are validated before any
data is read. ``as_of`` is the reporting instant; when omitted it is the
current time, read once per job. Jobs that write durable output put it under
``output_dir``, by default a folder named after the job inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from placement_analytics import config
from placement_analytics.operators import (
    anomalies,
    approx,
    audits,
    dashboard,
    delivery,
    feed,
    flights,
    forecast,
    inventory,
    outages,
    pacing,
    quality,
    report,
    restatement,
    rollups,
    timeline,
)
from placement_analytics.plans import audit_suite as audit_suite_plan
from placement_analytics.plans import backfill, campaign_history, distinct_items, feed_tables, ingest, publish, summary_merge
from placement_analytics.session import fresh_dir, job_dir
from placement_analytics.sources.tables import read_report_tables, read_table, table_path
from placement_analytics.streaming import delivery_totals, feed_ingest
from placement_analytics.streaming import silence as silence_alerts
from placement_analytics.streaming.runner import FILES_PER_BATCH

Instant = _dt.datetime | str | None


def _now(as_of: Instant) -> _dt.datetime:
    return config.to_instant(as_of)


def _out(spark: SparkSession, output_dir: str | None, name: str, base_dir: str) -> str:
    return output_dir or job_dir(spark, name, base_dir)


# The live inventory and the report.


def active_line_items(spark: SparkSession, base_dir: str, sites: Sequence[str] | None = None, as_of: Instant = None) -> DataFrame:
    """Line items serving in the main slider at the instant, with campaign context."""
    sites, as_of = config.check_sites(sites), _now(as_of)
    return inventory.active_line_items(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"), sites, as_of)


def classify_targeting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line-item row labelled by its first targeting signal, or run of site."""
    return inventory.classify_targeting(read_table(spark, base_dir, "line_item"))


def priority_clusters(spark: SparkSession, base_dir: str, sites: Sequence[str] | None = None, as_of: Instant = None) -> DataFrame:
    """Live line items with their priority cluster and its catalogue rank."""
    sites, as_of = config.check_sites(sites), _now(as_of)
    return inventory.priority_clusters(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"), sites, as_of)


def window_metrics(
    spark: SparkSession, base_dir: str, sites: Sequence[str] | None = None, time_window: str = "today", as_of: Instant = None
) -> DataFrame:
    """Impressions and clicks of live line items over each site's local today or week."""
    sites = config.check_sites(sites)
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    return delivery.window_metrics(read_report_tables(spark, base_dir), sites, time_window, _now(as_of))


def line_item_performance(
    spark: SparkSession,
    base_dir: str,
    sites: Sequence[str] | None = None,
    ros_filter: str = "all",
    time_window: str = "today",
    as_of: Instant = None,
) -> DataFrame:
    """Uncut report rows: window totals, CTR and share of the cluster's impressions."""
    sites = config.check_sites(sites)
    config.check_choice("ros_filter", ros_filter, config.ROS_FILTERS)
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    return delivery.line_item_performance(read_report_tables(spark, base_dir), sites, ros_filter, time_window, _now(as_of))


def governance_report(
    spark: SparkSession,
    base_dir: str,
    site_id: str = "MLA",
    ros_filter: str = "all",
    time_window: str = "today",
    max_rows_per_cluster: int = config.DEFAULT_ROWS_PER_CLUSTER,
    as_of: Instant = None,
) -> DataFrame:
    """The flagship report for one site; bad parameters fail before any data is read."""
    report.check_report_parameters(site_id, ros_filter, time_window, max_rows_per_cluster)
    tables = read_report_tables(spark, base_dir)
    return report.governance_report(tables, site_id, ros_filter, time_window, max_rows_per_cluster, _now(as_of))


def all_sites_report(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """The export-sized report for all seven sites: all audiences, today, 200 rows per cluster."""
    return report.all_sites_report(read_report_tables(spark, base_dir), _now(as_of))


def report_matrix(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Both windows and all three audience modes of the uncut report in one job."""
    return report.report_matrix(read_report_tables(spark, base_dir), _now(as_of))


# Roll-ups and derived views.


def campaign_delivery_rollup(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """Per site and campaign: distinct live line items and their window delivery."""
    return rollups.campaign_delivery_rollup(read_report_tables(spark, base_dir), time_window, _now(as_of))


def advertiser_delivery_rollup(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """Per site and owner: campaigns, live line items and their window delivery."""
    return rollups.advertiser_delivery_rollup(read_report_tables(spark, base_dir), time_window, _now(as_of))


def site_daily_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery per fact site and local day over the whole fact table."""
    return rollups.site_daily_delivery(read_table(spark, base_dir, "metrics_daily"))


def line_item_daily_series(spark: SparkSession, base_dir: str, as_of: Instant = None, days: int = 7) -> DataFrame:
    """Zero-filled daily delivery of every live line item over its site's last days."""
    config.check_positive("days", days)
    return rollups.line_item_daily_series(read_report_tables(spark, base_dir), _now(as_of), days)


def top_line_items_global(
    spark: SparkSession, base_dir: str, k: int = 100, time_window: str = "today", as_of: Instant = None
) -> DataFrame:
    """The k live line items with most window impressions across all sites."""
    config.check_positive("k", k)
    return rollups.top_line_items_global(read_report_tables(spark, base_dir), k, time_window, _now(as_of))


def idle_live_items(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Live line items without impressions on their site's local today."""
    return rollups.idle_live_items(read_report_tables(spark, base_dir), _now(as_of))


def expired_still_delivering(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Line items whose every flight has ended but which still deliver today."""
    return rollups.expired_still_delivering(read_report_tables(spark, base_dir), _now(as_of))


def targeting_by_cluster(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """Live rows, line items and impressions per site, cluster and targeting label."""
    return rollups.targeting_by_cluster(read_report_tables(spark, base_dir), time_window, _now(as_of))


def cluster_concentration(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """Top-one and top-five shares and Herfindahl index per site and cluster."""
    return rollups.cluster_concentration(read_report_tables(spark, base_dir), time_window, _now(as_of))


def week_over_week(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """This local week's impressions against last week's, per site and cluster."""
    return rollups.week_over_week(read_report_tables(spark, base_dir), _now(as_of))


def export_cap_overflow(
    spark: SparkSession, base_dir: str, as_of: Instant = None, cap: int = config.EXPORT_ROWS_PER_CLUSTER
) -> DataFrame:
    """Live rows and impressions the export cap leaves out, per site and cluster."""
    config.check_positive("cap", cap)
    return rollups.export_cap_overflow(read_report_tables(spark, base_dir), _now(as_of), cap)


def owner_concentration(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """How much of each site's live delivery its largest advertisers hold."""
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    return rollups.owner_concentration(read_report_tables(spark, base_dir), time_window, _now(as_of))


def expiring_live_items(spark: SparkSession, base_dir: str, as_of: Instant = None, within_hours: int = 72) -> DataFrame:
    """Live line items whose flight ends within the next hours, with today's delivery."""
    config.check_positive("within_hours", within_hours)
    return rollups.expiring_live_items(read_report_tables(spark, base_dir), _now(as_of), within_hours)


# Many instants.


def live_items_by_day(spark: SparkSession, base_dir: str, instants: Sequence[_dt.datetime | str]) -> DataFrame:
    """Live rows, line items, campaigns and ROS line items per instant, site and cluster."""
    return timeline.live_items_by_day(read_report_tables(spark, base_dir), timeline.check_instants(instants))


def report_snapshots(
    spark: SparkSession, base_dir: str, instants: Sequence[_dt.datetime | str], output_dir: str | None = None
) -> DataFrame:
    """Backfill the export at past instants, written per instant and resumable."""
    instants = timeline.check_instants(instants)
    tables = read_report_tables(spark, base_dir)
    return backfill.backfill_report_snapshots(spark, tables, instants, _out(spark, output_dir, "report_snapshots", base_dir))


def campaign_history_merge(
    spark: SparkSession,
    base_dir: str,
    cut_points: Sequence[_dt.datetime | str] = (),
    history_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Merge the campaign table into the history of campaign versions and return the history.

    Each run adds what has changed since the one before, so run it whenever the
    table is refreshed. ``cut_points`` split one run by ``updated_at``, for tables
    too large to merge at once. Without ``history_dir`` the history is a new one.
    """
    if history_dir is None or quarantine_dir is None:
        base = fresh_dir(spark, "campaign_history")
        history_dir, quarantine_dir = history_dir or f"{base}/history", quarantine_dir or f"{base}/quarantine"
    campaign = read_table(spark, base_dir, "campaign")
    for part in campaign_history.split_by_update(campaign, timeline.check_instants(cut_points) if cut_points else []):
        campaign_history.merge_campaigns(spark, part, history_dir, quarantine_dir)
    return campaign_history.read_history(spark, history_dir)


def report_restatement(spark: SparkSession, base_dir: str, instants: Sequence[_dt.datetime | str]) -> DataFrame:
    """How far the seven-day figures reported at past instants have moved since."""
    return restatement.report_restatement(read_report_tables(spark, base_dir), instants)


def report_as_it_was(
    spark: SparkSession, base_dir: str, instants: Sequence[_dt.datetime | str], history_dir: str | None = None
) -> DataFrame:
    """The seven-day report at past instants from the facts and campaign versions known then.

    Without ``history_dir`` the versions are those that the campaign table still holds.
    """
    tables = read_report_tables(spark, base_dir)
    versions = campaign_history.campaign_versions(tables.campaign) if history_dir is None else campaign_history.read_history(spark, history_dir)
    return restatement.report_as_it_was(tables, versions, instants)


# Flights and delivery over time.


def peak_live_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most line items ever live at once in each site and cluster, and when."""
    return flights.peak_live_items(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"))


def competing_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many flights of other line items each slider flight overlaps in its site and cluster."""
    return flights.competing_flights(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"))


def delivery_gaps(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Stretches of days on which a line item in flight stopped delivering."""
    tables = (read_table(spark, base_dir, name) for name in ("line_item", "metrics_daily", "site_timezone"))
    return outages.delivery_gaps(*tables, _now(as_of))


def delivery_level_shifts(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Days from which a line item's delivery settled at another level."""
    tables = (read_table(spark, base_dir, name) for name in ("line_item", "metrics_daily", "site_timezone"))
    return outages.delivery_level_shifts(*tables, _now(as_of))


def delivery_forecast(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Expected impressions of every live line item for each of the next seven local days."""
    return forecast.delivery_forecast(read_report_tables(spark, base_dir), _now(as_of))


def distinct_items_any_period(
    spark: SparkSession, base_dir: str, periods: Sequence[tuple[_dt.date, _dt.date]], summary_dir: str | None = None
) -> DataFrame:
    """Number of different line items with facts per site and period, from stored daily summaries.

    With ``summary_dir`` the facts are added to the summaries there; without it to new ones.
    """
    summary_dir = summary_dir or fresh_dir(spark, "distinct_items")
    distinct_items.add_facts(spark, read_table(spark, base_dir, "metrics_daily"), summary_dir)
    return distinct_items.distinct_items(spark, summary_dir, periods)


# Audits.


def audit_page_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placement values of line items that loosely mention the main slider."""
    return audits.audit_page_values(read_table(spark, base_dir, "line_item"))


def audit_active_levels(spark: SparkSession, base_dir: str, site_id: str = "MLA", as_of: Instant = None) -> DataFrame:
    """Live line items and campaigns of one site per slider level and campaign type."""
    config.check_choice("site_id", site_id, config.SITE_CODES)
    return audits.audit_active_levels(
        read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"), site_id, _now(as_of)
    )


def audit_targeting_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loosely matching line items per targeting label, with no other filter."""
    return audits.audit_targeting_types(read_table(spark, base_dir, "line_item"))


def audit_goal_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loosely matching line items of active campaigns per type, strategy and priority."""
    return audits.audit_goal_strategies(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"))


def audit_campaign_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct priorities of programmatic and guaranteed campaigns."""
    return audits.audit_campaign_priorities(read_table(spark, base_dir, "campaign"))


def audit_deal_types(spark: SparkSession, base_dir: str, site_id: str = "MLA", as_of: Instant = None) -> DataFrame:
    """Fact rows and prints of one site per deal type, line-item type and ad priority."""
    config.check_choice("site_id", site_id, config.SITE_CODES)
    return audits.audit_deal_types(
        read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "line_item"), site_id, _now(as_of)
    )


def audit_product_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loosely matching line items per sub-type, product type and type."""
    return audits.audit_product_types(read_table(spark, base_dir, "line_item"))


def placement_regex_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items that mention the slider loosely but carry no recognised level."""
    return audits.placement_regex_gaps(read_table(spark, base_dir, "line_item"))


def slider_level_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items whose pages name several slider levels, first and highest."""
    return audits.slider_level_conflicts(read_table(spark, base_dir, "line_item"))


def audit_suite(spark: SparkSession, base_dir: str, as_of: Instant = None, output_dir: str | None = None) -> DataFrame:
    """Run and store every audit at one instant; a rerun completes what is missing."""
    as_of = _now(as_of)
    tables = read_report_tables(spark, base_dir)
    return audit_suite_plan.run_audit_suite(spark, tables, _out(spark, output_dir, "audit_suite", base_dir), as_of)


# Data quality.


def json_validity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts (null, malformed, JSON null, empty array, other) of JSON columns."""
    return quality.json_validity_audit(read_table(spark, base_dir, "campaign"), read_table(spark, base_dir, "line_item"))


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign and line-item keys with several rows, and whether the copies agree."""
    return quality.duplicate_key_audit(read_table(spark, base_dir, "campaign"), read_table(spark, base_dir, "line_item"))


def orphan_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items whose campaign does not exist."""
    return quality.orphan_line_items(read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign"))


def orphan_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery of unknown line items per site and day."""
    return quality.orphan_delivery(read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "line_item"))


def fact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole fact rows that occur more than once."""
    return quality.fact_duplicate_rows(read_table(spark, base_dir, "metrics_daily"))


def late_arrivals(spark: SparkSession, base_dir: str, grace_days: int = 1) -> DataFrame:
    """Per site and day: rows loaded after the grace period and the worst delay."""
    return quality.late_arrivals(read_table(spark, base_dir, "metrics_daily"), grace_days)


def site_zone_change_audit(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Line items on two sites with different local days, and facts dated ahead of the later site."""
    return quality.site_zone_change_audit(
        read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "site_timezone"), _now(as_of)
    )


def pacing_against_flight(spark: SparkSession, base_dir: str, as_of: Instant = None) -> DataFrame:
    """Share of each running flight elapsed against its share of planned impressions delivered."""
    tables = (read_table(spark, base_dir, name) for name in ("line_item", "budget", "metrics_daily", "site_timezone"))
    return pacing.pacing_against_flight(*tables, _now(as_of))


def site_mismatch_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery on a site none of the line item's campaigns belongs to."""
    return quality.site_mismatch_delivery(
        read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "campaign")
    )


def flight_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items whose flight is incomplete or inverted."""
    return quality.flight_anomalies(read_table(spark, base_dir, "line_item"))


def delivery_out_of_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery on local days outside every flight of the line item."""
    return quality.delivery_out_of_flight(
        read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "line_item"), read_table(spark, base_dir, "site_timezone")
    )


def suspicious_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with impossible or missing counters, per site and kind."""
    return quality.suspicious_counts(read_table(spark, base_dir, "metrics_daily"))


def unknown_site_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site values in campaigns and facts that match no known site code."""
    return quality.unknown_site_values(
        read_table(spark, base_dir, "campaign"), read_table(spark, base_dir, "metrics_daily"), read_table(spark, base_dir, "site_timezone")
    )


# The feed.


def feed_export(spark: SparkSession, base_dir: str, as_of: Instant = None, output_dir: str | None = None) -> DataFrame:
    """Publish the all-sites report as JSON feed records, replacing the last export."""
    as_of = _now(as_of)
    tables = read_report_tables(spark, base_dir)
    return publish.publish_feed_export(spark, tables, _out(spark, output_dir, "feed_export", base_dir), as_of)


def multi_period_feed(spark: SparkSession, base_dir: str, as_of: Instant = None, cap: int | None = config.EXPORT_ROWS_PER_CLUSTER) -> DataFrame:
    """One dashboard record per live row with 7-day, yesterday and today counters."""
    if cap is not None:
        config.check_positive("cap", cap)
    return feed.multi_period_feed(read_report_tables(spark, base_dir), _now(as_of), cap)


def dashboard_feed_export(spark: SparkSession, base_dir: str, as_of: Instant = None, output_path: str | None = None) -> DataFrame:
    """Publish the multi-period feed as the dashboard document, atomically."""
    as_of = _now(as_of)
    tables = read_report_tables(spark, base_dir)
    target = output_path or f"{job_dir(spark, 'dashboard_feed_export', base_dir)}/data.json"
    return publish.publish_dashboard_feed(spark, tables, target, as_of)


def feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed dashboard records of every readable fetched feed document."""
    return feed.feed_load(read_table(spark, base_dir, "feed_snapshot"))


def feed_snapshot_quarantine(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the fetched documents, store records and quarantine, and return the quarantine."""
    base = _out(spark, output_dir, "feed_snapshots", base_dir)
    _records, quarantine = feed_tables.store_feed_snapshots(
        spark, read_table(spark, base_dir, "feed_snapshot"), f"{base}/records", f"{base}/quarantine"
    )
    return quarantine


def feed_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items entering or leaving the feed between consecutive snapshots."""
    return feed.feed_snapshot_diff(_records(spark, base_dir))


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's today impressions against the facts at its fetch instant."""
    return feed.feed_reconciliation(_records(spark, base_dir), read_report_tables(spark, base_dir))


def streaming_feed_ingest(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Ingest fetched documents as they arrive into records and a quarantine."""
    base = _out(spark, output_dir, "streaming_feed_ingest", base_dir)
    return feed_ingest.streaming_feed_ingest(
        spark, table_path(base_dir, "feed_snapshot"), base, checkpoint_dir or f"{base}/_checkpoint"
    )


# Dashboard figures over fetched feeds.


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed feed records, checkpointed when the session has a checkpoint folder.

    Dashboard figures read the records several times (totals, distinct counts,
    the snapshot grid); checkpointing parses each document once and cuts the
    lineage, instead of parsing again in every branch.
    """
    records = feed.feed_load(read_table(spark, base_dir, "feed_snapshot"))
    if spark.sparkContext.getCheckpointDir():
        return records.checkpoint(eager=True)
    return records


def period_view(
    spark: SparkSession, base_dir: str, sites: Sequence[str] | None = None, ros_filter: str = "all", period: str = "7d"
) -> DataFrame:
    """Feed records of chosen sites and audience with one period's counters."""
    sites = config.check_sites(sites)
    config.check_choice("ros_filter", ros_filter, config.ROS_FILTERS)
    config.check_choice("period", period, config.PERIODS)
    return dashboard.period_view(feed.feed_load(read_table(spark, base_dir, "feed_snapshot")), sites, ros_filter, period)


def summary_kpis(spark: SparkSession, base_dir: str, ros_filter: str = "all", period: str = "7d") -> DataFrame:
    """Headline totals per snapshot and site."""
    return dashboard.summary_kpis(_records(spark, base_dir), ros_filter, period)


def targeting_mix(spark: SparkSession, base_dir: str, ros_filter: str = "all", period: str = "7d") -> DataFrame:
    """Run-of-site and segmented rows as whole percents of distinct line items."""
    return dashboard.targeting_mix(_records(spark, base_dir), ros_filter, period)


def keyword_mix(spark: SparkSession, base_dir: str, ros_filter: str = "all", period: str = "7d") -> DataFrame:
    """Rows with and without the campaign keyword outside the guaranteed cluster."""
    return dashboard.keyword_mix(_records(spark, base_dir), ros_filter, period)


def cluster_totals(spark: SparkSession, base_dir: str, ros_filter: str = "all", period: str = "7d") -> DataFrame:
    """Rows and impressions per catalogue cluster, the guaranteed one always shown."""
    return dashboard.cluster_totals(_records(spark, base_dir), ros_filter, period)


def cluster_listing(
    spark: SparkSession,
    base_dir: str,
    ros_filter: str = "all",
    period: str = "7d",
    sort_key: str | None = None,
    direction: str = "desc",
) -> DataFrame:
    """Cluster tables with visible share and position under the chosen sort."""
    return dashboard.cluster_listing(_records(spark, base_dir), ros_filter, period, sort_key, direction)


def display_table(
    spark: SparkSession,
    base_dir: str,
    ros_filter: str = "all",
    period: str = "7d",
    sort_key: str | None = None,
    direction: str = "desc",
) -> DataFrame:
    """Export-ready text of the cluster tables."""
    listing = dashboard.cluster_listing(_records(spark, base_dir), ros_filter, period, sort_key, direction)
    return dashboard.display_table(listing)


def dashboard_all_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 63 dashboard views per snapshot with their headline figures."""
    return dashboard.dashboard_all_views(_records(spark, base_dir))


def dashboard_sorted_sections(
    spark: SparkSession,
    base_dir: str,
    ros_filter: str = "all",
    period: str = "7d",
    sorts: Mapping[str, tuple[str | None, str]] | None = None,
) -> DataFrame:
    """Cluster tables, each cluster under its own sort key and direction."""
    return dashboard.dashboard_sorted_sections(_records(spark, base_dir), ros_filter, period, sorts)


def published_feed_dashboard(
    spark: SparkSession, base_dir: str, as_of: Instant = None, output_path: str | None = None, document: str | None = None
) -> DataFrame:
    """Dashboard figures of the feed document just published, or of an existing ``document``, read back from the file."""
    if document is None:
        document = output_path or f"{job_dir(spark, 'published_feed_dashboard', base_dir)}/data.json"
        publish.publish_dashboard_feed(spark, read_report_tables(spark, base_dir), document, _now(as_of))
    return publish.published_dashboard(spark, document)


# Loading, merging and streaming delivery facts.


def ingest_metrics_daily(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load fact files into a day-partitioned table with a quarantine."""
    base = job_dir(spark, "ingest_metrics_daily", base_dir) if table_dir is None or quarantine_dir is None else None
    return ingest.ingest_metrics_daily(
        spark,
        table_path(base_dir, "metrics_daily"),
        table_dir or f"{base}/metrics_daily",
        quarantine_dir or f"{base}/quarantine",
    )


def delivery_summary_merge(
    spark: SparkSession,
    base_dir: str,
    cut_points: Sequence[_dt.datetime | str] | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Merge increments up to each cut point, and finally up to the current instant."""
    points = [config.to_instant(p) for p in (cut_points or [])] + [_now(None)]
    return summary_merge.delivery_summary_merge(
        spark, read_table(spark, base_dir, "metrics_daily"), _out(spark, summary_dir, "delivery_summary", base_dir), points
    )


def streaming_site_day_totals(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep per-site, per-day delivery totals current as facts stream in."""
    base = _out(spark, output_dir, "streaming_site_day_totals", base_dir)
    return delivery_totals.streaming_site_day_totals(
        spark, table_path(base_dir, "metrics_daily"), base, checkpoint_dir or f"{base}/_checkpoint", max_files_per_trigger
    )


def streaming_window_metrics(
    spark: SparkSession,
    base_dir: str,
    time_window: str = "today",
    as_of: Instant = None,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep live line items' window delivery current as facts stream in."""
    config.check_choice("time_window", time_window, config.TIME_WINDOWS)
    as_of = _now(as_of)
    base = _out(spark, output_dir, "streaming_item_days", base_dir)
    return delivery_totals.streaming_window_metrics(
        spark,
        read_report_tables(spark, base_dir),
        table_path(base_dir, "metrics_daily"),
        base,
        checkpoint_dir or f"{base}/_checkpoint",
        time_window,
        as_of,
        max_files_per_trigger,
    )


def silent_item_alerts(
    spark: SparkSession,
    base_dir: str,
    silence: _dt.timedelta = _dt.timedelta(hours=72),
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alerts on live line items without newly loaded facts, raised while the facts stream in."""
    base = output_dir or fresh_dir(spark, "silent_item_alerts")
    return silence_alerts.silent_item_alerts(
        spark,
        table_path(base_dir, "metrics_daily"),
        read_table(spark, base_dir, "line_item"),
        read_table(spark, base_dir, "campaign"),
        base,
        checkpoint_dir or f"{base}/_checkpoint",
        silence,
        max_files_per_trigger,
    )


# Approximate summaries and anomalies.


def approx_distinct_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct delivering line items per site and day."""
    return approx.approx_distinct_line_items(read_table(spark, base_dir, "metrics_daily"))


def approx_ctr_quantiles(spark: SparkSession, base_dir: str, time_window: str = "today", as_of: Instant = None) -> DataFrame:
    """Estimated CTR percentiles of delivering live line items per cluster."""
    return approx.approx_ctr_quantiles(read_report_tables(spark, base_dir), time_window, _now(as_of))


def approx_top_line_items(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The heaviest line items by impressions per site over the whole history."""
    config.check_positive("k", k)
    return approx.approx_top_line_items(read_table(spark, base_dir, "metrics_daily"), k)


def delivery_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item days far from the line item's own median delivery."""
    return anomalies.delivery_anomaly_flags(read_table(spark, base_dir, "metrics_daily"))
