"""Which job each stored DuckDB statement states, and how to call it on a table folder."""

from functools import partial

from placement_analytics import jobs

AS_OF = "2025-05-08T04:00:00Z"
AS_OF_SQL = "TIMESTAMPTZ '2025-05-08 04:00:00+00'"

JOBS = {
    "site_daily_delivery": jobs.site_daily_delivery,
    "audit_page_values": jobs.audit_page_values,
    "audit_goal_strategies": jobs.audit_goal_strategies,
    "audit_campaign_priorities": jobs.audit_campaign_priorities,
    "audit_deal_types": partial(jobs.audit_deal_types, as_of=AS_OF),
    "audit_product_types": jobs.audit_product_types,
    "placement_regex_gaps": jobs.placement_regex_gaps,
    "slider_level_conflicts": jobs.slider_level_conflicts,
    "json_validity_audit": jobs.json_validity_audit,
    "duplicate_key_audit": jobs.duplicate_key_audit,
    "orphan_line_items": jobs.orphan_line_items,
    "orphan_delivery": jobs.orphan_delivery,
    "fact_duplicate_rows": jobs.fact_duplicate_rows,
    "late_arrivals": jobs.late_arrivals,
    "site_mismatch_delivery": jobs.site_mismatch_delivery,
    "flight_anomalies": jobs.flight_anomalies,
    "delivery_out_of_flight": jobs.delivery_out_of_flight,
    "suspicious_counts": jobs.suspicious_counts,
    "unknown_site_values": jobs.unknown_site_values,
    "feed_load": jobs.feed_load,
    "feed_snapshot_diff": jobs.feed_snapshot_diff,
    "feed_reconciliation": jobs.feed_reconciliation,
    "period_view": jobs.period_view,
    "summary_kpis": jobs.summary_kpis,
    "targeting_mix": jobs.targeting_mix,
    "keyword_mix": jobs.keyword_mix,
    "cluster_totals": jobs.cluster_totals,
    "cluster_listing": jobs.cluster_listing,
    "display_table": jobs.display_table,
    "dashboard_all_views": jobs.dashboard_all_views,
}

# Jobs whose rows are written before they are returned; compared on a fresh folder.
WRITING_JOBS = {
    "feed_snapshot_quarantine": lambda spark, d, out: jobs.feed_snapshot_quarantine(spark, d, output_dir=out),
}

# Queries whose order is part of the result.
ORDERED = {"audit_campaign_priorities"}
