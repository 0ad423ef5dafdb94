"""Written outputs: feed export, dashboard document, audit suite, backfill, ingest and merge."""

import json
import os

import pytest
from pyspark.sql import functions as F

from placement_analytics import jobs
from placement_analytics.operators.feed import feed_load, multi_period_feed
from placement_analytics.plans.publish import read_feed_document
from placement_analytics.plans.summary_merge import delivery_summary_merge
from placement_analytics.sources import storage
from placement_analytics.sources.tables import SchemaMismatch, read_report_tables, read_table
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of

AS_OF = "2025-05-08T04:00:00Z"


def folder(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_feed_export_holds_only_the_records_and_replaces_the_previous(spark, scratch):
    first = jobs.feed_export(spark, folder(), as_of=AS_OF, output_dir=scratch)
    second = jobs.feed_export(spark, folder(), as_of=AS_OF, output_dir=scratch)
    # Hidden checksum files of the local file system are not data; readers skip them.
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == ["records.json"]
    assert_same_rows(rows_of(first), rows_of(second))
    with open(os.path.join(scratch, "records.json"), encoding="utf-8") as fh:
        lines = [json.loads(line) for line in fh]
    assert len(lines) == first.count()
    assert all(set(rec) == {"site", "c", "li", "camp", "impr", "clk", "ctr", "owner", "end", "ros"} for rec in lines)
    assert any(rec["ctr"] is None for rec in lines)


def test_failed_export_leaves_the_previous_export(spark, scratch):
    jobs.feed_export(spark, folder(), as_of=AS_OF, output_dir=scratch)
    before = open(os.path.join(scratch, "records.json"), encoding="utf-8").read()
    with pytest.raises(Exception):
        jobs.feed_export(spark, os.path.join(scratch, "no_such_tables"), as_of=AS_OF, output_dir=scratch)
    assert open(os.path.join(scratch, "records.json"), encoding="utf-8").read() == before


def test_dashboard_document_reads_back_with_the_feed_loader(spark, scratch):
    target = os.path.join(scratch, "data.json")
    written = jobs.dashboard_feed_export(spark, folder(), as_of=AS_OF, output_path=target)
    doc = json.load(open(target, encoding="utf-8"))
    assert set(doc) == {"data", "generated_at"} and doc["generated_at"] == "2025-05-08T04:00:00Z"
    loaded = feed_load(read_feed_document(spark, target)).drop("snapshot_id", "fetched_at", "record_index", "praia")
    assert_same_rows(rows_of(loaded), rows_of(written, loaded.columns))
    expected = multi_period_feed(read_report_tables(spark, folder()), AS_OF)
    assert_same_rows(rows_of(written), rows_of(expected, written.columns))


def test_audit_suite_runs_nineteen_audits_and_resumes(spark, scratch):
    first = jobs.audit_suite(spark, folder(), as_of=AS_OF, output_dir=scratch)
    assert first.count() == 19
    counts = rows_of(first)
    # As if the run had stopped after one audit: that one is not written again.
    progress = os.path.join(scratch, "_progress.json")
    record = json.load(open(progress))
    assert record["finished"] == []
    storage.write_text(spark, progress, json.dumps({**record, "finished": ["audit_page_values"]}))
    written = {a: os.path.getmtime(os.path.join(scratch, a)) for a in ("audit_page_values", "audit_deal_types")}
    again = jobs.audit_suite(spark, folder(), as_of=AS_OF, output_dir=scratch)
    assert_same_rows(rows_of(again), counts)
    assert os.path.getmtime(os.path.join(scratch, "audit_page_values")) == written["audit_page_values"]
    assert os.path.getmtime(os.path.join(scratch, "audit_deal_types")) > written["audit_deal_types"]


def test_suite_and_backfill_at_an_instant_without_live_rows(spark, scratch):
    later = "2031-06-01T00:00:00Z"
    suite = jobs.audit_suite(spark, folder(), as_of=later, output_dir=os.path.join(scratch, "a"))
    assert suite.count() == 19
    assert suite.filter("audit = 'audit_deal_types' and result_rows > 0").count() == 0
    past = "1999-01-01T00:00:00Z"
    assert jobs.report_snapshots(spark, folder(), instants=[past], output_dir=os.path.join(scratch, "b")).count() == 0


def test_a_stopped_backfill_goes_on_and_a_new_one_reads_new_facts(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for name in ("line_item", "campaign", "site_timezone"):
        read_table(spark, folder(), name).write.parquet(f"{tables}/{name}.parquet")
    metrics = read_table(spark, folder(), "metrics_daily")
    metrics.filter("line_item_id % 2 = 0").write.parquet(f"{tables}/metrics_daily.parquet")
    instants = ["2025-05-07T00:00:00Z", "2025-05-07T12:00:00Z"]
    jobs.report_snapshots(spark, tables, instants=instants, output_dir=out)
    # As if a second run had stopped after its first instant.
    storage.write_text(spark, os.path.join(out, "_progress.json"), json.dumps(["20250507T000000Z"]))
    first, second = (os.path.join(out, "data", f"instant_key=20250507T{t}0000Z") for t in ("00", "12"))
    before = [os.path.getmtime(p) for p in (first, second)]
    jobs.report_snapshots(spark, tables, instants=instants, output_dir=out)
    assert os.path.getmtime(first) == before[0] and os.path.getmtime(second) > before[1]

    metrics.filter("line_item_id % 2 = 1").write.mode("append").parquet(f"{tables}/metrics_daily.parquet")
    again = jobs.report_snapshots(spark, tables, instants=instants, output_dir=out)
    whole = jobs.report_snapshots(spark, folder(), instants=instants, output_dir=os.path.join(scratch, "whole"))
    assert_same_rows(rows_of(again), rows_of(whole))


def test_ingest_replaces_days_and_quarantines(spark, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    accepted = jobs.ingest_metrics_daily(spark, folder(), table, quarantine)
    again = jobs.ingest_metrics_daily(spark, folder(), table, quarantine)
    stored = spark.read.parquet(table)
    rejected = spark.read.parquet(quarantine)
    total = read_table(spark, folder(), "metrics_daily").count()
    assert stored.count() == accepted.count() == again.count()
    assert stored.count() + rejected.count() == total
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"unknown_site", "missing_day"}


def test_inputs_that_share_days_keep_each_others_rows(spark, scratch):
    metrics = read_table(spark, folder(), "metrics_daily")
    early, late = metrics.filter("line_item_id % 3 > 0"), metrics.filter("line_item_id % 3 = 0")
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    accepted = []
    for name, rows in (("a", early), ("b", late), ("a", early)):
        if not os.path.exists(os.path.join(scratch, name)):
            rows.write.parquet(os.path.join(scratch, name, "metrics_daily.parquet"))
        accepted.append(jobs.ingest_metrics_daily(spark, os.path.join(scratch, name), table, quarantine).count())
    assert spark.read.parquet(table).count() == accepted[0] + accepted[1]


def test_a_mended_input_is_loaded_once_and_leaves_the_quarantine(spark, scratch):
    source, table, quarantine = (os.path.join(scratch, n) for n in ("source", "t", "q"))
    good = read_table(spark, folder(), "metrics_daily").filter("sit_site_id = 'MLA'").limit(40)
    bad = good.limit(3).withColumn("sit_site_id", F.lit("somewhere"))
    good.unionByName(bad).write.parquet(f"{source}/metrics_daily.parquet")
    jobs.ingest_metrics_daily(spark, source, table, quarantine)
    assert spark.read.parquet(quarantine).count() == 3
    good.write.mode("overwrite").parquet(f"{source}/metrics_daily.parquet")
    jobs.ingest_metrics_daily(spark, os.path.join(scratch, "t", "..", "source") + "/", table, quarantine)
    assert spark.read.parquet(table).count() == 40 and spark.read.parquet(quarantine).isEmpty()


def test_one_bad_file_among_good_ones_fails_the_load(spark, scratch):
    source = os.path.join(scratch, "metrics_daily.parquet")
    metrics = read_table(spark, folder(), "metrics_daily").limit(50)
    metrics.write.parquet(source)
    metrics.drop("clicks_qty").write.mode("append").parquet(source)
    with pytest.raises(SchemaMismatch):
        jobs.ingest_metrics_daily(spark, scratch, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    assert not os.path.exists(os.path.join(scratch, "t"))


def test_merge_takes_in_facts_that_land_after_it(spark, scratch):
    metrics = read_table(spark, folder(), "metrics_daily")
    cut = metrics.selectExpr("percentile_approx(loaded_at, 0.6)").first()[0]
    source, summary = os.path.join(scratch, "metrics_daily.parquet"), os.path.join(scratch, "s")
    metrics.filter(F.col("loaded_at") <= F.lit(cut)).write.parquet(source)
    jobs.delivery_summary_merge(spark, scratch, summary_dir=summary)
    metrics.filter(F.col("loaded_at") > F.lit(cut)).write.mode("append").parquet(source)
    merged = jobs.delivery_summary_merge(spark, scratch, summary_dir=summary)
    assert merged.agg(F.sum("row_count")).first()[0] == metrics.count()


def test_ingest_rejects_a_schema_mismatch(spark, scratch):
    bad = os.path.join(scratch, "metrics_daily.parquet")
    spark.range(3).withColumnRenamed("id", "line_item_id").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        jobs.ingest_metrics_daily(spark, scratch, os.path.join(scratch, "t"), os.path.join(scratch, "q"))


def test_summary_merge_does_not_depend_on_the_cut_points(spark, scratch):
    metrics = read_table(spark, folder(), "metrics_daily")
    coarse = delivery_summary_merge(spark, metrics, os.path.join(scratch, "a"), ["2030-01-01T00:00:00Z"])
    fine_points = [f"2025-{m:02d}-{d:02d}T00:00:00Z" for m in (3, 4, 5, 6) for d in (1, 10, 20)] + ["2030-01-01T00:00:00Z"]
    fine = delivery_summary_merge(spark, metrics, os.path.join(scratch, "b"), fine_points)
    assert_same_rows(rows_of(fine), rows_of(coarse))
    rerun = delivery_summary_merge(spark, metrics, os.path.join(scratch, "b"), fine_points)
    assert_same_rows(rows_of(rerun), rows_of(coarse))
    direct = metrics.groupBy("sit_site_id", "event_local_dt", "line_item_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("prints_qty").alias("prints"), F.sum("clicks_qty").alias("clicks")
    )
    assert_same_rows(rows_of(coarse), rows_of(direct, coarse.columns))


def test_replace_file_is_one_step(spark, scratch):
    a, b = os.path.join(scratch, "a.txt"), os.path.join(scratch, "b.txt")
    storage.write_text(spark, a, "new")
    storage.write_text(spark, b, "old")
    storage.replace_file(spark, a, b)
    assert open(b).read() == "new" and not os.path.exists(a)


def test_audit_suite_counts_match_the_single_audits(spark, scratch):
    from placement_analytics.operators import audits

    tables = read_report_tables(spark, folder("sf0.01"))
    suite = {(r.audit, r.site_id): r.result_rows for r in jobs.audit_suite(spark, folder("sf0.01"), as_of=AS_OF, output_dir=scratch).collect()}
    assert len(suite) == 19
    for site in ("MLA", "MPE"):
        assert suite[("audit_deal_types", site)] == audits.audit_deal_types(tables.metrics_daily, tables.line_item, site, AS_OF).count()
        assert suite[("audit_active_levels", site)] == audits.audit_active_levels(tables.line_item, tables.campaign, site, AS_OF).count()
    assert suite[("audit_page_values", None)] == audits.audit_page_values(tables.line_item).count()


def test_summary_merge_rewrites_only_the_days_an_increment_touches(spark, scratch):
    metrics = read_table(spark, folder(), "metrics_daily")
    base = os.path.join(scratch, "s")
    delivery_summary_merge(spark, metrics, base, ["2025-04-01T00:00:00Z"])
    delivery_summary_merge(spark, metrics, base, ["2025-04-01T00:00:00Z", "2025-04-08T00:00:00Z"])
    second = os.listdir(os.path.join(base, "v=2"))
    days = sorted(n for n in second if n.startswith("event_local_dt="))
    first = sorted(n for n in os.listdir(os.path.join(base, "v=1")) if n.startswith("event_local_dt="))
    # The second week's increment holds mostly new days plus a few late ones, never the whole history.
    assert days and len(set(days) & set(first)) < len(first)


def test_export_reads_back_as_json_lines(spark, scratch):
    from placement_analytics.plans.publish import read_feed_lines

    written = jobs.feed_export(spark, folder(), as_of=AS_OF, output_dir=scratch)
    back = read_feed_lines(spark, os.path.join(scratch, "records.json"), dashboard=False)
    assert_same_rows(rows_of(back), rows_of(written))
