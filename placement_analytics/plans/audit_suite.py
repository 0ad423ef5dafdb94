"""Run every data audit at one instant and keep each result as its own table.

The five whole-table audits are written to ``<output_dir>/<audit>/site=_all``.
The two site-bound audits are computed for all seven sites in one pass each
(one fact scan, not seven) and written partitioned by site, so each site's
result sits in ``<output_dir>/<audit>/site=<site>``. A progress record lists the
audits whose writes have committed. A run that was interrupted goes on from
there at the same instant; once a suite is complete the record is empty again,
so the next run sees the tables as they then are and replaces every result.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import utc_iso
from placement_analytics.operators import audits
from placement_analytics.sources import storage
from placement_analytics.sources.tables import ReportTables

SITE_FREE = "_all"


def audit_tables(tables: ReportTables, as_of: _dt.datetime) -> list[tuple[str, bool, DataFrame]]:
    """Each audit with whether it is site-bound; site-bound results carry a ``site`` column."""
    return [
        ("audit_page_values", False, audits.audit_page_values(tables.line_item)),
        ("audit_targeting_types", False, audits.audit_targeting_types(tables.line_item)),
        ("audit_goal_strategies", False, audits.audit_goal_strategies(tables.line_item, tables.campaign)),
        ("audit_campaign_priorities", False, audits.audit_campaign_priorities(tables.campaign)),
        ("audit_product_types", False, audits.audit_product_types(tables.line_item)),
        (
            "audit_active_levels",
            True,
            audits.active_levels_by_site(tables.line_item, tables.campaign, config.SITE_CODES, as_of),
        ),
        (
            "audit_deal_types",
            True,
            audits.deal_types_by_site(tables.metrics_daily, tables.line_item, config.SITE_CODES, as_of),
        ),
    ]


def _write(result: DataFrame, folder: str, site_bound: bool) -> None:
    if site_bound:
        # Every site folder is rewritten, so a site whose result is now empty loses its old rows.
        (
            result.withColumnRenamed("site_id", "site")
            .repartition("site")
            .write.mode("overwrite")
            .partitionBy("site")
            .parquet(folder)
        )
    else:
        result.withColumn("site", F.lit(SITE_FREE)).write.mode("overwrite").partitionBy("site").parquet(folder)


def run_audit_suite(
    spark: SparkSession, tables: ReportTables, output_dir: str, as_of: _dt.datetime | str | None = None
) -> DataFrame:
    """Write all audit results and return one row per audit run (19) with its row count."""
    as_of = config.to_instant(as_of)
    stamp = utc_iso(as_of)
    base = output_dir.rstrip("/")
    progress = f"{base}/_progress.json"
    record = json.loads(storage.read_text(spark, progress)) if storage.exists(spark, progress) else {}
    finished = record["finished"] if record.get("as_of") == stamp else []
    summaries = []
    for audit, site_bound, result in audit_tables(tables, as_of):
        folder = f"{base}/{audit}"
        if audit not in finished:
            _write(result, folder, site_bound)
            finished = [*finished, audit]
            storage.write_text(spark, progress, json.dumps({"as_of": stamp, "finished": finished}))
        sites = config.SITE_CODES if site_bound else (SITE_FREE,)
        runs = spark.createDataFrame([(s,) for s in sites], "site string")
        # The declared column lets an audit without any row be read back.
        counts = spark.read.schema("site string").parquet(folder).groupBy("site").agg(F.count(F.lit(1)).alias("result_rows"))
        summaries.append(
            runs.join(counts, "site", "left").select(
                F.lit(audit).alias("audit"),
                F.when(F.col("site") != SITE_FREE, F.col("site")).alias("site_id"),
                F.coalesce(F.col("result_rows"), F.lit(0)).cast("bigint").alias("result_rows"),
            )
        )
    storage.write_text(spark, progress, json.dumps({"as_of": stamp, "finished": []}))
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out
