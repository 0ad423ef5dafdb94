"""Number of different line items delivering in any period, from small daily summaries.

A line item that delivers on several days counts once, so daily numbers can't be
added up. Instead each site and day keeps a sketch of its line items, a summary of
bounded size from which their number can be estimated and which can be merged with
others. A merge counts nothing twice, so facts can be added in any order, late or
repeatedly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placement_analytics.plans.versioned_table import VersionedTable

# 2^16 registers: at most 64 KB a sketch and a standard error of 0.4 %. A sketch of few line items is much smaller.
SKETCH_LOG_SIZE = 16

SUMMARY = T.StructType(
    [
        T.StructField("sit_site_id", T.StringType()),
        T.StructField("event_local_dt", T.DateType()),
        T.StructField("items", T.BinaryType()),
    ]
)


def _table(spark: SparkSession, summary_dir: str) -> VersionedTable:
    return VersionedTable(spark, summary_dir, SUMMARY, "event_local_dt")


def add_facts(spark: SparkSession, metrics: DataFrame, summary_dir: str) -> None:
    """Add the line items of newly loaded facts to the summaries of the days they belong to."""
    table = _table(spark, summary_dir)
    added = (
        metrics.filter(F.col("event_local_dt").isNotNull())
        .groupBy("sit_site_id", "event_local_dt")
        .agg(F.hll_sketch_agg("line_item_id", F.lit(SKETCH_LOG_SIZE)).alias("items"))
    )
    stored = table.read(table.partitions_of(metrics.filter(F.col("event_local_dt").isNotNull())))
    table.replace(stored.unionByName(added).groupBy("sit_site_id", "event_local_dt").agg(F.hll_union_agg("items").alias("items")))


def distinct_items(spark: SparkSession, summary_dir: str, periods: Sequence[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Estimated number of line items with facts per site and period (first and last day, both inclusive).

    Merged summaries of 1, 2, 4, 8 ... days are made once. Two of them cover any
    period, overlapping where they must, so a period of a year costs no more than
    one of a week.
    """
    periods = sorted(set(periods))
    if not periods or any(first > last for first, last in periods):
        raise ValueError("periods must not be empty, and no period may end before it starts")
    begin, end = min(p[0] for p in periods), max(p[1] for p in periods)
    longest = max((last - first).days + 1 for first, last in periods)
    summary = _table(spark, summary_dir).read()
    # One row per site; a null site is one of its own.
    sites = summary.select("sit_site_id").distinct().withColumn("site", F.coalesce(F.concat(F.lit("="), "sit_site_id"), F.lit("")))
    daily = summary.filter(F.col("event_local_dt").between(F.lit(begin), F.lit(end))).select(
        F.coalesce(F.concat(F.lit("="), "sit_site_id"), F.lit("")).alias("site"), F.col("event_local_dt").alias("day"), "items"
    )
    grid = sites.select("site", F.explode(F.sequence(F.lit(begin), F.lit(end))).alias("day"))
    blocks = grid.join(daily, ["site", "day"], "left").withColumnRenamed("items", "level_0")
    by_day = Window.partitionBy("site").orderBy("day")
    levels = longest.bit_length()
    for level in range(1, levels):
        half = F.col(f"level_{level - 1}")
        rest = F.lead(half, 2 ** (level - 1)).over(by_day)
        blocks = blocks.withColumn("_rest", rest).withColumn(f"level_{level}", _merged(half, F.col("_rest"))).drop("_rest")
    sizes = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.col(f"level_{n}").alias("items")) for n in range(levels)]))
    blocks = blocks.select("site", "day", sizes.alias("block")).select("site", "day", "block.*").filter("items is not null")

    asked = spark.createDataFrame(
        [(first, last, (last - first).days.bit_length() if first == last else ((last - first).days + 1).bit_length() - 1) for first, last in periods],
        "first_day date, last_day date, level int",
    ).withColumn("second", F.expr("date_add(last_day, 1 - cast(pow(2, level) as int))"))
    # The result itself has a row for every site and period.
    wanted = asked.crossJoin(sites)
    head = blocks.select("site", "level", F.col("day").alias("first_day"), F.col("items").alias("head"))
    tail = blocks.select("site", "level", F.col("day").alias("second"), F.col("items").alias("tail"))
    return (
        wanted.join(head, ["site", "level", "first_day"], "left")
        .join(tail, ["site", "level", "second"], "left")
        .select(
            "sit_site_id",
            "first_day",
            "last_day",
            F.coalesce(F.hll_sketch_estimate(_merged(F.col("head"), F.col("tail"))), F.lit(0)).cast("bigint").alias("line_items"),
        )
    )


def _merged(a: F.Column, b: F.Column) -> F.Column:
    """Union of two sketches; one that is null counts as empty."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))
