"""Alerts on live slider line items for which no facts have been loaded for a while.

Facts stream in by load time, and the newest load time seen is the stream's clock.
Between two batches only that clock and each line item's latest load need to be
known. A batch raises every alert whose time the clock has passed since the batch
before, whether the line item occurs in the batch or not. State and alerts are
written under the batch's id, so a batch that is repeated after a stop replaces its
own earlier attempt.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placement_analytics.operators.flights import slider_flights
from placement_analytics.sources import storage
from placement_analytics.sources.schemas import METRICS_DAILY
from placement_analytics.streaming.runner import FILES_PER_BATCH, run_to_completion

ALERTS = "site_id string, line_item_id bigint, start_date timestamp, end_date timestamp, silent_since timestamp, alert_at timestamp"
_LOADS = "line_item_id bigint, loaded bigint"


def due_alerts(flights: DataFrame, loads: DataFrame, silence: int, opened: int, before: int | None, now: int) -> DataFrame:
    """Alerts that fall due after ``before`` and up to ``now``, all times in microseconds.

    ``loads`` holds each line item's load times since ``before`` and its latest one
    until then. ``opened`` is the stream's first load time: nothing is known of a
    line item before it.
    """
    # Times between two loads of a line item that are long enough for an alert, and
    # those before its first and after its last load.
    of_item = Window.partitionBy("line_item_id").orderBy("loaded")
    times = loads.groupBy("line_item_id", "loaded").agg(F.count(F.lit(1))).select("line_item_id", "loaded")
    bounds = F.struct(F.col("loaded").alias("since"), F.lead("loaded").over(of_item).alias("until"))
    first = F.struct(F.lit(None).cast("bigint").alias("since"), F.col("loaded").alias("until"))
    pauses = (
        times.select("line_item_id", bounds.alias("after"), F.when(F.row_number().over(of_item) == 1, first).alias("ahead"))
        .select("line_item_id", F.explode(F.array("after", "ahead")).alias("pause"))
        .filter(f"pause is not null and (pause.since is null or pause.until is null or pause.until - pause.since > {silence})")
        .select("line_item_id", "pause.*")
    )
    since = F.greatest("since", F.unix_micros("start_date"), F.lit(opened))
    alert = F.col("silent_since") + silence
    return (
        flights.join(pauses, "line_item_id", "left")
        .withColumn("silent_since", since)
        .filter((alert < F.col("until")) | F.col("until").isNull())
        .filter((alert <= F.unix_micros("end_date")) & (alert <= now) & (alert > (F.lit(opened) if before is None else F.lit(before))))
        .select(
            "site_id",
            "line_item_id",
            "start_date",
            "end_date",
            F.timestamp_micros("silent_since").alias("silent_since"),
            F.timestamp_micros(alert).alias("alert_at"),
        )
        .distinct()
    )


def silent_item_alerts(
    spark: SparkSession,
    source_path: str,
    line_item: DataFrame,
    campaign: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    silence: _dt.timedelta,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Take in the available facts and return all alerts raised so far.

    A flight falls silent at its start or at a load of its line item's facts, of
    whatever site, day and count, and alerts once ``silence`` has passed without
    another load while it runs. Files must arrive in the order of their load times.
    """
    base, wait = output_dir.rstrip("/"), silence // _dt.timedelta(microseconds=1)
    # Every batch asks the flights; their JSON columns are parsed once a run.
    slider_flights(line_item, campaign).drop("priority_cluster", "owner").distinct().write.mode("overwrite").parquet(f"{base}/flights")
    flights = spark.read.parquet(f"{base}/flights")

    written: set[str] = set()

    def clock(batch_id: int) -> dict[str, int] | None:
        path = f"{base}/clock/{batch_id}.json"
        return json.loads(storage.read_text(spark, path)) if storage.exists(spark, path) else None

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        earlier = clock(batch_id - 1)
        loads = batch.select("line_item_id", F.unix_micros("loaded_at").alias("loaded")).filter("loaded is not null")
        span = loads.agg(F.min("loaded").alias("first"), F.max("loaded").alias("last")).first()
        if earlier is None and span["first"] is None:
            return
        opened = earlier["opened"] if earlier else span["first"]
        before = earlier["now"] if earlier else None
        now = max(t for t in (before, span["last"]) if t is not None)
        if earlier:
            loads = loads.unionByName(spark.read.schema(_LOADS).parquet(f"{base}/latest/batch_id={batch_id - 1}"))
        due_alerts(flights, loads, wait, opened, before, now).write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")
        latest = f"{base}/latest/batch_id={batch_id}"
        loads.groupBy("line_item_id").agg(F.max("loaded").alias("loaded")).write.mode("overwrite").parquet(latest)
        storage.write_text(spark, f"{base}/clock/{batch_id}.json", json.dumps({"opened": opened, "now": now}))
        # A repeated batch needs the loads of the one before it, but no older ones.
        for older in written - {f"{base}/latest/batch_id={batch_id - 1}"}:
            storage.remove_written_this_run(spark, older, written)
        written.add(latest)

    stream = (
        spark.readStream.schema(METRICS_DAILY)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(storage.stream_source_path(spark, source_path))
    )
    run_to_completion(
        stream.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    if not storage.exists(spark, f"{base}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(f"{ALERTS}, batch_id long").parquet(f"{base}/alerts").drop("batch_id")
