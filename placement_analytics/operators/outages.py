"""Days on which line items in flight went quiet, or settled at another level.

Flights are turned into runs of local days per site, merged where they overlap or
follow on each other. A line item only has such days on sites where it has delivered.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics import config
from placement_analytics.functions.dates import instant, local_date
from placement_analytics.functions.numbers import zero_if_null

SERIES = ["site_id", "line_item_id"]
# A positive number has as many binary digits as there are powers of two up to it.
POWERS_OF_TWO = 2 ** np.arange(63, dtype=np.int64)
# Values of series that are searched for level shifts together, few enough for a processor's cache.
VALUES_AT_ONCE = 1 << 16


def _daily_prints(metrics: DataFrame) -> DataFrame:
    """Impressions per site, line item and local day."""
    return (
        metrics.filter(F.col("sit_site_id").isin(*config.SITE_CODES))
        .groupBy(F.col("sit_site_id").alias("site_id"), "line_item_id", F.col("event_local_dt").alias("day"))
        .agg(zero_if_null(F.sum("prints_qty")).alias("prints"))
    )


def _flight_runs(active: DataFrame, line_item: DataFrame, site_timezone: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Runs of days in flight per site and line item, from its first active day to the day before today."""
    # At most one row per site.
    zones = F.broadcast(
        site_timezone.filter(F.col("site_id").isin(*config.SITE_CODES)).select(
            "site_id", "tz", local_date(instant(as_of), "tz").alias("today")
        )
    )
    flights = line_item.filter("start_date is not null and end_date is not null").select("line_item_id", "start_date", "end_date").distinct()
    days = (
        active.groupBy(*SERIES)
        .agg(F.min("day").alias("first_active"))
        .join(zones, "site_id")
        .join(flights, "line_item_id")
        .select(
            *SERIES,
            "today",
            F.greatest("first_active", local_date(F.col("start_date"), "tz")).alias("first"),
            F.least(F.date_sub("today", 1), local_date(F.col("end_date"), "tz")).alias("last"),
        )
        .filter("first <= last")
    )
    in_order = Window.partitionBy(*SERIES).orderBy("first", "last")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.coalesce(F.col("first") > F.date_add("covered", 1), F.lit(True)).cast("int")
    return (
        days.withColumn("covered", covered)
        .withColumn("run", F.sum(starts_run).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*SERIES, "today", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def delivery_gaps(line_item: DataFrame, metrics: DataFrame, site_timezone: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Longest stretches of days in flight without impressions, after the first day that had some.

    A gap ends where delivery resumes, where the flight ends, or yesterday, when
    it is ``ongoing``. ``last_active_day`` is the latest day with impressions before it.
    """
    active = _daily_prints(metrics).filter("prints > 0").drop("prints")
    runs = _flight_runs(active, line_item, site_timezone, config.to_instant(as_of))
    quiet = active.select(
        *SERIES, F.col("day").alias("last_active_day"), F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day")).alias("resumed")
    ).filter("resumed is null or datediff(resumed, last_active_day) > 1")
    return (
        quiet.join(runs, SERIES)
        .select(
            *SERIES,
            F.greatest("first", F.date_add("last_active_day", 1)).alias("gap_start"),
            F.least("last", F.date_sub("resumed", 1)).alias("gap_end"),
            "last_active_day",
            "today",
        )
        .filter("gap_start <= gap_end")
        .select(
            *SERIES,
            "gap_start",
            "gap_end",
            (F.datediff("gap_end", "gap_start") + 1).alias("gap_days"),
            "last_active_day",
            (F.col("gap_end") == F.date_sub("today", 1)).alias("ongoing"),
        )
    )


def _cuts_side_by_side(series: list[np.ndarray], shortest: int, cost_of_cut: int) -> list[list[int]]:
    """Cuts of several series at once, aligned at their ends: a way to cut never depends on what came before."""
    n, count = max(map(len, series)), len(series)
    levels = np.zeros((n, count), np.int32)
    for i, own in enumerate(series):
        levels[n - len(own) :, i] = own
    kinds = np.unique(levels)
    # The distance of the first t values from each level that occurs.
    spent = np.zeros((len(kinds), n + 1, count), np.int32)
    np.cumsum(np.abs(levels - kinds[:, None, None]), axis=1, out=spent[:, 1:])
    # Best cost and number of cuts of the rest of the series from each position on, in one number.
    unit = n + 1
    best = np.zeros((n + 1, count), np.int64)
    following = np.full((n + 1, count), n)
    for start in range(n - shortest, -1, -1):
        # The whole rest as one stretch has no cut, so it wins ties by its count.
        best[start] = (spent[:, n] - spent[:, start]).min(axis=0).astype(np.int64) * unit
        ends = slice(start + shortest, n - shortest + 1)
        if ends.start < ends.stop:
            cost = (spent[:, ends] - spent[:, start, None]).min(axis=0).astype(np.int64) * unit
            cost += best[ends] + cost_of_cut * unit + 1
            # The end goes along as the last digits, so the earliest of equal ones is taken.
            cut, end = np.divmod((cost * unit + np.arange(ends.start, ends.stop)[:, None]).min(axis=0), unit)
            cheaper = cut < best[start]
            best[start][cheaper], following[start][cheaper] = cut[cheaper], end[cheaper]
    found = []
    for i, own in enumerate(series):
        before, cuts = n - len(own), []
        at = int(following[before, i])
        while at < n:
            cuts.append(at - before)
            at = int(following[at, i])
        found.append(cuts)
    return found


def all_level_cuts(series: list[np.ndarray], shortest: int, cost_of_cut: int) -> list[list[int]]:
    """``level_cuts`` of every series; those of like length are searched together."""
    found: list[list[int]] = [[] for _ in series]
    by_length = sorted((i for i in range(len(series)) if len(series[i])), key=lambda i: -len(series[i]))
    at = 0
    while at < len(by_length):
        together = by_length[at : at + max(1, VALUES_AT_ONCE // len(series[by_length[at]]))]
        for i, cuts in zip(together, _cuts_side_by_side([series[i] for i in together], shortest, cost_of_cut)):
            found[i] = cuts
        at += len(together)
    return found


def level_cuts(levels: np.ndarray, shortest: int, cost_of_cut: int) -> list[int]:
    """Where to cut a series into stretches of steady level, as positions of the first value after each cut.

    The cost of a stretch is the sum of distances from its median. Of equally cheap
    ways the one with fewest cuts is taken, then the one that cuts earliest.
    """
    return all_level_cuts([levels], shortest, cost_of_cut)[0]


def _in_flight(first: np.ndarray, last: np.ndarray, day: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The days of all runs in order, and the impressions of each, from the days that have some."""
    days = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    values = np.zeros(len(days), np.int64)
    position = np.minimum(np.searchsorted(days, day), len(days) - 1)
    within = days[position] == day
    values[position[within]] = prints[within]
    return days, values


def delivery_level_shifts(
    line_item: DataFrame,
    metrics: DataFrame,
    site_timezone: DataFrame,
    as_of: _dt.datetime | str | None = None,
    shortest: int = 7,
    cost_of_cut: int = 7,
) -> DataFrame:
    """Days from which a line item's delivery settled at a lasting higher or lower level.

    A day's level is the number of binary digits of its impressions, so doubling is
    one step. The series of days in flight is cut where that pays for itself: each
    cut costs as much as one step on ``cost_of_cut`` days, and no stretch is shorter
    than ``shortest`` days. ``mean_before`` and ``mean_after`` are the mean
    impressions of the stretches on either side.
    """
    daily = _daily_prints(metrics)
    runs = _flight_runs(daily.filter("prints > 0"), line_item, site_timezone, config.to_instant(as_of))
    # Arrays hold a line item's runs and the days it delivered on, never more than its days in flight and with facts.
    flights = (
        runs.groupBy(*SERIES)
        .agg(
            F.array_sort(F.collect_list(F.struct(F.unix_date("first").alias("first"), F.unix_date("last").alias("last")))).alias("runs"),
            F.sum(F.datediff("last", "first") + 1).alias("length"),
        )
        .filter(F.col("length") >= 2 * shortest)
    )
    delivered = (
        daily.filter("prints != 0").groupBy(*SERIES).agg(F.collect_list(F.struct(F.unix_date("day").alias("day"), "prints")).alias("delivered"))
    )
    series = flights.join(delivered, SERIES).select(*SERIES, "runs.first", "runs.last", "delivered.day", "delivered.prints")

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dense = [_in_flight(*row) for row in batch[["first", "last", "day", "prints"]].itertuples(index=False)]
            levels = [np.searchsorted(POWERS_OF_TWO, prints, side="right") for _days, prints in dense]
            found = []
            for site, item, (days, prints), cuts in zip(
                batch["site_id"], batch["line_item_id"], dense, all_level_cuts(levels, shortest, cost_of_cut)
            ):
                if cuts:
                    means = [float(part.mean()) for part in np.split(prints, cuts)]
                    found += [(site, item, days[cut], means[i], means[i + 1]) for i, cut in enumerate(cuts)]
            yield pd.DataFrame(found, columns=[*SERIES, "shift_day", "mean_before", "mean_after"])

    found = series.mapInPandas(shifts, "site_id string, line_item_id bigint, shift_day int, mean_before double, mean_after double")
    return found.withColumn("shift_day", F.date_from_unix_date("shift_day"))
