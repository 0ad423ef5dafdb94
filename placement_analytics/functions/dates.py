"""Instants, local dates and timestamp text that do not depend on the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from placement_analytics.config import epoch_micros, to_instant

MICROS_PER_DAY = 86_400_000_000


def instant(as_of: _dt.datetime | str) -> Column:
    """A literal timestamp for ``as_of``, built from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros(to_instant(as_of))))


def _whole_days(micros: Column) -> Column:
    """Days since the epoch, rounded down in whole numbers: doubles would round up far in the future."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_whole_days(F.unix_micros(ts)).cast("int"))


def local_date(ts: Column, tz: Column | str) -> Column:
    """Calendar date of an instant in zone ``tz``, daylight saving as the zone defines."""
    tz_col = F.col(tz) if isinstance(tz, str) else tz
    return utc_date(F.from_utc_timestamp(ts, tz_col))


def utc_text(ts: Column) -> Column:
    """UTC text ``yyyy-MM-dd HH:mm:ss``, with the fraction of a second only when nonzero."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(of_day / 1_000_000)
    fraction = F.pmod(micros, F.lit(1_000_000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    base = F.concat_ws(
        " ",
        utc_date(ts).cast("string"),
        F.concat_ws(":", two(F.floor(seconds / 3600)), two(F.floor(seconds / 60) % 60), two(seconds % 60)),
    )
    frac_text = F.concat(F.lit("."), F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", ""))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(base, F.when(fraction != 0, frac_text).otherwise(F.lit("")))
    )


def utc_iso(as_of: _dt.datetime | str) -> str:
    """ISO 8601 UTC text of an instant, as written in feed documents."""
    return to_instant(as_of).strftime("%Y-%m-%dT%H:%M:%S.%fZ").replace(".000000Z", "Z")


def utc_day(as_of: _dt.datetime | str) -> _dt.date:
    return to_instant(as_of).date()
