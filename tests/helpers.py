"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from collections import Counter


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(normalise(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"missing {missing}, extra {extra} ({len(actual)} vs {len(expected)} rows)"
