"""Business constants of the placement report and parameter validation."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

# The seven country markets, in the order the export walks them.
SITE_CODES: tuple[str, ...] = ("MLA", "MLB", "MLM", "MLC", "MLU", "MCO", "MPE")

# Regular expression that recognises a live slider placement and captures its level.
SLIDER_PATTERN = r"ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)"

# SQL LIKE pattern of the audits' loose placement match ('_' is a one-character wildcard).
LOOSE_SLIDER_PATTERN = "%MAIN_SLIDER%"

# Campaign filters of the live inventory.
ACTIVE_STATUS = "active"
ELIGIBLE_CAMPAIGN_TYPES: tuple[str, ...] = ("PROGRAMMATIC", "GUARANTEED")
GUARANTEED_TYPE = "GUARANTEED"

# Priority clusters in report order: (cluster id, rank, slider level that maps to it).
# The guaranteed cluster takes every level of a GUARANTEED campaign.
CLUSTER_CATALOGUE: tuple[tuple[str, int, str | None], ...] = (
    ("PRIORIDAD_0", 1, None),
    ("PRIORIDAD_PRINCIPAL", 2, "PRIMARY"),
    ("PRIORIDAD_ALTA", 3, "HIGH"),
    ("PRIORIDAD_MEDIA", 4, "MEDIUM"),
)
GUARANTEED_CLUSTER = "PRIORIDAD_0"
CLUSTER_IDS: tuple[str, ...] = tuple(c[0] for c in CLUSTER_CATALOGUE)

# Targeting labels, in the order they are tested.
TARGETING_LABELS: tuple[str, ...] = (
    "segmented_dmp",
    "segmented_audience",
    "segmented_context",
    "segmented_geo",
    "ros",
)

# Campaign keyword that the dashboard counts in line-item names.
CAMPAIGN_KEYWORD = "PRAIA"

TIME_WINDOWS: tuple[str, ...] = ("today", "last_7_days")
ROS_FILTERS: tuple[str, ...] = ("all", "ros_only", "segmented_only")
PERIODS: tuple[str, ...] = ("7d", "yd", "td")

DEFAULT_ROWS_PER_CLUSTER = 20
EXPORT_ROWS_PER_CLUSTER = 200

# Days of delivery each report window covers, ending on the site's local today.
WINDOW_DAYS = {"today": 1, "last_7_days": 7}


def check_choice(name: str, value: str, allowed: Sequence[str]) -> str:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {list(allowed)}, got {value!r}")
    return value


def check_sites(sites: Iterable[str] | None) -> tuple[str, ...]:
    """Validate a list of site codes; None means all seven."""
    if sites is None:
        return SITE_CODES
    if isinstance(sites, str):
        sites = (sites,)
    out = tuple(sites)
    if not out:
        raise ValueError("sites must not be empty")
    for s in out:
        check_choice("site", s, SITE_CODES)
    return out


def check_positive(name: str, value: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {value!r}")
    return value


def to_instant(as_of: _dt.datetime | str | None) -> _dt.datetime:
    """Normalise an instant to an aware UTC datetime.

    Naive datetimes and offset-less strings are read as UTC, never in the
    host's zone; None means the current instant, read once.
    """
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = _dt.datetime.fromisoformat(text)
    if not isinstance(as_of, _dt.datetime):
        raise ValueError(f"as_of must be a datetime or ISO text, got {as_of!r}")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def epoch_micros(instant: _dt.datetime) -> int:
    delta = to_instant(instant) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
