"""DuckDB statements that say what queries return, for comparison with other engines."""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("placement_analytics.operators") / "sql"


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql"))


def statement(name: str, as_of: str) -> str:
    """The statement of a query, with ``as_of`` (a timestamp expression) as the reporting instant.

    Those that read feed documents share the statement of ``feed_load``.
    """
    text = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    parser = (_FOLDER / "feed_load.sql").read_text(encoding="utf-8")
    return text.replace("{feed_load}", parser).replace("{as_of}", as_of)
