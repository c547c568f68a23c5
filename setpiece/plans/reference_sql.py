"""Collects the reference SQL constants of all plans, by output name."""

from __future__ import annotations

from setpiece.config import DEFAULT_FOCAL_TEAM


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def reference_sql(focal: str = DEFAULT_FOCAL_TEAM) -> dict[str, str]:
    """Output name -> DuckDB statement, with the focal team filled in."""
    from setpiece.plans import (
        corner_reports_sql, corner_steps_sql, corners_sql, editions_sql, events_sql, matches_sql, reconciliation_sql,
    )

    out = {}
    for module in (corners_sql, matches_sql, events_sql, corner_reports_sql, corner_steps_sql, reconciliation_sql, editions_sql):
        for name, text in vars(module).items():
            if name.endswith("_SQL") and isinstance(text, str):
                out[name[: -len("_SQL")].lower()] = text.replace("{focal}", _quoted(focal))
    return out
