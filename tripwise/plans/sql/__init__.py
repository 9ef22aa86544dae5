"""DuckDB SQL stating what each report returns, one ``<report>.sql`` file per report.

The SQL runs over views named like the tables (``trip_feed``, ``trip_csv``,
``dock_events``, ``route_requests``, ``docks``). A file may use the shared common
table expressions of ``_common.sql`` (current trips, checked CSV lines, parsed
requests, ...) by writing ``WITH /*common*/`` where they belong.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def report_sql() -> dict[str, str]:
    common = _read("_common.sql")
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        text = entry.read_text(encoding="utf-8")
        text = text.replace("/*common*/", common)
        out[name[:-4]] = text
    return out
