"""Reference SQL (DuckDB dialect) stating what the mart's queries return.

``occupancy_stages.sql`` defines every stage of the load as a WITH list; each
other file is the final SELECT of one query and is appended to it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for the query whose job is named ``name``."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    stages = (_HERE / "occupancy_stages.sql").read_text().rstrip()
    if body.upper().startswith("WITH "):
        return stages + ",\n" + body[len("WITH "):]
    return stages + "\n" + body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "occupancy_stages")
