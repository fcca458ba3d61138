"""DuckDB statements that state what some jobs return, used to test them.

Each ``<name>.sql`` holds the part after the shared star block in
``star.sql``; ``statement(name)`` joins them into one query over views named
after the input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "star")


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    return "WITH " + (_HERE / "star.sql").read_text() + "\n" + body
