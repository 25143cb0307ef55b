"""DuckDB SQL that states what some reports return, used to test them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Reports that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The SQL statement for report ``name``; tables are referenced by their names."""
    return (_HERE / f"{name}.sql").read_text()
