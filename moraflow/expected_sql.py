"""DuckDB SQL that states independently what many queries return (the expected results in tests).

The files live in ``moraflow/operators/sql`` and are named after the query
they describe; they read the stored tables registered as views under their
own names and use the default run clock (T = 2025-06-30).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
