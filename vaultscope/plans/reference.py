"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is written for DuckDB over the landed tables,
registered as views under their own names.  It states in a different form
(ASOF joins, plain windows, unrolled recursion) what the Spark job computes,
and the test suite compares the two.  Shared pieces live in ``sql/_*.sqlpart``
and are spliced in where a file names them in braces.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _part(name: str) -> str:
    return (SQL_DIR / f"_{name}.sqlpart").read_text().strip()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The DuckDB SQL for one query, with shared parts spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("clean_transfers", "state", "prices", "snapshots"):
        key = "{" + part + "}"
        if key in text:
            text = text.replace(key, _part(part))
    return text.strip()
