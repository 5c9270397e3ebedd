"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the source tables as
views under their own names. The tests run a job and its SQL over the same
tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
