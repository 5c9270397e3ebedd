"""Reference SQL (DuckDB dialect) for the corpus jobs whose results SQL can state."""

from pathlib import Path


def load(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
