"""Movie-rating warehouse: dimensions with surrogate keys, a dated fact, reports."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
