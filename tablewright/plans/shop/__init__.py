"""Web shop: summary marts, headline metrics, integrity checks, set-based
changes to accounts and orders, and transfers to delimited text and catalog tables."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
