"""Game store: listing features, label codes, description tf-idf, a boosted
rating model with early stopping, and its evaluation and reload."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
