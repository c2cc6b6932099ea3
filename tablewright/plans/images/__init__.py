"""Labelled images: routing, colour histograms, HOG features, exact nearest
neighbours, MLlib classifiers, batch scoring with a saved network, and metrics."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
