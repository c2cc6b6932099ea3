"""Camera frames: box padding, stream ingest with dead letters, throttling,
progress, mask detection and model swaps without restart."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
