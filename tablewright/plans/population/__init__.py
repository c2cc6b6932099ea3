"""Population statistics: reload of the published file, filtered paging,
partial updates and guarded deletes over the stored table."""

from pathlib import Path


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
