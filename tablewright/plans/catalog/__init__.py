"""Product catalogue: ingestion of the paged feed, product and review reports."""


def oracle(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns."""
    from tablewright.plans.catalog import sql

    return getattr(sql, name.upper())
