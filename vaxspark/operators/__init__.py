"""Registry operators: plain functions from DataFrames to DataFrames."""

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def check_sql(name: str) -> str:
    """Independent SQL (DuckDB dialect) stating what a job returns with the
    standard parameters, over views named like the registry tables. Used to
    test the Spark plans against a second, plainly written implementation."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def check_sql_names() -> list[str]:
    """Names of the jobs that have check SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
