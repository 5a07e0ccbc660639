"""Catalog of named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    cleaning,
    learning,
    places,
    plausibility,
    profiles,
    repairs,
    reporting,
    streams,
)

SQL_FOLDER = Path(__file__).parent / "sql"

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        reporting,
        cleaning,
        repairs,
        profiles,
        plausibility,
        places,
        streams,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}


def load_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Load the DuckDB statement in ``<name>.sql``, ready to run against a dataset's tables.

    A SQL file may reference other files by name. These dependencies are prepended as CTEs.
    """
    sql_files = {
        path.stem: path
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = sql_files[table].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in statements:
                add_cte(dependency)
        statements[table] = sql

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
