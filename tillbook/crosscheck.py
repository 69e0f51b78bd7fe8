"""Independent DuckDB reference queries for validating results in tests and audits. No job runs them.

Each package stores them alongside its code as `sql/<name>.sql`. A statement reads the input tables as
views. It may reference the tables in `common.sql`, and another file's result as `{its_name}`.
"""

import re
from functools import cache
from importlib import resources


def load_statements() -> dict[str, str]:
    """Return all SQL statements by name, with their dependencies resolved."""
    return {
        name: resolve_dependencies(sql)
        for name, sql in _read_sql_files().items()
        if name != "common"
    }


def resolve_dependencies(sql: str) -> str:
    """Make a statement self-contained by prepending the shared tables and inlining referenced statements."""
    return f"{_read_sql_files()['common']}SELECT * FROM {_build_subquery(sql)}"


def _build_subquery(sql: str) -> str:
    expanded = re.sub(
        r"\{([a-z_]+)\}",
        lambda match: _build_subquery(_read_sql_files()[match[1]]),
        sql,
    )
    return f"(\n{expanded})"


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in resources.files("tillbook").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
