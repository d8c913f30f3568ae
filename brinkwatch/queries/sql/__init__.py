"""Reference implementations of the exact (non-approximate) queries, in DuckDB SQL over the input tables.

These are written for clarity rather than scale; the tests require each Spark query to return the same rows. Each
file is named after its query. It can select from other files' results by declaring them in a `-- uses: a, b` line,
or inline a file with `{{name}}` to run it against tables that the enclosing statement redefines.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_ROOT = Path(__file__).parent


def load_query_sql(query: Callable) -> str | None:
    """Load a query function's self-contained SQL from the `sql` folder next to its module, or None if it has none."""
    sql_dir = Path(inspect.getfile(query)).with_name("sql")
    return (
        statement(query.__name__, sql_dir)
        if (sql_dir / f"{query.__name__}.sql").exists()
        else None
    )


def statement(name: str, sql_dir: Path = _SHARED_SQL_ROOT) -> str:
    """Build the SQL statement for the named file, with its dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql_path = sql_dir / f"{cte_name}.sql"
            sql = (
                sql_path if sql_path.exists() else _SHARED_SQL_ROOT / sql_path.name
            ).read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = re.sub(
                r"\{\{(\w+)\}\}", lambda match: statement(match[1], sql_dir), sql
            )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
