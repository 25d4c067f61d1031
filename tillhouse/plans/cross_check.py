"""Reference implementations of the queries, as DuckDB SQL over the snapshot's tables.

The reference SQL omits implementation-dependent columns, such as newly generated ids.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*/*.sql"))


def get_reference_sql(name: str) -> str:
    [path] = _SQL_FOLDER.glob(f"*/{name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs from `terms.sql` to a SELECT statement."""
    ctes = (_SQL_FOLDER / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{select_sql}\n)"
