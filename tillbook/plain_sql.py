"""Reference DuckDB SQL that defines each query's expected result, written without regard to scale.

The statements are in the ``sql`` directory of the query's package. The tests compare each query
against its reference SQL. Steps shared by many statements are in ``plans/sql/shared_steps.sql``.
"""

from importlib.resources import files

from tillbook.queries import Query


def get_sql_statement(query: Query) -> str | None:
    """Return the self-contained SQL for a query, or ``None`` if it has no SQL equivalent."""
    sql_file = files(query.__module__).joinpath("sql", f"{query.__name__}.sql")
    if not sql_file.is_file():
        return None
    shared_sql = (
        files("tillbook.plans")
        .joinpath("sql", "shared_steps.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
