"""What each exact query returns, restated as plain DuckDB SQL. The tests compare the two.

The SQL reads the input tables by name and favours clarity over speed. Every statement can use the
common table expressions in `shared.sql`.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "shared"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    found = [
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return sorted({name.removesuffix(".sql") for name in found} - {_SHARED_SQL_NAME})


def statement(name: str) -> str:
    """The complete SQL for the query of that name."""
    shared, own = [
        (files(__name__) / f"{stem}.sql").read_text("utf-8")
        for stem in (_SHARED_SQL_NAME, name)
    ]
    return f"{shared}\nSELECT * FROM (\n{own})"
