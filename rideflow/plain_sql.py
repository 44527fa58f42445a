"""Reference implementations of the queries in plain DuckDB SQL.

The statements are in each package's ``sql`` directory. They use full-table windows, cross joins
and recursion, which are easy to read and verify but do not scale. They require the dataset's
tables as views and a UTC session time zone, and omit non-deterministic columns.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Load the named SQL statement and prepend the shared CTEs listed in its ``-- uses:`` lines.

    A dependency can be aliased: ``latest_events as payloads`` defines a CTE named ``payloads``.
    """
    sql = _read(name)
    directives = [
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    if not directives:
        return sql
    cte_specs = [entry.split() for line in directives for entry in line.split(",")]
    ctes = ",\n".join(
        f"{spec[-1]} AS MATERIALIZED (\n{_read(spec[0])})" for spec in cte_specs
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/**/{name}.sql")
    return path.read_text(encoding="utf-8")
