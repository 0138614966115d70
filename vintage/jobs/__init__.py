"""Runnable jobs over a folder of tables, one function per named query.

Each job takes a ``SparkSession`` and the folder that holds the input
tables (``population_raw``, ``extraction_runs``, ``api_responses`` as
Parquet) and returns a lazy DataFrame.  Jobs that write tables put them in
a fresh database under the session's shared folder (see
``vintage.sources.tables.job_database``).

Many jobs have a DuckDB statement beside them (``*.sql``) that states the
same result in plain SQL over the same tables; the tests compare the two.
A statement may start with ``-- with: a, b`` to name other statements of
this folder that it uses as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- with:")]
    return "\n".join(lines).strip().rstrip(";")


def duckdb_sql(name: str) -> str:
    """The DuckDB statement for job ``name``, with the statements it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(_read(n)):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(_read(n))}\n)" for n in order[:-1]]
    main = _body(_read(name))
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def duckdb_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
