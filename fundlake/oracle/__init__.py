"""Reference SQL (DuckDB dialect) stating what jobs return, for testing them.

Each ``<job>.sql`` file sits beside the module that implements the job and
reads the landed tables under their own names.  A file may also read the
result of another job by that job's name; :func:`oracle_queries` inlines
such results as common table expressions, so every composed statement
reads only landed tables.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent.parent


def sql_files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.strip().startswith("--")).strip()


def compose(name: str, files: dict[str, str]) -> str:
    """The statement for ``name`` with every job result it reads inlined, dependencies first."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        body = _body(files[n])
        for dep in files:
            if dep != n and dep not in path and re.search(rf"\b{dep}\b", body):
                visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    deps = [d for d in order if d != name]
    if not deps:
        return _body(files[name])
    ctes = ",\n".join(f"{d} AS (\n{_body(files[d])}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{_body(files[name])}\n)\nSELECT * FROM __result"


def oracle_queries() -> dict[str, str]:
    """Composed DuckDB statement per job name."""
    files = sql_files()
    return {name: compose(name, files) for name in files}
