"""Independent reference implementations of the jobs, written in DuckDB SQL over the raw tables.

The jobs never run this SQL; the tests use it to compute expected results. Each file is in a directory
named after its job's module. A ``-- uses:`` directive lists dependencies from ``shared``, and an
``-- omits:`` directive lists output columns that the SQL cannot reproduce, such as surrogate keys.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
SQL_JOBS = tuple(
    name for name, path in _SQL_FILES.items() if path.parent.name != "shared"
)


def _parse_directive(name: str, directive: str) -> list[str]:
    match = re.search(
        rf"^-- {directive}: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE
    )
    return match[1].split(", ") if match else []


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        relation
        for dep in _parse_directive(name, "uses")
        for relation in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(job_name: str) -> str:
    """Build a self-contained SQL statement for a job, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_SQL_FILES[name].read_text()})"
        for name in _resolve_dependencies(job_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {job_name}"


def omitted_columns(job_name: str) -> list[str]:
    """Return the job's output columns that its reference SQL omits."""
    return _parse_directive(job_name, "omits")
