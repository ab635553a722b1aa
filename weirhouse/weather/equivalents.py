"""Reference DuckDB queries that independently define each job's expected output from the input tables.

Tests compare each job's output with its query, which also serves as a concise specification of the job.
A query may use the views in ``sql/views``; any it references are prepended as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def load_equivalent_sql(job_name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load a job's self-contained reference query, which omits columns with implementation-defined values."""
    return prepend_view_definitions(
        (sql_dir / f"{job_name}.sql").read_text(encoding="utf-8")
    )


def prepend_view_definitions(query: str) -> str:
    """Prepend a CTE for each view that the query references."""
    view_paths = [
        path
        for path in sorted(SQL_DIR.glob("views/*.sql"))
        if re.search(rf"\b{path.stem}\b", query)
    ]
    if not view_paths:
        return query
    ctes = ",\n".join(
        f"{path.stem} AS (\n{prepend_view_definitions(path.read_text(encoding='utf-8'))})"
        for path in view_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
