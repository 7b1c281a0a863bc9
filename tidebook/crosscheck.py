"""Independent reference queries in DuckDB SQL for validating job results on small datasets.

Each job's query is in ``sql/<job>.sql`` in the job's package. Queries favour readability over
performance, read the input tables through views of the same name, and may use the common table
expressions defined in ``sources/sql/shared_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "sources" / "sql" / "shared_views.sql"


def load_crosscheck_sql() -> dict[str, str]:
    """Return all reference queries, with the shared CTEs prepended, keyed by job name."""
    shared_ctes = _SHARED_VIEWS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
        if path != _SHARED_VIEWS_PATH
    }
