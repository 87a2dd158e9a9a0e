"""Reference DuckDB SQL for independently validating the results of the named queries.

Each statement is named after its query and stored in the ``sql`` folder next to the query's module. It expects
the input tables as views. ``$name`` expands to the shared subquery ``plans/sql/shared/name.sql``.
"""

from pathlib import Path
from string import Template

from flowloom.schema import FEATURES, STANDARD_HEADERS, SUSPECT_FEATURES

_PACKAGE_DIR = Path(__file__).parent
_COLUMN_LISTS = {
    "features": ", ".join(FEATURES),
    "scaled_features": ", ".join(FEATURES[2:]),
    "suspect_names": str(SUSPECT_FEATURES),
    "standard_headers": f"(VALUES {', '.join(map(str, STANDARD_HEADERS.items()))}) standard(feature, column_name)",
}


def load_statements() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    fragments = {
        name: f"(\n{sql})" for name, sql in _read_sql_files("plans/sql/shared").items()
    } | _COLUMN_LISTS
    return {
        name: _expand_fragments(sql, fragments)
        for name, sql in _read_sql_files("*/sql").items()
    }


def _read_sql_files(folder: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob(f"{folder}/*.sql"))
    }


def _expand_fragments(sql: str, fragments: dict[str, str]) -> str:
    expanded = Template(sql).safe_substitute(fragments)
    return sql if expanded == sql else _expand_fragments(expanded, fragments)
