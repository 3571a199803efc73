"""Reference SQL definitions of the queries.

Most queries have an adjacent `<name>.sql` file in DuckDB's dialect. It is written for clarity rather than
scale, and tests compare each Spark job against it. A first line such as `-- uses: a, b AS c` declares other
definitions that it reads as tables; an alias substitutes a definition for an input table.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with its dependencies inlined as common table expressions."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return sql
    ctes = []
    for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
        source, _, alias = dependency.strip().partition(" AS ")
        ctes.append(
            f"{alias or source} AS MATERIALIZED (\n{load_sql_definition(source)})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})\n"
