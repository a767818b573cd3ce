"""DuckDB reference queries that tests use to cross-check job results.

Each ``.sql`` file holds one SELECT and is named after its result. It may query the raw tables,
reference other files by name, and call ``instant(text)`` to parse a timestamp. No job runs this SQL.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TIMESTAMP_SQL = r"""CASE WHEN trim({0}, ' ') NOT LIKE '0000%' AND regexp_full_match(trim({0}, ' '),
    '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?' ||
    '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
THEN try_cast(regexp_replace(trim({0}, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract({0}, '[+-]\d\d:\d\d'), '+') || ':00' AS INTERVAL),
               INTERVAL 0 HOUR) END"""


def load_cross_check_queries() -> dict[str, str]:
    """Return a self-contained reference query for each job that has one, keyed by job name."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
        dependencies = [
            dep
            for source in sources
            if source in sql_by_name
            for dep in resolve_dependencies(source)
        ]
        return list(dict.fromkeys([*dependencies, name]))

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        expanded_ctes = re.sub(
            r"\binstant\(([\w.]+)\)", lambda m: _TIMESTAMP_SQL.format(m[1]), ctes
        )
        return f"WITH {expanded_ctes}\nSELECT * FROM {name}"

    return {
        path.stem: build_query(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
