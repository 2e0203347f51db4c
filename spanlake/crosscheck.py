"""Reference DuckDB SQL used to verify the results of the Spark queries.

Each query's reference SQL is in `sql/<query>.sql` in its package. For queries with unspecified or approximate
values, `sql/partial` covers the deterministic part. Any statement may select from the shared relations in
`spanlake/sql` and use the `instant(text)` macro to parse a timestamp string.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent

_PARSE_TIMESTAMP_SQL = r"""(CASE WHEN regexp_full_match(TEXT,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
    THEN try_cast(regexp_replace(TEXT, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - coalesce(
        try_cast(ltrim(regexp_extract(TEXT, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
        INTERVAL 0 HOUR) END)"""


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have complete reference SQL."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def statement(name: str) -> str:
    """Load the named SQL statement, prepending the shared relations it depends on as CTEs."""
    (path,) = _ROOT.rglob(f"{name}.sql")
    ctes = {}

    def collect_ctes(query_sql: str) -> str:
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", query_sql):
            relation_path = _ROOT / "sql" / f"{relation}.sql"
            if relation not in ctes and relation_path.exists():
                definition = collect_ctes(relation_path.read_text())
                ctes[relation] = f"{relation} AS (\n{definition})"
        return query_sql

    sql = collect_ctes(path.read_text())
    if ctes:
        sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
    return re.sub(
        r"\binstant\(([\w.]+)\)",
        lambda match: _PARSE_TIMESTAMP_SQL.replace("TEXT", match[1]),
        sql,
    )
