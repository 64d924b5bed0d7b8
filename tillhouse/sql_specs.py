"""Reference implementations of the queries in plain DuckDB SQL.

Each package has one ``sql/<name>.sql`` file per result. The statements are not optimized for scale, share no
logic with the Spark code, and provide the expected results for tests. A statement may reference another by
name, and may use the ``$name(column)`` macros below.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "missing": "coalesce(lower(trim(@, ' ')) IN ('', 'nan'), true)",
    "integer": r"try_cast(regexp_extract(@, '^ *([+-]?\d+) *$', 1) AS BIGINT)",
    "price": r"try_cast(regexp_extract(@, '^ *([+-]?\d+)( |$)', 1) AS BIGINT)",
    "time": (
        r"try_strptime(regexp_extract(@, '^ *((\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4})"
        r"( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)?) *$', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d',"
        r" '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%m-%d-%Y %H:%M:%S', '%m-%d-%Y %H:%M', '%m-%d-%Y'])"
    ),
    "country": """coalesce(MAP {
        'ci': 'Côte d''Ivoire', 'cote d''ivoire': 'Côte d''Ivoire', 'côte d''ivoire': 'Côte d''Ivoire',
        'sn': 'Sénégal', 'senegal': 'Sénégal', 'sénégal': 'Sénégal',
        'fr': 'France', 'france': 'France', 'ml': 'Mali', 'mali': 'Mali'
    }[lower(trim(@, ' '))], trim(@, ' '))""",
    "metrics": """CAST(sum(line_amount) AS BIGINT) AS gross_revenue,
        CAST(sum(line_amount) FILTER (@) AS BIGINT) AS governed_revenue,
        CAST(sum(line_margin) FILTER (@) AS BIGINT) AS governed_margin,
        count(DISTINCT order_id) FILTER (@) AS governed_orders,
        governed_margin / nullif(governed_revenue, 0) AS margin_rate,
        governed_revenue / nullif(governed_orders, 0) AS average_order_value""",
    "hashed": "coalesce(CAST(@ AS VARCHAR), '_dbt_utils_surrogate_key_null_')",
}


def names() -> set[str]:
    return set(_load_sql_sources())


def statement(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a self-contained query over the feed tables and any derived tables in ``existing_tables``."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_sources()[cte]})"
        for cte in _resolve_dependencies(name, existing_tables)
    )
    return expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def expand_macros(sql: str) -> str:
    """Expand the ``$name(column)`` macros in ``sql``."""
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        sql,
    )


def _resolve_dependencies(name: str, existing_tables: Collection[str]) -> list[str]:
    table_refs = re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_sources()[name])
    dependencies = [
        cte
        for table in table_refs
        if table in _load_sql_sources() and table not in existing_tables
        for cte in _resolve_dependencies(table, existing_tables)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
