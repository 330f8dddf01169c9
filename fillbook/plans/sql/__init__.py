"""DuckDB SQL reference implementations of the named queries, written for clarity rather than performance.

Each query is defined in a file of the same name. A file may select from other files, including the shared
CTEs in ``terms``, and may use ``@name(argument)`` to expand one of the macros below.
"""

import re
from importlib.resources import files

_NUMBER_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
_AMOUNT_SQL = f"try_cast(try_cast(if(regexp_full_match(§, '{_NUMBER_PATTERN}'), §, NULL) AS DECIMAL(38, 20)) AS DECIMAL(18, 8))"

_EXPRESSIONS = {
    "amount": f"{_AMOUNT_SQL}::DECIMAL(19, 8)",
    "epoch_time": f"make_timestamptz(if({_AMOUNT_SQL} >= 0, floor({_AMOUNT_SQL}::DECIMAL(28, 8) * 1000000), NULL)::BIGINT)",
    "iso_time": f"try_cast(if(regexp_full_match(§, '{_ISO_TIME_PATTERN}'), §, NULL) AS TIMESTAMPTZ)",
    "utc": "timezone('UTC', §)",
    "entry_date": "strftime(timezone('UTC', §), '%Y-%m-%dT%H:%M:%S')",
    "units": "((§)::DECIMAL(28, 8) * 100000000)::HUGEINT",
    "shown_price": "((§ // 1000 + (§ % 1000 + § // 1000 % 2 > 500)::INT)::DOUBLE / 1e5)",
    "text": "if(json_type(§) = 'VARCHAR', (§) ->> '$', NULL)",
    "number": "if(json_type(§) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast((§) ->> '$' AS DOUBLE), NULL)",
}

_QUERY_FILES = {
    file.name[:-4]: file
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}
_SQL_FILES = {
    **_QUERY_FILES,
    **{file.name[:-4]: file for file in (files(__name__) / "terms").iterdir()},
}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_QUERY_FILES)


def build_query_sql(name: str) -> str:
    """Build a single statement over the stored tables for a query or shared CTE, including its dependencies."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if source in _SQL_FILES and source not in ctes:
                add_cte(source)
        ctes[cte_name] = re.sub(
            r"@(\w+)\(([^()]*)\)",
            lambda match: _EXPRESSIONS[match[1]].replace("§", match[2]),
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
