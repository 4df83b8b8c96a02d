"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

The statements in ``sql/`` are brute-force, written for clarity, and share no logic with the
Spark code. The tests compare each query with its statement. A statement declares its
dependencies in a ``-- uses:`` line, and may call the macros defined here.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([^()@]*)\)")

# DuckDB lowercases character by character, so the Greek final sigma and the dotted capital I are handled first.
_LOWERCASE_TEMPLATE = r"""lower(regexp_replace(
    replace({0}, 'İ', 'i' || chr(775)), '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g'))"""
# Macros are called as @name(a, b); arguments must not contain commas or parentheses.
_MACROS = {
    "km": """(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({1}.lat - {0}.lat) / 2), 2)
        + cos(radians({0}.lat)) * cos(radians({1}.lat))
        * pow(sin(radians({1}.lon - {0}.lon) / 2), 2)))))""",
    "bearing": """atan2(sin(radians({1}.lon - {0}.lon)) * cos(radians({1}.lat)), sin(radians({1}.lat - {0}.lat))
        + 2 * sin(radians({0}.lat)) * cos(radians({1}.lat)) * pow(sin(radians({1}.lon - {0}.lon) / 2), 2))""",
    "lowered": _LOWERCASE_TEMPLATE,
    "folded": rf"trim(regexp_replace(strip_accents({_LOWERCASE_TEMPLATE}), '[^\pL\pN]+', ' ', 'g'))",
    "rounded": "printf('%.{1}f', ({0})::DOUBLE)::DOUBLE",
    "json": "(CASE WHEN json_valid({0}) THEN {0} END)::JSON",
    "member": "(CASE WHEN json_type({0}, '$.{1}') SIMILAR TO '{2}' THEN {0} ->> '$.{1}' END)",
    "stripped": r"regexp_replace({0}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')",
}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies and macros expanded."""
    return expand_sql(_read_sql_file(name))


def expand_sql(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as CTEs, and expand all macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                collect_dependencies(_read_sql_file(name))
                dependencies[name] = _read_sql_file(name)

    collect_dependencies(statement)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
        )
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(*map(str.strip, match[2].split(","))),
        statement,
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
