"""Build the reference SQL for each query, which the tests run in DuckDB.

Each ``.sql`` file in the package contains one brute-force SELECT and may use these macros:

- ``FROM other`` or ``JOIN other``, where ``other.sql`` exists, reads that file's result.
- ``{other given a, b}`` is the result of ``other`` with its CTEs ``a`` and ``b`` taken from the
  enclosing WITH clause, to reuse the same logic with different inputs or parameters.
- ``edit_distance(x, y)`` is the character-level edit distance between two lowercase columns.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_VARIANT_PATTERN = re.compile(r"\{(\w+) given ([\w, ]+)\}")
_EDIT_DISTANCE_PATTERN = re.compile(r"\bedit_distance\(([\w.]+), ([\w.]+)\)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _char_edit_distance_sql(call: re.Match[str]) -> str:
    """Expand the macro, mapping multibyte characters to unused ASCII since DuckDB counts bytes."""
    left, right = call.groups()
    combined = f"{left} || {right}"
    non_ascii_matches = rf"regexp_extract_all({combined}, '[^\x00-\x7f]')"
    multibyte_chars = (
        f"array_to_string(list_sort(list_distinct({non_ascii_matches})), '')"
    )
    unused_ascii = "array_to_string([chr(code::INT) FOR code IN range(65, 91) || range(14, 32)], '')"
    translated = (
        f"translate({col}, {multibyte_chars}, {unused_ascii})" for col in (left, right)
    )
    return (
        f"(CASE WHEN strlen({combined}) = length({combined}) THEN levenshtein({left}, {right})"
        f" ELSE levenshtein({', '.join(translated)}) END)::INT"
    )


def has_statement(name: str) -> bool:
    """Return whether a ``.sql`` file exists for ``name``."""
    return name in _load_sql_files()


def build_statement(name: str, outer_ctes: frozenset[str] = frozenset()) -> str:
    """Build the SQL for ``name`` with dependencies as CTEs, leaving ``outer_ctes`` undefined."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_files()[cte_name]
        for table in _TABLE_PATTERN.findall(sql):
            if has_statement(table) and table not in outer_ctes and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _VARIANT_PATTERN.sub(
            lambda match: f"({build_statement(match[1], frozenset(match[2].split(', ')))})",
            _EDIT_DISTANCE_PATTERN.sub(_char_edit_distance_sql, sql),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
