"""Independent reference implementations of the jobs, in plain DuckDB SQL over the input tables.

Each job's reference query is ``sql/<job>.sql`` in its package. The queries favor clarity over speed, and the tests
compare job output against them. They may use the shared CTEs in ``specs.sql`` and the macros below.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SPACE = r"[\t-\r\x{85}\pZ]"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Each macro takes column names, which are substituted for $1, $2, ...
SQL_MACROS = {
    "strip": f"regexp_replace($1, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "match_key": (
        f"trim(regexp_replace(strip_accents(upper(replace(coalesce($1, ''), 'ß', 'ss'))), '{_SPACE}+', ' ', 'g'))"
    ),
    "zone_of": r"nullif(regexp_extract($1, '^0*([1-9][0-9]*|0)(\.0+)?$', 1), '')",
    "coordinate_of": (
        "nullif(nullif(TRY_CAST(regexp_extract(regexp_replace($1, ',', '.'), "
        f"'^{_SPACE}*({_DECIMAL})', 1) AS DOUBLE), 'inf'), '-inf')"
    ),
    "finite": "CASE WHEN isfinite($1) THEN $1 END",
    "unless_nan": "CASE WHEN NOT isnan($1) THEN $1 END",
    "total": "CAST(coalesce(sum($1), 0) AS BIGINT)",
    "metres_between": (
        "CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians($2.latitude - $1.latitude) / 2), 2) "
        "+ cos(radians($1.latitude)) * cos(radians($2.latitude)) "
        "* pow(sin(radians($2.longitude - $1.longitude) / 2), 2))))) AS INTEGER)"
    ),
}


def load_statements() -> dict[str, str]:
    """Return the fully expanded reference query of each job that has one, keyed by job name."""
    return {
        path.stem: expand(path.read_text("utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def expand(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on and expand all macros."""
    required_ctes = []
    for cte in reversed(
        (_PACKAGE / "specs.sql").read_text("utf-8").strip().split("\n\n")
    ):
        name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if any(
            re.search(rf"\b(FROM|JOIN) {name}\b", sql)
            for sql in (statement, *required_ctes)
        ):
            required_ctes.insert(0, cte)
    if required_ctes:
        statement = (
            "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
        )
    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([\w., ]+)\)", _expand_macro, statement
    )


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$([12])",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        SQL_MACROS[call[1]],
    )
