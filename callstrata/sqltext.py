"""Independent reference implementations of the queries, written in DuckDB SQL over the input feeds.

Each package has one file per result in its ``sql`` directory, and the tests compare the Spark output against them.
In a file, ``$name`` references the named statement as a CTE. ``${name}`` inlines it as a subquery, so that it
picks up any feed the file has redefined.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load the named SQL statement with all its dependencies resolved."""
    ctes: dict[str, str] = {}

    def register_cte(match: re.Match) -> str:
        if match[1] not in ctes:
            ctes[match[1]] = render_template(match[1])
        return match[1]

    def render_template(statement_name: str) -> str:
        sql = re.sub(
            r"\$(\w+)",
            register_cte,
            _SQL_FILES[statement_name].read_text(encoding="utf-8"),
        )
        return re.sub(r"\$\{(\w+)\}", lambda match: f"({load_sql(match[1])})", sql)

    statement = render_template(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
