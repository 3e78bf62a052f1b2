"""DuckDB SQL versions of the queries, used to cross-check results against a second engine.

Each `.sql` file is stored next to its query and favours readability over speed. It reads the raw tables through views
of the same names, and may use the common table expressions (CTEs) in `parsed_rows.sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_NUMBER_SQL_TEMPLATE = (
    r"CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') "
    r"THEN TRY_CAST(regexp_replace({0}, '[\s\v]', '', 'g') AS DECIMAL(28, 6)) END"
)


def load_query_sql(query: Callable) -> str:
    """Load the `.sql` file named after the query and expand it into a complete statement."""
    package = query.__module__.rpartition(".")[0]
    return expand_sql(
        files(package).joinpath(f"{query.__name__}.sql").read_text(encoding="utf-8")
    )


def expand_sql(query: str) -> str:
    """Prepend the shared CTEs to a query and expand the `NUMBER(column)` macros in both."""
    shared_ctes = (
        files(__package__).joinpath("parsed_rows.sql").read_text(encoding="utf-8")
    )
    statement = f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"
    return re.sub(
        r"\bNUMBER\((\w+)\)",
        lambda match: _NUMBER_SQL_TEMPLATE.format(match[1]),
        statement,
    )
