"""Reference SQL definitions of the queries, in the DuckDB dialect.

They are stored in each package's `sql` directory, reference the upstream tables by name, and
favour clarity and correctness over performance. The tests compare the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(query_name: str) -> bool:
    """Return whether a query has reference SQL. Estimates, models and most graph algorithms can't have any."""
    return query_name in _SQL_FILES


def load_definition(query_name: str) -> str:
    """Load a query's SQL definition with all query references expanded."""
    return expand_query_refs(_SQL_FILES[query_name].read_text(encoding="utf-8"))


def expand_query_refs(sql: str) -> str:
    """Replace each `${name}` placeholder with that query's SQL as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
