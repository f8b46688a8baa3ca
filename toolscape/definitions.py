"""Reference SQL for the queries, in DuckDB's dialect.

Each query with an exactly defined result has a file of the same name in the ``sql`` directory next to
its module. The SQL specifies the expected result and is not written to scale. Tests check that both
versions return the same rows. ``${name}`` expands to the common table expression in ``views/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "views"


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """Load a query's reference SQL as a single statement over the input tables, with views expanded."""
    return _expand_views(get_sql_path(query))


def _expand_views(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: _expand_views(_VIEWS_DIR / f"{match[1]}.sql"), sql
    )
