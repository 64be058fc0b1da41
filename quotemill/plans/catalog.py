"""Registry of predefined queries by name, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import analysis, leaderboards, loading, network, relations, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (loading, leaderboards, analysis, streams, network, relations)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL; sampled and approximate queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL used to test the query.

    The SQL runs against the input tables and is written for clarity. Each ``{other}`` placeholder
    is expanded recursively into a subquery containing the statement in ``other.sql``.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
