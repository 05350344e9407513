"""Registry of plans and their reference SQL queries.

The files in ``sql/`` are DuckDB queries over the input tables. They define each plan's expected
output and are written for clarity rather than scale. The tests compare the Spark results against
them.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from vitrine.plans import (
    collecting,
    listings,
    loading,
    marts,
    models,
    products,
    steps,
    streams,
)

_MODULES = (collecting, loading, marts, listings, products, models, streams, steps)
_SQL = files(__package__) / "sql"


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_of(plan_name: str) -> str | None:
    """Return a plan's reference query with its shared CTEs, or None if it has no SQL equivalent."""
    file = _SQL / f"{plan_name}.sql"
    return with_shared_tables(file.read_text("utf-8")) if file.is_file() else None


def with_shared_tables(query: str) -> str:
    """Prepend the ``sql/shared`` tables that ``query`` references as CTEs, in dependency order."""
    cte_files = {
        file.name.removesuffix(".sql"): file for file in (_SQL / "shared").iterdir()
    }
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in cte_files and name not in ctes:
                definition = cte_files[name].read_text("utf-8")
                add_dependencies(definition)
                ctes[name] = definition

    add_dependencies(query)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)" if ctes else query
