"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from spreadline.plans import (
    collection,
    detection,
    history,
    market,
    replays,
    serving,
    storage,
)

_SQL_DIR = files("spreadline.plans") / "sql"


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            detection,
            storage,
            serving,
            history,
            market,
            replays,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load each query's DuckDB SQL, if any. The SQL reads views named after the archive's tables."""
    return {
        name: render_sql_statement(name)
        for name in get_queries()
        if (_SQL_DIR / f"{name}.sql").is_file()
    }


def render_sql_statement(name: str) -> str:
    """Return a statement's SQL, with each `{{other}}` replaced by that statement in parentheses."""
    template = _SQL_DIR.joinpath(*f"{name}.sql".split("/")).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{render_sql_statement(match[1])})",
        template,
    )
