"""Registry of jobs and their equivalent SQL queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from panelcast import plans, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming)
_JOB_PARAMETERS = ["spark", "data_dir", "settings"]


def jobs() -> dict[str, Job]:
    """Find all ``plans`` and ``streaming`` functions that take ``(spark, data_dir, settings)``."""
    return {
        name: function
        for package in _PACKAGES
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def equivalent_sql() -> dict[str, str]:
    """Return DuckDB queries that produce the same rows as the jobs, keyed by job name.

    The queries assume default settings and one view per input table.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in sorted((resources.files(package) / "sql").iterdir(), key=str)
        if file.name.endswith(".sql")
    }
