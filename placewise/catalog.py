"""Discovery of the queries and jobs that run on a data directory."""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from placewise import plans


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``placewise.plans`` and ``placewise.streaming.jobs``, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "placewise.plans.")
    ]
    return discover_jobs(
        *map(importlib.import_module, [*names, "placewise.streaming.jobs"])
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_equivalent_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's equivalent DuckDB SQL from its sibling ``*_sql`` module, or None."""
    sql_module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job.__name__.upper(), None)
