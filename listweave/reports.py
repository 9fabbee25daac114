"""Discover jobs and reports so the CLI can look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from listweave import plans, streaming

Report = Callable[..., DataFrame]


def _is_report(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "tables_dir"] and signature.return_annotation is DataFrame
    )


def all_reports() -> dict[str, Report]:
    """Return the public ``(spark, tables_dir)`` reports in ``plans`` and ``streaming`` by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_report(function)
    }
