"""Discovery of jobs, reports and models by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ridetally import models, plans, reports, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming, reports, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
