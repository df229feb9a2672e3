"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from tallyard import plans


@cache
def all_jobs() -> dict[str, Callable]:
    """Return the jobs from every module in this package, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in discover_jobs(importlib.import_module(info.name)).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public `(spark, data_dir)` functions defined in `module`, excluding `read_...` helpers."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith(("_", "read_"))
        and inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
