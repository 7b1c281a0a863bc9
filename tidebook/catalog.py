"""Discovery of the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tidebook import plans, streaming

Job = Callable[..., DataFrame]
_ENTRY_POINT_PREFIX = "run_"


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the ``run_<job>`` entry points in ``packages``, keyed by job name. Defaults to the ledger jobs."""
    jobs = {}
    for package in packages or (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.startswith(_ENTRY_POINT_PREFIX)
                    and function.__module__ == module.__name__
                ):
                    jobs[name.removeprefix(_ENTRY_POINT_PREFIX)] = function
    return jobs
