"""Job discovery. A job is a public function whose first parameters are ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("tablemend.plans", "tablemend.streaming", "tablemend.learning")

_REQUIRED_PARAMETERS = (["spark", "data_dir"], ["spark", "data_dir", "other_dir"])


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the jobs defined in all modules of ``packages``, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function
                for name, function in functions
                if _is_job(function, module.name)
            }
    return jobs


def _is_job(function: Callable, module_name: str) -> bool:
    if function.__module__ != module_name or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required in _REQUIRED_PARAMETERS and signature.return_annotation == "DataFrame"
    )
