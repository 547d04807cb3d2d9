"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from hazecast import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function with a ``spark`` parameter and a ``DataFrame`` return annotation.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name, excluding imported ones."""
    jobs = filter(_is_job, vars(module).values())
    return {job.__name__: job for job in jobs if job.__module__ == module.__name__}


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return "spark" in signature.parameters and signature.return_annotation is DataFrame
