"""Registry of jobs by name, used by schedulers and the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "plans.calendar",
    "plans.intake",
    "plans.rates",
    "plans.history",
    "plans.loads",
    "plans.reports",
    "plans.maintenance",
    "plans.monitoring",
    "plans.insights",
    "streaming",
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        import_module(f"fxledger.{package}.jobs") for package in _JOB_PACKAGES
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
