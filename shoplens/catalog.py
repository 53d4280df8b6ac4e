"""Registry of the jobs that run on a folder of raw tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_MODULES = (
    "plans.studies",
    "plans.loads",
    "plans.merges",
    "plans.daily_sales",
    "plans.history",
    "plans.experiments",
    "plans.erasure",
    "operators.prepare.queries",
    "operators.quality.queries",
    "operators.behaviour.queries",
    "operators.attribution.queries",
    "operators.baskets.queries",
    "operators.retention.queries",
    "operators.customers.queries",
    "operators.sales.queries",
    "operators.stagnation.queries",
    "operators.promotions.queries",
    "streaming.queries",
    "models.queries",
)


def _has_job_signature(func: Job) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "folder"]


def get_jobs() -> dict[str, Job]:
    """Return all shop analytics jobs, keyed by name."""
    return discover_jobs(*[import_module(f"{__package__}.{name}") for name in _MODULES])


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions whose required parameters are ``spark`` and ``folder``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and _has_job_signature(func)
        and not name.startswith("_")
    }
