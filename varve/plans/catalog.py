"""Job discovery by name for the CLI and tests."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from varve import plans

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    module_names = [
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in vars(import_module(module_name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference query, if any. It may cover only the deterministic columns."""
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)
