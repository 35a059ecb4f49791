"""Discovery of runnable jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from millgauge import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``, excluding readers."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_job_signature
                    and not name.startswith(("_", "read_"))
                    and func.__module__ == module_info.name
                ):
                    jobs[name] = func
    return jobs
