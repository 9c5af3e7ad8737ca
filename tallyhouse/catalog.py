"""Job discovery. Jobs are the public functions in the `plans` modules and `streaming.jobs`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: member
        for module in map(
            importlib.import_module, [*module_names, "tallyhouse.streaming.jobs"]
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
