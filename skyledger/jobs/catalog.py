"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from skyledger import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's other modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
        if not info.ispkg
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name != __name__ and not name.startswith("_")
    }
