"""Named queries, each of which applies a job or an operator to a directory of tables.

All take `(spark, data_dir)` and return a DataFrame. Queries that write files also accept an `output`
directory, which defaults to the session's scratch space.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in this package's modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    )
    return {
        name: query
        for module in map(importlib.import_module, module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
