"""Built-in jobs that run on the tables in ``nearwise.sources.catalog``.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new directory under the session's checkpoint directory. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from nearwise.jobs import (
    categories,
    evaluation,
    features,
    indexing,
    loading,
    maintenance,
    related,
    retrieval,
    searches,
    serving,
    streams,
    summaries,
)

_JOB_MODULES = (
    serving,
    searches,
    retrieval,
    indexing,
    related,
    features,
    summaries,
    categories,
    evaluation,
    loading,
    maintenance,
    streams,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = collect_public_functions(*_JOB_MODULES)
