"""Entry points for all jobs and reports. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a read-only directory of input tables (see `jobledger.sources.dataset`). Queries that
write use a new warehouse in the session's shared checkpoint directory, with the input tables
attached in place, and return the data they wrote. Time parameters default to fixed timestamps so
that results are reproducible.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobledger.queries import (
    history,
    ingest,
    learning,
    metrics,
    models,
    quality,
    streams,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, models, history, metrics, quality, streams, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
