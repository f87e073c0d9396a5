"""Registry of built-in queries. Each takes a session and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmood.models import queries as models
from reelmood.operators import queries as operators
from reelmood.plans import queries as plans
from reelmood.quality import queries as quality
from reelmood.sources import queries as sources
from reelmood.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the registered `queries` modules, keyed by name."""
    return {
        name: function
        for module in (plans, sources, operators, quality, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
