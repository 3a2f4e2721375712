"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockline.queries import (
    analyses,
    evaluation,
    features,
    ingestion,
    kpis,
    models,
    reporting,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            warehouse,
            kpis,
            reporting,
            analyses,
            features,
            models,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
