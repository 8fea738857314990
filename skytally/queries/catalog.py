"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skytally.queries import (
    accuracy,
    health,
    ingestion,
    predictions,
    reports,
    streams,
    weather,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            weather,
            accuracy,
            health,
            reports,
            ingestion,
            streams,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
