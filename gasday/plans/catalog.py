"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gasday.plans import audits, loading, marts, modelling, reporting, streams


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions that require only `spark` and `data_dir`, keyed by name."""
    return {
        name: query
        for module in (loading, marts, reporting, audits, modelling, streams)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(query) == ["spark", "data_dir"]
    }


def _get_required_parameters(query: Callable[..., DataFrame]) -> list[str]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
