"""Registry of the jobs available on the command line, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from barsieve.plans import (
    backtests,
    calendar,
    comovement,
    estimates,
    histories,
    ingest,
    inspection,
    loading,
    models,
    quality,
    screens,
    signals,
    single_rules,
    snapshots,
    strength,
    tuning,
    updates,
)
from barsieve.streaming import responses as response_streams
from barsieve.streaming import updates as update_streams

_MODULES = (
    loading,
    ingest,
    updates,
    calendar,
    quality,
    snapshots,
    histories,
    strength,
    signals,
    screens,
    single_rules,
    backtests,
    tuning,
    response_streams,
    update_streams,
    estimates,
    comovement,
    models,
    inspection,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions, except ``read_*``, whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)
