"""Discover jobs by name, for the CLI and for tools that run every job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfit.plans import (
    classic_models,
    cleaning,
    comparisons,
    diagnostics,
    effects,
    estimates,
    experiments,
    learning,
    loading,
    over_time,
    profiles,
    serving,
    splits,
    streams,
    tuning,
)

MODULES = (
    comparisons,
    loading,
    cleaning,
    splits,
    profiles,
    effects,
    classic_models,
    tuning,
    experiments,
    diagnostics,
    serving,
    over_time,
    learning,
    estimates,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Jobs are the public functions defined in ``MODULES``."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
