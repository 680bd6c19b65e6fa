"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from crashsift.plans import (
    areas,
    cleaning,
    clustering,
    description,
    evaluation,
    features,
    places,
    quality,
    saved_classifiers,
    saved_clusters,
    training,
    uploads,
)
from crashsift.streaming import jobs as streams

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    uploads,
    cleaning,
    quality,
    description,
    places,
    areas,
    features,
    clustering,
    saved_clusters,
    saved_classifiers,
    training,
    evaluation,
    streams,
)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` as jobs, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
