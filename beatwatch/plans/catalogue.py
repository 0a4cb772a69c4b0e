"""Registry of all archive jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatwatch.plans import (
    evaluation,
    ingestion,
    monitoring,
    preparation,
    profiling,
    scoring,
    serving,
    system,
    training,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        system,
        ingestion,
        preparation,
        profiling,
        scoring,
        evaluation,
        training,
        serving,
        monitoring,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
