"""Job entry points that read source tables from a directory, process them and return the result.

Every job has the signature ``job(spark, data_dir, ...)``. Jobs that write tables also accept ``out_dir``,
which defaults to a new directory in shared storage. Where possible, a ``<job>.sql`` file next to the job
provides an equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = (
    "build",
    "loading",
    "inventory",
    "trade",
    "reports",
    "quality",
    "demand",
    "carts",
    "streams",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in the given area, keyed by name."""
    return get_module_jobs(importlib.import_module(f"{__name__}.{area}.jobs"))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def load_sql(name: str) -> str | None:
    """Load ``<name>.sql``, inlining each ``{{other}}`` file as a subquery. Return None if it does not exist."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
