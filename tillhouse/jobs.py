"""Job registry for the CLI and schedulers.

A job is a public function whose first two parameters are ``spark`` and ``source``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.plans import (
    audit,
    customers,
    estimates,
    gold,
    identity,
    ingest,
    nightly,
    predictions,
    refresh,
    restatements,
    retention,
    sales,
    shipping,
    silver,
    upserts,
)
from tillhouse.streaming import items, matching, orders

Job = Callable[..., DataFrame]

MODULES = (
    refresh,
    nightly,
    ingest,
    audit,
    silver,
    gold,
    customers,
    sales,
    shipping,
    retention,
    upserts,
    restatements,
    estimates,
    identity,
    predictions,
    items,
    orders,
    matching,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default options, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
