"""Discovery of batch jobs and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from clipyard.plans import (
    flights,
    learning,
    likes,
    people,
    quality,
    shop,
    social,
    video,
)

Job = Callable[..., DataFrame]


def batch_jobs() -> dict[str, Job]:
    """Return all batch jobs, keyed by name."""
    packages = (video, likes, people, social, shop, flights, quality, learning)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default options, or None if it has none.

    The query is stored in the job package's ``sql`` directory and references raw tables by name.
    """
    path = (
        Path(inspect.getfile(inspect.unwrap(job))).with_name("sql")
        / f"{job.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
