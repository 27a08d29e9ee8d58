"""Reference SQL that specifies each job's expected output.

The statements use the DuckDB dialect and are written for clarity, not for scale. They serve as
documentation and as an independent implementation that the tests compare the jobs against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("shared_definitions.sql")


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL with the shared definitions, or ``None`` if it has no SQL."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return with_definitions(path.read_text()) if path.exists() else None


def with_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to make a query self-contained."""
    return f"{_DEFINITIONS_PATH.read_text()}\nSELECT * FROM (\n{query}\n)"
