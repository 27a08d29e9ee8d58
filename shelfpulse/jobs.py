"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfpulse import streaming
from shelfpulse.plans import (
    accounts,
    audience,
    catalog,
    content,
    downloads,
    loading,
    models,
    quality,
    reports,
    search,
)

SUBJECTS = (
    reports,
    catalog,
    quality,
    loading,
    content,
    downloads,
    search,
    audience,
    accounts,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in SUBJECTS for name in module.__all__
}
