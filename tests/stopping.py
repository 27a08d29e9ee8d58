"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(
    owner: object, name: str, call: int, *, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a function's nth call and assert the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
