"""Fault injection helper that fails a job at a specific write."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, method: str, call: int = 1, *, after: bool = False):
    """Inject a failure before or after the nth ``owner.method`` call and assert the block raises."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("planned stop")

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="planned stop"):
            yield
