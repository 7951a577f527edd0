"""Failure injection helpers that interrupt a job at a chosen step."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping_after(monkeypatch, owner, name):
    """Inject an OSError after the first call to `owner.name` and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count()

    def call_then_fail(*args):
        if next(call_counter) == 0:
            original(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, name, call_then_fail)
        yield


@contextmanager
def stopping_before(monkeypatch, owner, name):
    """Inject an OSError instead of running `owner.name` and assert the block raises it."""
    with monkeypatch.context() as patch:
        patch.setattr(owner, name, lambda *args: None)
        with stopping_after(monkeypatch, owner, name):
            yield
