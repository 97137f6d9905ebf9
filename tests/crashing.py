"""Fault injection for crash recovery tests."""

from contextlib import contextmanager
from unittest.mock import patch


@contextmanager
def crash_after(target_class: type, method_name: str):
    """Patch a method to raise after it completes, before a streaming query can commit the micro-batch."""
    original = getattr(target_class, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with patch.object(target_class, method_name, call_then_raise):
        yield
