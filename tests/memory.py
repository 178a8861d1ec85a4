"""Helpers for measuring memory allocation."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    """Call ``func`` and return its result and the peak bytes allocated for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
