"""Keeps the caller's columns apart from those an operator adds for itself."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def setting_aside_others(*used: str) -> Callable:
    """For functions from a table to the same table with rows or columns changed.

    All columns but the ``used`` ones have other names inside the function, so that they may
    be called anything outside.
    """
    def wrap(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(function)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            inside = {name: f"other_{i}" for i, name in enumerate(docs.columns) if name not in used}
            return function(docs.withColumnsRenamed(inside), *args, **options).withColumnsRenamed({new: old for old, new in inside.items()})

        return run

    return wrap
