"""Finding the named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "streaming",
    "sources",
    "cleaning",
    "star",
    "vault",
    "metrics",
    "segments",
    "quality",
    "profiling",
    "graph",
    "learning",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Each query by name. All take a session and a feed folder."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
