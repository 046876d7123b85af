"""Every named query by its name. Each takes a session and the folder of the input tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "reports",
    "operators",
    "quality",
    "insights",
    "sketches",
    "models",
    "streaming",
)


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the ``queries`` module of the given packages, or of all."""
    modules = [
        import_module(f"hellometer.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
