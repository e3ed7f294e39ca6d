"""Registry of job entry points by name, for the CLI and external schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

_PACKAGES = (
    "plans.ingest",
    "plans.enrich",
    "plans.reports",
    "plans.publish",
    "plans.matching",
    "plans.network",
    "plans.models",
    "streaming",
)


def discover_entry_points() -> dict[str, Callable]:
    """Return all public ``queries`` functions by name; each takes a session and a data directory."""
    modules = [import_module(f"tendermart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
