"""Discovery of named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "linemill.plans.words",
    "linemill.plans.files",
    "linemill.plans.searches",
    "linemill.plans.orders",
    "linemill.plans.ratings",
    "linemill.plans.staff",
    "linemill.plans.scores",
    "linemill.plans.carts",
    "linemill.streaming",
)


class NamedQuery(NamedTuple):
    """A query function of ``(spark, data_dir)`` and its DuckDB SQL equivalent, if there is one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return all queries, keyed by name."""
    registry = {}
    for package in _PACKAGES:
        queries = import_module(f"{package}.queries")
        sql = import_module(f"{package}.sql")
        for name, member in vars(queries).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == queries.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = NamedQuery(member, getattr(sql, name.upper(), None))
    return registry
