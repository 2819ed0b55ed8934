"""Query discovery. A query is a public function that takes a SparkSession and a fleet's data location."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "signals",
    "reliability",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Those with a `folder` parameter accept a lake or archive; others need an archive."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"millwright.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            queries |= {
                member.__name__: member
                for member in members
                if _is_query(member, module_info.name)
            }
    return queries


def _is_query(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] in (
        ["spark", "folder"],
        ["spark", "archive"],
    )
