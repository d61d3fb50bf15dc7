"""Job registry. A job is a public function that takes `spark` and `data_dir` and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = {
    "plans.etl": (
        "deliveries",
        "validation",
        "accidents",
        "roads",
        "merge",
        "pipeline",
    ),
    "plans.warehouse": (
        "build",
        "intake",
        "map_update",
        "dimensions",
        "lookups",
        "integrity",
        "drift",
        "repair",
        "database",
    ),
    "plans.profiling": ("roads", "tags", "names", "accidents"),
    "plans.reports": ("accidents", "facts"),
    "plans.roads": ("matching", "network", "hotspots", "safety", "checks", "identity"),
    "plans.models": ("severity", "speed_limits", "road_risk", "forecast", "scenarios"),
    "streaming": ("consumer", "dashboard", "totals", "roads", "ingest", "warehouse"),
}


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in definition order."""
    registry = {}
    for package, module_names in _JOB_MODULES.items():
        for module in (
            importlib.import_module(f"kerbline.{package}.{name}")
            for name in module_names
        ):
            registry |= {
                name: member
                for name, member in vars(module).items()
                if _is_job(member, module.__name__)
            }
    return registry


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
