"""Job discovery. Jobs are the public functions in each package's `jobs` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "staging",
    "marts",
    "audit",
    "sourcing",
    "quality",
    "semantic",
    "feed",
    "streaming",
    "learning",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a SparkSession and a directory of Parquet sources."""
    modules = [import_module(f"outlay.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
