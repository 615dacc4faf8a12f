"""Outlay: procurement-spend analytics on Apache Spark."""

from outlay.plans.warehouse import Warehouse, Workspace
from outlay.session import build_session

__all__ = ["Warehouse", "Workspace", "build_session"]
