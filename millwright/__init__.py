"""Millwright: a bronze, silver and gold data lake for factory machine telemetry, built on PySpark."""

from millwright.fleet import Fleet
from millwright.session import build_session
from millwright.settings import Limits
from millwright.sources.lake import Lake, PlainLake

__all__ = ["Fleet", "Lake", "Limits", "PlainLake", "build_session"]
