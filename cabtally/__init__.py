"""Cleaning, auditing and analytics for taxi-trip records on Apache Spark."""

from cabtally.rules import CleaningRules
from cabtally.sources.warehouse import Warehouse

__all__ = ["CleaningRules", "Warehouse"]
