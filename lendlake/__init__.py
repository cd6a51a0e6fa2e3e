"""A lending and payments warehouse on Spark: batch loads, streaming, reports and models."""

from lendlake.runtime import build_session
from lendlake.sources.warehouse import Warehouse, open_warehouse

__all__ = ["Warehouse", "build_session", "open_warehouse"]
