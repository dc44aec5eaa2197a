"""Slowly changing dimensions, Types 1 to 4, on PySpark."""

from chronodim.sources.store import Store
from chronodim.spec import DimSpec, Remembered

__all__ = ["DimSpec", "Remembered", "Store"]
