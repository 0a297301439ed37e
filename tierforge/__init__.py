"""Metadata-driven raw, bronze and silver layers, and the analytics on top of them, for PySpark."""

from tierforge.session import build_session
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys, Table

__all__ = ["Keys", "Layer", "Table", "build_session"]
