"""Varve: a layered lakehouse for a social network, built on plain PySpark."""

from varve.session import build_session
from varve.sources.tables import read_table

__all__ = ["build_session", "read_table"]
__version__ = "0.1.0"
