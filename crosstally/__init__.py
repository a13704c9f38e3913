"""Reconcile tables, refine raw sheets and track schema drift on Apache Spark."""

from crosstally.errors import Refused
from crosstally.operators.compare import compare
from crosstally.plans.analysis import Analysis, Comparison
from crosstally.plans.pairs import named_pair
from crosstally.session import build_session
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.warehouse import Warehouse

__all__ = [
    "Analysis",
    "Comparison",
    "ParquetFolder",
    "Refused",
    "Warehouse",
    "build_session",
    "compare",
    "named_pair",
]
