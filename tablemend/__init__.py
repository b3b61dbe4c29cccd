"""Audit and repair the integrity of related tables with Spark."""

from tablemend.dataset import Dataset

__all__ = ["Dataset"]
__version__ = "0.1.0"
