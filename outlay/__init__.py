"""Expense analytics on Spark: a medallion pipeline from raw reports to cleaned records and spend summaries."""

from outlay.config import LakeConfig
from outlay.sources.lake import Lake

__all__ = ["Lake", "LakeConfig"]
