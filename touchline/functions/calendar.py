"""Derive calendar periods from timezone-naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_MONTH_OF_SEASON = 7


def season(timestamp: str) -> Column:
    """Return the season's start year. A season runs from July to June."""
    return F.expr(
        f"year({timestamp}) - int(month({timestamp}) < {FIRST_MONTH_OF_SEASON})"
    )


def day_label(timestamp: str) -> Column:
    return F.expr(f"coalesce(string(date({timestamp})), 'unknown')")


def month_label(timestamp: str) -> Column:
    return F.substring_index(day_label(timestamp), "-", 2)


def year_label(timestamp: str) -> Column:
    return F.expr(f"coalesce(string(year({timestamp})), 'unknown')")
