"""Null-safe change detection for postings: null equals null and differs from any other value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality. The result is never null."""
    return ~left.eqNullSafe(right)


def digest(text: Column) -> Column:
    """Hash the full text with SHA-256 to reduce shuffle size when it is only compared."""
    return F.unhex(F.sha2(text, 256))


def tracked_state() -> Column:
    """Pack the tracked columns into a compact struct for null-safe, field-by-field comparison."""
    return F.struct(
        "salary_min", "salary_max", digest(F.col("description")).alias("description")
    )
