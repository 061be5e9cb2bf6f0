"""Salary expressions over the `salary_min` and `salary_max` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JUNIOR, MID_LEVEL, SENIOR = LEVELS = ("Junior", "Mid-Level", "Senior")

# Minimum salary_max, in dollars per year, for the mid-level and senior experience levels.
MID_LEVEL_MIN_SALARY = 120_000
SENIOR_MIN_SALARY = 150_000

# A midpoint below this threshold is an hourly rate or a placeholder, not an annual salary.
MIN_ANNUAL_PAY = 10_000


def has_salary(prefix: str = "") -> Column:
    """Check that both bounds are non-null. Zero, negative and inverted ranges are accepted."""
    return (
        F.col(f"{prefix}salary_min").isNotNull()
        & F.col(f"{prefix}salary_max").isNotNull()
    )


def midpoint(prefix: str = "") -> Column:
    """Return the unrounded midpoint of the salary range."""
    return (F.col(f"{prefix}salary_min") + F.col(f"{prefix}salary_max")) / 2


def pay_range() -> Column:
    return F.col("salary_max") - F.col("salary_min")


def round_to_dollars(amount: Column) -> Column:
    """Round to whole dollars, with ties rounded away from zero."""
    return F.round(amount, 0)


def experience_level() -> Column:
    """Infer the experience level from `salary_max`."""
    salary_max = F.col("salary_max")
    return (
        F.when(salary_max >= SENIOR_MIN_SALARY, SENIOR)
        .when(salary_max >= MID_LEVEL_MIN_SALARY, MID_LEVEL)
        .otherwise(JUNIOR)
    )
