"""Expressions and windows for accounting periods, encoded as YYYYMM integers."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last_day, lit, make_date, when

# The offset between a period and the same month of the next year.
ONE_YEAR = 100


def period_key(year: Column, month: Column) -> Column:
    """Build a YYYYMM key, clamping opening entries to January and closing entries to December."""
    return year * ONE_YEAR + when(month < 1, 1).when(month > 12, 12).otherwise(month)


def period_of_date(column: str) -> Column:
    """Convert a date to its YYYYMM period."""
    return F.year(column) * ONE_YEAR + F.month(column)


def period_year(column: str = "period_id") -> Column:
    """Extract the year from a period."""
    return expr(f"CAST({column} div 100 AS INT)")


def period_parts(column: str = "period_id") -> dict[str, Column]:
    """Extract the year, month and quarter code (YYYYQ) from a period.

    The model's quarter is ``month div 4 + 1``, which groups months 1-3, 4-7, 8-11 and 12. It is
    not the calendar quarter.
    """
    return {
        "period_year": period_year(column),
        "period_month": expr(f"{column} % 100"),
        "period_quarter": expr(
            f"CAST({column} div 100 * 10 + {column} % 100 div 4 + 1 AS INT)"
        ),
    }


def period_end(column: str = "period_id") -> Column:
    """Return the last day of a period, or null unless it is a valid month in years 1 to 9999."""
    year = period_year(column)
    month = col(column) % ONE_YEAR
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return when(is_valid, last_day(make_date(year, month, lit(1))))


def period_window(*partition_by: Column | str) -> WindowSpec:
    """Return a window ordered by period. With one row per period, partitions stay small."""
    return Window.partitionBy(*partition_by).orderBy(col("period_id").cast("long"))


def prior_year_value(column: str, *partition_by: str) -> Column:
    """Return ``column`` for the same month of the prior year, or 0 if it is missing or null."""
    prior_value = F.max(column).over(
        period_window(*partition_by).rangeBetween(-ONE_YEAR, -ONE_YEAR)
    )
    return coalesce(when(col("period_id").isNotNull(), prior_value), lit(0))


def year_to_date_window(*partition_by: str) -> WindowSpec:
    """Return a window from the start of the year through the current period."""
    return period_window(*partition_by, period_year())


def trailing_year_window(*partition_by: str) -> WindowSpec:
    """Return a rolling twelve-month window ending with the current period."""
    return period_window(*partition_by).rangeBetween(1 - ONE_YEAR, Window.currentRow)
