"""Strict parsing of exported string fields. Every function returns null for invalid input.

Spark's casts alone are too lenient for an import: they accept ``2022`` or ``2022-01-05 noon`` as
dates and ignore control characters around numbers. Each cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from tallyworks.functions.amounts import AMOUNT

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_YEAR = r"\A *\+?0*[1-9][0-9]{0,3} *\z"
_PLAIN_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+) *\z"
_SCIENTIFIC_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+ *\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_integer(column: str) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, allowing surrounding spaces."""
    text = col(column)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_year(column: str) -> Column:
    """Parse a year from 1 to 9999."""
    text = col(column)
    return when(text.rlike(_YEAR), text.try_cast("int"))


def parse_amount(column: str) -> Column:
    """Parse a decimal that fits ``AMOUNT``, rounding to cents half away from zero."""
    text = col(column)
    amount = text.try_cast(AMOUNT)
    # The decimal cast fully expands exponents, so handle extreme magnitudes before casting.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-3, lit(0).cast(AMOUNT)).when(
        magnitude < 1e14, amount
    )
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific
    )


def parse_date(column: str) -> Column:
    """Parse a valid year-month-day date; zero-padding is optional for month and day."""
    text = col(column)
    return when(text.rlike(_DATE), text.try_cast("date"))


def blank_to_null(column: str) -> Column:
    """Convert empty strings in an optional field to null."""
    return nullif(col(column), lit(""))
