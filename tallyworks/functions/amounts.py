"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    format_string,
    greatest,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(15, 2)
NET = DecimalType(16, 2)
TOTAL = DecimalType(26, 2)
KPI_VALUE = DecimalType(15, 4)

_KPI_LIMIT = 10**11


def split_debit_credit(amount: Column) -> dict[str, Column]:
    """Split an amount into a debit if positive or a credit if negative; the other side is 0."""
    zero = lit(0).cast(AMOUNT)
    return {"debit": greatest(amount, zero), "credit": greatest(-amount, zero)}


def signed_measures() -> dict[str, Column]:
    """Return both differences of ``debit`` and ``credit``, and their sum as ``balance``."""
    return {
        "credit_debit": expr("credit - debit"),
        "debit_credit": expr("debit - credit"),
        "balance": expr("debit + credit"),
    }


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null ``amount`` with 0 and cast the result to ``TOTAL``."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, defaulting to 0 if there are none."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce_to_zero(F.sum(amount))


def sum_debit_and_credit() -> list[Column]:
    """Sum ``debit`` and ``credit``, keeping the column names."""
    return [total(side).alias(side) for side in ("debit", "credit")]


def sum_counts(*columns: str) -> list[Column]:
    """Sum each count column, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]


def to_kpi_value(value: Column) -> Column:
    """Round ``value`` to four decimal places. Overflow fails the job regardless of ANSI mode."""
    return coalesce(
        value.try_cast(KPI_VALUE), when(value.isNotNull(), _raise_kpi_overflow(value))
    )


def ratio(numerator: Column, divisor: Column) -> Column:
    """Divide and round to four decimal places, half away from zero; null if the divisor is 0.

    Decimal division rounds to a scale that Spark determines, and double rounding can be off in the
    last digit. Truncating the quotient to five decimal places ensures it is rounded only once.
    """
    scaled_quotient = call_function("div", numerator * 100_000, divisor)
    quotient = scaled_quotient.cast(DecimalType(20, 0)) * expr("0.00001")
    is_in_range = F.abs(numerator) < F.abs(divisor) * _KPI_LIMIT
    return when(
        numerator.isNotNull() & (divisor != 0),
        when(is_in_range, to_kpi_value(quotient)).otherwise(
            _raise_kpi_overflow(numerator / divisor)
        ),
    )


def percentage(numerator: Column, divisor: Column) -> Column:
    """Return ``numerator`` as a percentage of ``divisor``, rounded like :func:`ratio`."""
    return ratio(numerator * 100, divisor)


def _raise_kpi_overflow(value: Column) -> Column:
    return raise_error(
        format_string("%s is too large for a KPI value", value.cast("string"))
    )
