"""Sums and ratios that handle empty input and resolve rounding ties exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    exp,
    expr,
    lit,
    pmod,
    try_divide,
    when,
)

from fairfunnel.functions import ColumnOrName, as_column

_DECIMAL_TYPE = "decimal(38,4)"


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. An empty sum is 0, not null."""
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Return the quotient rounded half to even, or null if the denominator is zero.

    Ties are detected from the exact remainder, because floating point cannot represent a value such
    as 2.675 exactly. The operands and the result support up to four decimal places, and the
    denominator must not be negative.
    """
    scaled = as_column(numerator).cast(_DECIMAL_TYPE) * 10**decimal_places
    divisor = when(
        as_column(denominator) > 0, as_column(denominator).cast(_DECIMAL_TYPE)
    )
    remainder = pmod(scaled, divisor)
    quotient = (scaled - remainder) / divisor
    fraction = (
        when(remainder * 2 > divisor, expr("0.75"))
        .when(remainder * 2 == divisor, expr("0.50"))
        .otherwise(expr("0.25"))
    )
    return (bround(quotient + fraction) / 10**decimal_places).cast("double")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", as_column(numerator), as_column(denominator))


def logistic(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-as_column(log_odds)))
