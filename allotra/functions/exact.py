"""Exact arithmetic on percentages.

In binary floating point 57% of 100 is 56.99..., which would cost an office a contract and break
ties between equal remainders. Shares are therefore stored as ratios of integer-valued decimals.

Values are never clamped. An overflow raises an error that identifies the affected cell.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from allotra.keys import CELL_KEYS

MILLION = 1_000_000

# 100%, in millionths of a percent.
HUNDRED_PERCENT_MILLIONTHS = 100 * MILLION

_MAX_BIGINT = 2**63 - 1


def to_millionths(name: str) -> Column:
    """Convert a cell's six-decimal percentage to integer millionths, treating null as 0."""
    decimal_sql = f"try_cast(coalesce({name}, 0) AS DECIMAL(24, 6))"
    return F.coalesce(
        F.expr(f"CAST({decimal_sql} * {MILLION} AS DECIMAL(24, 0))"),
        _raise_overflow_error(name),
    )


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Divide per cell, rounding toward negative infinity. The denominator must be positive."""
    floor = F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )
    return F.when(_quotient_fits_bigint(numerator, denominator), floor).otherwise(
        _raise_overflow_error("quota")
    )


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half away from zero to six decimal places.

    Falls back to the nearest double if the result is too large for a double to hold six decimals.
    """
    scaled = F.abs(numerator).cast("decimal(38,0)") * (2 * HUNDRED_PERCENT_MILLIONTHS)
    rounded = F.call_function("div", scaled + denominator, denominator * 2)
    return F.when(
        _quotient_fits_bigint(
            numerator.cast("double") * HUNDRED_PERCENT_MILLIONTHS, denominator
        ),
        F.when(numerator < 0, -rounded).otherwise(rounded) / MILLION,
    ).otherwise(100 * numerator.cast("double") / denominator)


def rounded_mean(value_sql: str, fallback_sql: str) -> Column:
    """Aggregate an SQL expression to its mean, rounded half away from zero to six decimal places.

    The inner rounding absorbs the error from quotients truncated to 17 decimal places, so that
    exact ties round correctly. If any value is null or overflows the decimal type, falls back to
    the mean of the double expression ``fallback_sql``.
    """
    exact = f"try_cast({value_sql} AS DECIMAL(34, 18))"
    mean = f"if(count({exact}) = count(*), double(round(round(try_avg({exact}), 15), 6)), NULL)"
    return F.expr(f"coalesce({mean}, round(avg({fallback_sql}), 6))")


def _quotient_fits_bigint(numerator: Column, denominator: Column) -> Column:
    return F.abs(numerator.cast("double") / denominator) < 0.999 * _MAX_BIGINT


def _raise_overflow_error(label: str) -> Column:
    cell = F.concat_ws(" / ", *CELL_KEYS)
    return F.raise_error(
        F.concat(F.lit(f"the {label} is too large to be exact in cell "), cell)
    )
