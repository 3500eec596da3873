"""Exact fixed-point money arithmetic on 64-bit integers.

Decimal amounts are stored as doubles. Summing them as doubles would make totals depend on row
order, and Spark's high-precision decimals cost several times as much CPU as the scan itself.
Calculations therefore use integer units:

* *cents*, for prices and for amounts that are rounded per sale;
* *mills* (thousandths), for discount rates;
* *millicents*, for discounted amounts before rounding.

A total in millicents would overflow on a large table, so it is represented as an *exact amount*: a
struct of whole cents and a remainder in millicents, which are summed separately. The limit is 9e13
per sale (the most a double can hold with cent precision) and 4e16 per total. Beyond that, Spark
raises an overflow error, provided ANSI mode is enabled (the default).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100
MILLS_PER_UNIT = 1000


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_rounded(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding half away from zero."""
    return divide_truncated(dividend * 2, divisor) - divide_truncated(dividend, divisor)


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the ratio of two integers rounded exactly to ``places``, or null for a zero divisor."""
    factor = 10**places
    divisor = F.nullif(divisor, F.lit(0))
    long_quotient = divide_rounded(dividend.cast("long") * factor, divisor)
    decimal_quotient = divide_rounded(dividend.cast("decimal(26,0)") * factor, divisor)
    return (
        F.when(F.abs(dividend) < 10**18 // factor, long_quotient).otherwise(
            decimal_quotient
        )
        / factor
    )


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents; NaN and infinity become null."""
    return _to_fixed_point(F.col(column), places=2)


def to_mills(column: str) -> Column:
    """Convert a rate to integer thousandths; NaN and infinity become null."""
    return _to_fixed_point(F.col(column), places=3)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a double in currency units."""
    return cents / CENTS_PER_UNIT


def to_exact_amount(millicents: Column) -> Column:
    """Convert millicents to an exact amount struct."""
    return _exact_amount_struct(
        divide_truncated(millicents, MILLS_PER_UNIT), millicents % MILLS_PER_UNIT
    )


def exact_sum(column: str) -> Column:
    """Sum exact amounts, ignoring nulls. The result is an exact amount and can be re-aggregated."""
    return _exact_amount_struct(F.sum(f"{column}.cents"), F.sum(f"{column}.rest"))


def exact_to_millicents(column: str, data_type: str = "decimal(20,0)") -> Column:
    """Convert an exact amount to millicents; ``data_type`` must be wide enough for the result."""
    return F.col(f"{column}.cents").cast(data_type) * MILLS_PER_UNIT + F.col(
        f"{column}.rest"
    )


def round_exact_amount(column: str) -> Column:
    """Convert an exact amount to a double with two decimal places, rounding half away from zero."""
    return round_amount_parts(F.col(f"{column}.cents"), F.col(f"{column}.rest"))


def round_amount_parts(cents: Column, remainder: Column) -> Column:
    """Round like ``round_exact_amount``, given separately summed cents and remainder millicents."""
    fraction = F.pmod(remainder, F.lit(MILLS_PER_UNIT))
    floor = cents + divide_truncated(remainder - fraction, MILLS_PER_UNIT)
    half = MILLS_PER_UNIT // 2
    should_round_up = F.when(floor < 0, fraction > half).otherwise(fraction >= half)
    return from_cents(floor + should_round_up.cast("long"))


def _exact_amount_struct(cents: Column, remainder: Column) -> Column:
    return F.struct(cents.alias("cents"), remainder.alias("rest"))


def _to_fixed_point(value: Column, places: int) -> Column:
    # Use the expensive decimal cast only for values with extra digits. It rounds the decimal
    # representation: 1.005 becomes 1.01 even though the nearest double is just below the midpoint.
    factor = 10**places
    nearest = F.rint(value * factor)
    decimal_rounded = (value.try_cast(f"decimal(18,{places})") * factor).cast("long")
    has_extra_digits = (nearest / factor != value) & (F.abs(value) < 1e14)
    # Spark sorts NaN above infinity, so both fall through to null.
    return (
        F.when(has_extra_digits, decimal_rounded)
        .when(F.abs(value) < 9e18 / factor, nearest.cast("long"))
        .when(
            F.abs(value) < math.inf, F.raise_error("an amount is too large for 64 bits")
        )
    )
