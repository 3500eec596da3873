"""Deterministic pseudorandom column expressions.

Each value is a hash of the row's key and a salt. Unlike ``rand(seed)``, it does not depend on
partitioning or row order, so results are reproducible across task retries and clusters. Different
salts produce independent values.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_RESOLUTION = 2**40


def random_bits(key: str, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of an integer key column and a salt."""
    return F.xxhash64(
        F.lit(zlib.crc32(salt.encode())).cast("long"), F.col(key).cast("long")
    )


def uniform_integer(key: str, salt: str, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``[low, high]``."""
    if high < low:
        raise ValueError(f"cannot draw {salt} from the empty range {low} to {high}")
    return F.pmod(random_bits(key, salt), F.lit(high - low + 1)) + low


def uniform_decimal(
    key: str, salt: str, low: float, high: float, places: int
) -> Column:
    """Sample a double with ``places`` decimal places uniformly from ``[low, high]``."""
    factor = 10**places
    return (
        uniform_integer(key, salt, round(low * factor), round(high * factor)) / factor
    )


def uniform_choice(key: str, salt: str, values: Sequence[str]) -> Column:
    """Sample one of ``values`` with equal probability."""
    return F.lit(list(values))[uniform_integer(key, salt, 0, len(values) - 1)]


def bernoulli(key: str, salt: str, probability: float) -> Column:
    """Return a boolean column that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, not {probability}")
    return uniform_integer(key, salt, 0, _PROBABILITY_RESOLUTION - 1) < round(
        probability * _PROBABILITY_RESOLUTION
    )
