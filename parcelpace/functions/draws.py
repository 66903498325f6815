"""Deterministic pseudo-random numbers derived from a row's key, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def uniform(seed: int, salt: str, *key_columns: str) -> Column:
    """Hash the key columns to a uniform value strictly between 0 and 1.

    Unlike ``rand``, this is stable across task retries. Different salts give independent values.
    """
    key_hash = F.xxhash64(F.lit(seed), F.lit(salt), *key_columns)
    return (
        F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS
