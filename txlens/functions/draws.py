"""Deterministic, hash-based random values.

Each value is a hash of the seed and the row id, so it is stable across partitionings and task retries.
The hash is salted by purpose, so a sample and a split that share a seed are independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

DEFAULT_SEED = 42
DRAW_BITS = 64


def draw(purpose: str, seed: int) -> Column:
    """Return a uniformly distributed signed 64-bit integer for each ``tx_id``."""
    return xxhash64(lit(f"{purpose}:{seed}"), "tx_id")


def bucket_index(hash_value: Column, num_buckets: int) -> Column:
    """Map a 64-bit hash to the zero-based index of its equal-width bucket, preserving order."""
    half_bits = DRAW_BITS // 2
    high_bits = shiftright(hash_value, half_bits) + 2 ** (half_bits - 1)
    return shiftright(high_bits * num_buckets, half_bits).cast("int")


def is_sampled(purpose: str, seed: int, one_in: int) -> Column:
    """Return true for each row independently with probability ``1 / one_in``."""
    return pmod(draw(purpose, seed), one_in) == 0
