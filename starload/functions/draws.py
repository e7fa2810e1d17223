"""Deterministic pseudorandom values, unaffected by partitioning or task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def deterministic_randint(
    id_col: str, seed: int, salt: str, low: int, high: int
) -> Column:
    """Return an integer in ``[low, high]`` by hashing the seed, salt and row ID.

    Different ``salt`` values produce independent results.
    """
    if low > high:
        raise ValueError(f"the range of {salt} is empty: {low} to {high}")
    return pmod(xxhash64(lit(seed), lit(salt), id_col), lit(high - low + 1)) + low
