"""Deterministic random draws derived from a hash of the row key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_BITS = 52

# The Poisson(1) tail probability beyond this count is below the resolution of a 52-bit draw.
_MAX_POISSON_COUNT = 17


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Draw uniformly from the open interval (0, 1). Different salts give independent draws."""
    bits = shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 64 - _BITS)
    return (bits + 0.5) / float(2**_BITS)


def unit_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return sum(
        (draw > threshold).cast("int") for threshold in accumulate(probabilities)
    )
