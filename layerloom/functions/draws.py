"""Random draws derived from a hash of the row key. Unlike ``rand``, they are stable across retries and repartitioning."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

# A Poisson count with mean 1 reaches this value less than once in 10^13 draws.
_POISSON_TAIL = 16


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Return a uniform draw from [0, 1) with 53 random bits."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def poisson_count(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 using the inverse CDF."""
    cdf = list(
        accumulate(
            math.exp(-1) / math.factorial(count) for count in range(_POISSON_TAIL)
        )
    )
    count_expr = when(uniform < cdf[0], 0)
    for count, cumulative_prob in enumerate(cdf[1:], 1):
        count_expr = count_expr.when(uniform < cumulative_prob, count)
    return count_expr.otherwise(_POISSON_TAIL)
