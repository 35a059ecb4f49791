"""Deterministic pseudo-random values generated by hashing a row's key columns.

Values do not depend on row order or partitioning, so a retried task produces the same results.
Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgauge.vocabulary import SEED


def random_long(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a random 64-bit integer; sort by it to randomize row order."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def random_uniform(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_long(salt, *key_cols, seed=seed), 11) / float(
        2**53
    )


def random_index(
    salt: str, count: Column | int, *key_cols: Column | str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer from 0 to ``count - 1``."""
    return F.pmod(random_long(salt, *key_cols, seed=seed), F.lit(count))
