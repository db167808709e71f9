"""Deterministic random sampling by hashing a seed, a salt and a row key.

A row gets the same value regardless of its partition, so task retries produce identical results.
"""

import itertools
import math

from loadlens.functions.sql import case, number, text

SEED = 42

# P(X <= k) for X ~ Poisson(1) and k = 0, 1, 2, ...
POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)


def random_key(salt: str, *keys: str, seed: int = SEED) -> str:
    """Return a 64-bit hash that sorts rows in a reproducible random order."""
    return f"xxhash64({seed}, {text(salt)}, {', '.join(keys)})"


def uniform(salt: str, *keys: str, seed: int = SEED) -> str:
    """Sample a double uniformly from ``[0, 1)``."""
    return f"(shiftrightunsigned({random_key(salt, *keys, seed=seed)}, 11) * {number(2.0**-53)})"


def uniform_choice(num_choices: int, salt: str, *keys: str, seed: int = SEED) -> str:
    """Sample an integer uniformly from ``[0, num_choices)``."""
    return f"int(pmod({random_key(salt, *keys, seed=seed)}, {num_choices}))"


def poisson_from_uniform(uniform_sample: str) -> str:
    """Convert a uniform sample to a Poisson(1) sample, used as a row's count in one bootstrap resample."""
    branches = (
        (f"{uniform_sample} < {number(bound)}", count)
        for count, bound in enumerate(POISSON_CDF)
    )
    return case(branches, len(POISSON_CDF))
