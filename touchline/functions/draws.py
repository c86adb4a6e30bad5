"""Deterministic pseudo-random values generated by hashing row keys.

Unlike `rand`, they do not depend on partitioning, so reruns and task retries produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# Each use case has its own hash salt, so their random values are independent.
FORM_NOISE, SPLITTING, SHUFFLING, SIZING, VALIDATING = range(5)


def draw(salt: int, *key_cols: str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform 64-bit integer. Distinct values of a single `bigint` key never collide."""
    return F.expr(f"xxhash64({seed}L, {salt}L, {', '.join(key_cols)})")


def deterministic_uniform(salt: int, *key_cols: str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(draw(salt, *key_cols, seed=seed), 16) / float(2**48)
