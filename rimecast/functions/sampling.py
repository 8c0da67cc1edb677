"""Deterministic hash-based sampling.

Assignments hash each row's key, so they are stable across task retries and independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_BUCKETS = 1_000_000


def random_bucket(
    key_cols: Sequence[str], n_buckets: int, seed: int, salt: str
) -> Column:
    """Hash each key uniformly to a bucket from 0 to ``n_buckets - 1``. Different salts give independent assignments."""
    return F.pmod(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols), F.lit(n_buckets)
    ).cast("int")


def random_split(key_cols: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Assign each key to ``test`` with probability ``test_fraction``, otherwise to ``train``."""
    bucket = random_bucket(key_cols, _SPLIT_BUCKETS, seed, "split")
    return F.when(bucket < test_fraction * _SPLIT_BUCKETS, "test").otherwise("train")


def random_fold(key_cols: Sequence[str], n_folds: int, seed: int) -> Column:
    """Assign each key to a fold from 1 to ``n_folds``."""
    return random_bucket(key_cols, n_folds, seed, "fold") + 1
