"""Deterministic pseudo-random ordering.

Each value is a hash of a seed and the row's key. Unlike ``rand()``, it is independent of
partitioning, so a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(key_columns: Sequence[str], seed: int | None = None) -> Column:
    """Return a hexadecimal sort key that orders rows pseudo-randomly.

    Without a seed, this is the MD5 of the colon-joined key columns, which any SQL engine can reproduce.
    With a seed, it uses the much cheaper xxHash64, and the ordering depends on the seed.
    """
    if seed is None:
        return F.md5(F.concat_ws(":", *key_columns))
    return F.lpad(F.hex(F.xxhash64(F.lit(seed), *key_columns)), 16, "0")
