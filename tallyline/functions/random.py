"""Seeded, reproducible draws computed from row ids.

A draw depends only on the seed and the id, so it is the same under retries,
speculative tasks and any partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, key: Column) -> Column:
    """First 15 hex digits of MD5('<seed>:<key>') as a non-negative bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_draw(seed: int | str, key: Column, n: int) -> Column:
    """A uniform integer in [0, n) drawn from ``seed`` and ``key``."""
    return F.pmod(seeded_hash(seed, key), F.lit(n)).cast("int")
