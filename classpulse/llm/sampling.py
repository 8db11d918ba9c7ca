"""Repeatable samples of bounded size that don't gather rows from every partition."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_rows(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The rows with the lowest hashes of ``keys``: at least ``size`` of them, or all, and few more.

    Each task keeps its share by comparing hashes with one bound, so the number
    of rows doesn't grow with that of partitions. With distinct keys, fewer than
    ``size`` pass in less than one of a hundred million samples.
    """
    total = rows.count()
    share = (size + 6 * math.sqrt(size) + 20) / max(total, 1)
    return rows if share >= 1 else rows.where(F.xxhash64(*keys) <= int(share * 2**64) - 2**63)


def hashed_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The ``size`` rows with the lowest hashes of ``keys``, or all if there are fewer."""
    return hashed_rows(rows, size, *keys).orderBy(F.xxhash64(*keys), *keys).limit(size)
