"""A set of small numbers as one bit each, gathered from all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 1 << 15


def gathered(numbers: DataFrame, size: int) -> np.ndarray:
    """``size`` bits as bytes, those set that column ``cell`` of ``numbers`` names (from 0)."""
    blocks = numbers.groupBy(F.bitmap_bucket_number(F.col("cell") + 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("cell") + 1)).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():  # no more than ``size`` bits
        start = (row.block - 1) * _BLOCK_BITS // 8
        out[start:start + _BLOCK_BITS // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def holds(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` are set."""
    return bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1
