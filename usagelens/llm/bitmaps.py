"""Sets of 64-bit numbers as bitmaps of one fixed size, small enough to broadcast however many numbers there are.

Numbers with the same leading bits share a bit: a bitmap never misses a number of its
set, but may report others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap has two to this power of bits.
POWER = 27
_BUCKET_BITS = 32_768  # of Spark's own bitmaps


def bitmap_of(numbers: DataFrame) -> np.ndarray:
    """The bitmap of the column ``number``, whose values are spread evenly over all 64-bit integers."""
    place = F.shiftrightunsigned("number", 64 - POWER) + 1
    found = numbers.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros((2**POWER // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def held(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number may be in the set."""
    at = numbers.view(np.uint64) >> np.uint64(64 - POWER)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
