"""Contiguous shards of nearly equal size that never split copies of one text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import stored

#: Bytes counted for a row besides its text.
ROW_OVERHEAD = 16
#: The texts are put in order of a hash and cut into so many atoms; only their sizes reach the driver.
ATOMS = 65_536
#: Rows of a shard are numbered in so many independent groups.
NUMBERING_GROUPS = 1_024


def shard_ends(sizes: list[int], shards: int) -> list[int]:
    """The first position after each shard, for the smallest possible largest shard.

    ``sizes`` are the sizes of the atoms in order. A capacity is feasible if
    filling shards greedily needs no more than ``shards`` of them. Within the
    smallest feasible capacity, each cut goes where the shards still to come are
    most even, so that one huge atom doesn't leave the others' shards empty.
    """
    before, count = [0, *accumulate(sizes)], len(sizes)

    def reach(start: int, capacity: int) -> int:
        return bisect_right(before, before[start] + capacity) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == count

    low, high = max([0, *sizes]), before[-1]
    while low < high:
        middle = (low + high) // 2
        if feasible(middle):
            high = middle
        else:
            low = middle + 1

    needed = [0] * (count + 1)  # shards that the atoms from here on need at least
    for at in reversed(range(count)):
        needed[at] = 1 + needed[reach(at, low)]
    # Atoms above the mean fill a shard each; the others share the rest.
    huge = [size * shards > before[-1] for size in sizes]
    huge_before = [0, *accumulate(huge)]
    small_before = [0, *accumulate(0 if h else size for size, h in zip(sizes, huge, strict=True))]
    ends, at = [], 0
    for left in range(shards, 0, -1):
        rest = (small_before[-1] - small_before[at]) / max(1, left - (huge_before[-1] - huge_before[at]))
        end = bisect_left(before, before[at] + rest, at)
        if end > at and before[end] - before[at] - rest > rest - (before[end - 1] - before[at]):
            end -= 1
        last = reach(at, low)
        end = min(max(end, at + 1), last)
        # The fewest atoms from there on that leave the other shards enough room.
        at = bisect_left(range(last + 1), True, end, key=lambda k: needed[k] < left)
        ends.append(at)
    return ends


def _position(value: Column, ends: list[int]) -> Column:
    """How many of the sorted ``ends`` are at most ``value``, by halving."""
    if not ends:
        return F.lit(0)
    middle = len(ends) // 2
    return F.when(value < ends[middle], _position(value, ends[:middle])).otherwise(
        F.lit(middle + 1) + _position(value, ends[middle + 1 :])
    )


def balanced_shards(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard and its place in that shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` from 0 and ``slot``, gapless from 0 in each shard. Rows with equal
    texts are in one shard, also when they make it larger than the others. Null
    texts count as empty and form one group with empty texts. Repeated or null
    keys are kept, each row with a slot of its own. An empty table gives an empty
    result, and other columns of ``docs`` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(body).cast("long") + ROW_OVERHEAD).alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(body), F.lit(ATOMS)).cast("int").alias("atom"),
        ),
        "shard-rows",
    )
    sizes = [0] * ATOMS
    for atom, size in rows.groupBy("atom").agg(F.sum("size")).collect():
        sizes[atom] = size
    placed = rows.withColumn("shard", _position(F.col("atom"), shard_ends(sizes, shards)[:-1]).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(NUMBERING_GROUPS)).cast("int")
    )
    # At most shards x NUMBERING_GROUPS rows, whatever the input.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    starts = counts.selectExpr(
        "shard", "part", "sum(rows) OVER (PARTITION BY shard ORDER BY part) - rows AS first_slot"
    )
    numbered = placed.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, part ORDER BY key, text_crc32, size) - 1 AS place"
    )
    return numbered.join(starts, ["shard", "part"]).select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.col("place")).cast("long").alias("slot"),
    )
