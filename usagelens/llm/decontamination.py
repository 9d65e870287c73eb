"""Finds short test items inside documents of any length by containment search.

The items are partitioned by size. For each partition a document is covered with
overlapping windows little longer than the items, so that the MinHash signatures
of an item and of the window around it agree often however long the document is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import keep_rows
from usagelens.llm.words import min_hash_multipliers, permuted, shingles

HASHES = 48
#: Items are searched for in blocks of about so many characters of text, one pass over the documents each.
BLOCK_CHARACTERS = 8_000_000


@dataclass(frozen=True)
class _Partition:
    """Items of about one size. ``least`` has their signatures' values in order, ``owners`` whose they are."""

    step: int
    least: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class ItemIndex:
    ids: list
    shingles: list[np.ndarray]
    partitions: list[_Partition]
    telling: np.ndarray

    @staticmethod
    def of(items: list[tuple[object, str]]) -> ItemIndex:
        sets = [np.unique(shingles(text)) for _, text in items]
        multipliers = min_hash_multipliers(HASHES)
        partitions, telling = [], []
        steps = np.array([max(1, 1 << int(np.ceil(np.log2(len(s)))) >> 1) if len(s) else 0 for s in sets])
        for step in sorted(set(steps.tolist()) - {0}):
            members = np.flatnonzero(steps == step)
            least = np.empty((len(members), HASHES), np.uint64)
            for k, at in enumerate(members):
                places = permuted(sets[at], multipliers)
                least[k] = places.min(1)
                telling.append(np.unique(sets[at][places.argmin(1)]))
            order = np.argsort(least, axis=None, kind="stable")
            partitions.append(_Partition(step, least.ravel()[order], np.repeat(members, HASHES)[order]))
        return ItemIndex([i for i, _ in items], sets, partitions, np.unique(np.concatenate([np.zeros(0, np.uint64), *telling])))

    def candidates(self, found: np.ndarray) -> np.ndarray:
        """Items whose signature shares a value with that of a window of their partition's size."""
        # A shared value means a shared shingle, and then one with the least place of some item.
        at = np.searchsorted(self.telling, found)
        if not len(self.telling) or not (self.telling[np.minimum(at, len(self.telling) - 1)] == found).any():
            return np.zeros(0, np.int64)
        places, owners = permuted(found, min_hash_multipliers(HASHES)), []
        for part in self.partitions:
            least = np.minimum.reduceat(places, np.arange(0, len(found), part.step), axis=1)
            # An item of up to two steps lies within three steps, wherever it starts.
            for _ in range(2):
                if least.shape[1] > 1:
                    least = np.minimum(least[:, :-1], least[:, 1:])
            values = np.unique(least)
            start, end = np.searchsorted(part.least, values), np.searchsorted(part.least, values, "right")
            owners += [part.owners[a:b] for a, b in zip(start, end, strict=True) if b > a]
        return np.unique(np.concatenate([np.zeros(0, np.int64), *owners]))


    def contained(self, text: str | None, containment: float) -> Iterator[tuple[object, float]]:
        """The items of which the text has at least that share of the shingles, and the share."""
        own = shingles(text)
        for item in self.candidates(own) if len(own) else ():
            share = float(np.isin(self.shingles[item], own).mean())
            if share >= containment:
                yield self.ids[item], share


def _search(index: Broadcast, containment: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found, shares = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for item, share in index.value.contained(text, containment):
                rows.append(row)
                found.append(item)
                shares.append(share)
        keys = batch.column("doc").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.int64()), pa.array(shares, pa.float64())], ["doc", "item", "containment"])


def _indexes(items: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    """Indexes of all items, one block at a time."""
    wanted = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text")).filter("text IS NOT NULL")
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex.of([tuple(row) for row in rows])


def _uncontaminated(model: tuple[ItemIndex, float], text: str | None) -> bool:
    return next(model[0].contained(text, model[1]), None) is None


def drop_contaminated(docs: DataFrame, items: DataFrame, *, containment: float = 0.8, item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The rows in which :func:`find_test_items` finds no item, with all their columns."""
    for index in _indexes(items, item_key, text):
        docs = keep_rows(docs, _uncontaminated, (index, containment), text)
    return docs


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    containment: float = 0.8,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The documents that hold at least a share ``containment`` of an item's five-word shingles.

    Returns the document's key, the item's key (an integer) and the exact
    ``containment``, one row per pair; repeated rows repeat their pairs. Words are
    compared in lower case without punctuation. Items and documents without a word
    match nothing, and an item of fewer than five words matches only documents of
    the same words. Other columns are ignored. An item that a document holds as one
    passage is missed with a chance under one in 100,000.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"doc {key_type}, item long, containment double"
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    broadcast = docs.sparkSession.sparkContext.broadcast
    found = reduce(
        DataFrame.unionAll,
        [texts.mapInArrow(partial(_search, broadcast(index), containment), schema) for index in _indexes(items, item_key, text)],
    )
    return found.select(F.col("doc").alias(key), F.col("item").alias(item_key), "containment")
