"""Links documents whose five-word shingles have a high Jaccard similarity.

The candidates come from a MinHash LSH forest: several sorted tries of signatures,
in which two texts meet if they share a long enough prefix. Every candidate pair is
then compared exactly. Texts with the same shingles are one *class* and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.bitmaps import bitmap_of, held
from usagelens.llm.scratch import stored
from usagelens.llm.words import min_hash_multipliers, permuted, shingles

TREES = 20
#: Values in a whole signature of one tree.
DEPTH = 8
#: A large bucket is compared in pairs of blocks of about so many texts.
BLOCK = 400


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which pairs of that similarity still meet in some tree often enough.

    Starts from whole signatures and shortens the prefix value by value. More
    similar pairs meet more often.
    """
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _sketches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = min_hash_multipliers(TREES * DEPTH).reshape(TREES, DEPTH)[:, :length].ravel()
    mix = min_hash_multipliers(length, seed=2)
    for batch in batches:
        keys, classes, prefixes = [], [], []
        for key, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = np.unique(shingles(text))
            keys.append(key)
            if not len(own):
                classes.append(None)
                prefixes.append(None)
                continue
            least = np.concatenate([permuted(own, some).min(1) for some in np.array_split(multipliers, 4)])
            # Two independent sums over the set identify it.
            classes.append(np.array([own.sum(), permuted(own, mix[:1]).sum()], "<u8").tobytes())
            prefixes.append((permuted(least, mix[:1]).reshape(TREES, length) * mix).sum(1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, batch.column("doc").type), pa.array(classes, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
            ["doc", "class", "prefixes"],
        )


def _shingled(candidates: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the texts that may be candidates."""
    for batch in batches:
        some = batch.filter(pa.array(held(candidates.value, batch.column("number").to_numpy())))
        sets = [np.unique(shingles(text)).tobytes() for text in some.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([some.column("doc"), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # shingles of one set alone are in no intersection
    kept = times[column] > 1
    owner, column = owner[kept], number[column[kept]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common


def _verify(similarity: float, table: pa.Table) -> pa.Table:
    """Compare the texts of one bucket, or of two of its blocks, and report each text that has a link.

    A pair is compared in the first tree where it meets and nowhere else.
    """
    table = table.sort_by("rep")
    reps = np.array(table.column("rep").to_pylist())
    tree, first, second = (table.column(name)[0].as_py() for name in ("tree", "first", "second"))
    block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
    prefixes = np.array(table.column("prefixes").to_pylist())
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    common = _shared(sets)
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= block[:, None] != block[None, :]
    for earlier in range(tree):
        linked &= prefixes[:, earlier][:, None] != prefixes[:, earlier][None, :]
    # Reps are in ascending order: spread the first of each connected part to all of it.
    root = np.arange(len(reps))
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], len(reps)).min(1))
        if (best == root).all():
            break
        root = best
    some = np.flatnonzero(linked.any(1))
    return pa.table({"rep": reps[some], "root": reps[root[some]], "links": (linked[some] @ copies).astype(np.int64)})


def connected_groups(edges: DataFrame, label: str = "groups") -> DataFrame:
    """``node`` and the least node of its connected part, ``group``, for links ``a``-``b``.

    Alternates two steps until nothing changes: larger neighbours, then smaller
    ones, are linked to the least neighbour. The number of rounds grows with the
    logarithm of the links, and each round is written, which cuts the lineage.
    """

    def to_least(links: DataFrame) -> DataFrame:
        """For links from each node to its neighbours: those neighbours' links to the least of them all."""
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return links.join(least, "a")

    links = stored(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter("a != b").distinct(), label)
    before = None
    while True:
        both = links.unionAll(links.selectExpr("b AS a", "a AS b"))
        large = to_least(both).filter("b > a").selectExpr("b AS a", "least AS b").distinct()
        down = to_least(large)
        small = down.selectExpr("b AS a", "least AS b").unionAll(down.selectExpr("a", "least AS b"))
        links = stored(small.filter("a != b").distinct(), label)
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
        if now == before:
            return links.selectExpr("a AS node", "b AS `group`")
        before = now


def link_near_duplicates(
    docs: DataFrame, *, similarity: float = 0.8, recall: float = 0.999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group and the number of links of every document.

    Two documents are linked if their shingles have a Jaccard similarity of at
    least ``similarity``; a pair just at this threshold is found with the chance
    ``recall``, and more similar ones more often. ``group`` is the least key among
    the documents that chains of links connect, ``links`` counts the other
    documents linked to this one, copies included. Documents without a word, a
    null text among them, have no links. A text of fewer than five words is only
    linked to texts of the same words. Keys are integers, and rows with equal keys must
    have equal texts; each row is returned, but rows without a key are left out.
    Other columns are ignored.
    """
    length = prefix_length(similarity, recall)
    keyed = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc IS NOT NULL")
    sketches = stored(keyed.mapInArrow(partial(_sketches, length), "doc long, class binary, prefixes array<long>"), "sketches")
    classes = stored(
        sketches.filter("class IS NOT NULL")
        .groupBy("class").agg(F.min("doc").alias("rep"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")),
        "classes",
    )
    leaves = classes.select("rep", F.posexplode("prefixes").alias("tree", "prefix"))
    # Buckets of the same texts in several trees are compared once, in the first.
    buckets = (
        leaves.groupBy("tree", "prefix")
        .agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("rep")).alias("one"), F.sum(F.hash("rep")).alias("other"))
        .filter("texts > 1")
        .groupBy("texts", "one", "other")
        .agg(F.min(F.struct("tree", "prefix")).alias("at"))
        .select("at.*", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks"))
    )
    members = stored(
        leaves.join(buckets, ["tree", "prefix"]).select(
            "rep", "tree", "prefix", "blocks", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block")
        ),
        "bucket-members",
    )
    # A bitmap finds the candidates where the texts lie, so that only their sets are shuffled.
    candidates = docs.sparkSession.sparkContext.broadcast(bitmap_of(members.select(F.xxhash64("rep").alias("number"))))
    sets = (
        keyed.select("doc", "text", F.xxhash64("doc").alias("number"))
        .mapInArrow(partial(_shingled, candidates), "doc long, shingles binary")
        .dropDuplicates(["doc"])
    )
    paired = (
        members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "with"))
        .withColumn("second", F.greatest("block", "with"))
        .select("rep", "tree", "prefix", "block", "first", "second")
    )
    linked = stored(
        paired.join(sets.withColumnRenamed("doc", "rep").join(classes.drop("class"), "rep"), "rep")
        .groupBy("tree", "prefix", "first", "second")
        .applyInArrow(lambda table: _verify(similarity, table), "rep long, root long, links long"),
        "links",
    )
    groups = connected_groups(linked.selectExpr("rep AS a", "root AS b"))
    found = stored(
        classes.select("class", "rep", "copies")
        .join(linked.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("class", F.coalesce("group", "rep").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "class-groups",
    )
    return (
        sketches.select("doc", "class")
        .join(found, "class", "left")
        .select(F.col("doc").alias(key), F.coalesce("group", "doc").alias("group"), F.coalesce("links", F.lit(0)).alias("links"))
    )


def drop_near_duplicates(docs: DataFrame, *, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of :func:`link_near_duplicates`, that with the least key, with all columns.

    Rows without a key are kept.
    """
    links = link_near_duplicates(docs, similarity=similarity, key=key, text=text)
    return docs.join(links.filter(F.col("group") != F.col(key)).select(key), key, "left_anti").select(docs.columns)
