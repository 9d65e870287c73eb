"""Compact binary files of token ids, in the order of the documents' keys.

A file is a run of segments, each followed by a line feed. A segment holds, all
little-endian:

* the header: the magic bytes ``TOKSEG01``, then as 64-bit integers the number of
  the file, documents, ids, distinct ids and data bytes;
* per document: the key (64 bits), whether it is null (8 bits) and its ids (64 bits);
* the distinct ids (32 bits each), most frequent first: an id is stored as its rank;
* the control bytes: two bits per id, four ids a byte, with its data bytes less one;
* the data bytes: each rank in one to four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text_chunks import encoder, groups

MAGIC = b"TOKSEG01"
_HEADER = len(MAGIC) + 5 * 8
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 2_000_000

#: For each control byte, the data bytes of its four ids.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids by falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[by_rank] = np.arange(len(by_rank), dtype="<u4")
    ranks = rank[ids]
    extra = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        extra[: len(ids)] += ranks >= limit
    control = extra[0::4] | extra[1::4] << 2 | extra[2::4] << 4 | extra[3::4] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[: len(ids), None]
    return by_rank, control, ranks.view(np.uint8).reshape(-1, 4)[used]


def unpack(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    lengths = _LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype("<u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if not len(longer):
            break
        ranks[longer] |= data[starts[longer] + k].astype("<u4") << np.uint32(8 * k)
    return by_rank[ranks]


def _segment(file: int, keys: list[int | None], encoded: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    by_rank, control, data = pack(ids)
    return b"".join(
        [
            MAGIC,
            np.array([file, len(keys), len(ids), len(by_rank), len(data)], "<i8").tobytes(),
            np.array([key or 0 for key in keys], "<i8").tobytes(),
            bytes(key is None for key in keys),
            np.array([len(e) // 4 for e in encoded], "<i8").tobytes(),
            by_rank.tobytes(),
            control.tobytes(),
            data.tobytes(),
        ]
    )


def _segments(tokenizer: Broadcast, end: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, file = encoder(tokenizer.value).encode, TaskContext.get().partitionId()
    keys: list[int | None] = []
    encoded: list[bytes] = []
    size = 0
    wrap = lambda: pa.RecordBatch.from_arrays([pa.array([_segment(file, keys, encoded)], pa.binary())], ["segment"])
    for batch in batches:
        texts, numbers = batch.column("text").to_pylist(), batch.column("key").to_pylist()
        for start, stop in groups(texts):
            for key, ids in zip(numbers[start:stop], encode(texts[start:stop]), strict=True):
                keys.append(key)
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield wrap()
                    keys, encoded, size = [], [], 0
    if keys:
        yield wrap()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: bytes, *, end_id: int | None = None, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the ids to a new folder, in ascending order of the key.

    ``end_id`` is added to every document if given. A null text is empty. Rows
    without a key come first, and rows with equal keys are ordered by text. Keys
    are integers. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_file)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(partial(_segments, tokenizer, end), "segment binary")
        # The text writer puts the bytes of a string into the file as they are.
        .select(F.col("segment").cast("string"))
        .write.text(folder)
    )


def _parts(content: memoryview) -> Iterator[tuple[np.ndarray, int]]:
    """The numbers in each segment's header, and where the rest of it starts."""
    at = 0
    while at < len(content):
        if content[at : at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no segment starts at byte {at} of this file")
        header = np.frombuffer(content, "<i8", 5, at + len(MAGIC))
        _, documents, ids, distinct, data = header.tolist()
        yield header, at + _HEADER
        at += _HEADER + 17 * documents + 4 * distinct + -(-ids // 4) + data + 1


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            found = [header for header, _ in _parts(memoryview(content.as_buffer()))]
            yield pa.RecordBatch.from_pydict({"file": [int(h[0]) for h in found], "ids": [int(h[2]) for h in found]})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            file, buffer = 0, memoryview(content.as_buffer())
            before = 0
            for header, at in _parts(buffer):
                file, documents, count, distinct, size = header.tolist()

                def take(kind: str, n: int) -> np.ndarray:
                    nonlocal at
                    values = np.frombuffer(buffer, kind, n, at)
                    at += values.nbytes
                    return values

                keys, missing, lengths = take("<i8", documents), take("?", documents), take("<i8", documents)
                ids = unpack(take("<u4", distinct), take("u1", -(-count // 4)), take("u1", size), count)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(documents, file)),
                        pa.array(keys, mask=missing),
                        pa.array(before + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary()),
                    ],
                    ["file", "key", "start", "n_tokens", "ids"],
                )
                before += count


def read_token_files(spark: SparkSession, folder: str, *, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    totals = files.mapInArrow(_totals, "file long, ids long").groupBy("file").agg(F.sum("ids").alias("ids"))
    # One row per file, so this window stays small.
    firsts = totals.selectExpr("file", "sum(ids) OVER (ORDER BY file) - ids AS first")
    documents = files.mapInArrow(_documents, "file long, key long, start long, n_tokens long, ids binary")
    return documents.join(firsts, "file").select(
        F.col("key").alias(key), (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
