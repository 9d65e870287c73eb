"""Which tokens of two tokenizers end together, and how well the tokens that meet in a text fit.

Both tokenizers cut the same bytes. An A token and a B token that end at the same byte
are linked. The links are indexed by pair: in a block of documents, each pair has a
bitmap of the documents that hold it, in planes: plane 0 for those with an odd number of
links, plane 1 for those whose number has its second bit set, and so on. Counting bits gives
the pairs' frequencies, and going through the bitmaps again brings these back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.scratch import stored
from usagelens.llm.text_chunks import groups

#: Characters of a block of documents, which also never has more than 65,536 of them.
BLOCK_CHARACTERS = 4_000_000
_BLOCK_DOCUMENTS = 1 << 16
_REMEMBERED_CHUNKS = 600_000
_SPACE = "▁"
#: Tokens around such white space depend on what else is there.
_SPACES = re.compile(r"\s\s|\s$")
#: Before a single space or line feed.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def _chunks(text: str | None) -> list[str]:
    """The parts of a text with a space before it, in which both tokenizers find the same tokens as in the whole."""
    if not text:
        return []
    text = " " + text
    if "\0" in text or _SPACES.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Aligns the tokens of a byte-level BPE ``.json`` file (A) with those of a SentencePiece ``.model`` file (B).

    Neither may have tokens that go on after a space or hold a line feed among other
    characters, so that a text can be aligned word by word.
    """

    def __init__(self, file_a: bytes, file_b: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each Spark task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_buffer(file_a), SentencePieceProcessor(model_proto=file_b)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        if (json.loads(file_a).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("tokenizer A must be a byte-level one")
        as_byte, pieces = _byte_characters(), [self._b.id_to_piece(k) for k in range(self._b.vocab_size())]
        entries = [self._a.id_to_token(k) or "" for k in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(as_byte.get(c, 63) for c in entry) for entry in entries]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace(_SPACE, " ").encode() for k, p in enumerate(pieces)]
        if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("tokenizer B has pieces that go across words")
        self._lengths_a, self._lengths_b = (np.array([len(b) for b in table]) for table in (self._bytes_a, self._bytes_b))
        self.pieces = len(pieces)
        self._known: dict[str, tuple | None] = {}

    def align(self, texts: list[str | None]) -> Iterator[tuple[bytes, int, int, np.ndarray]]:
        """Per text: its groups written out, its A and B tokens, and each link as ``a * pieces + b``."""
        known = self._known
        if len(known) > _REMEMBERED_CHUNKS:
            known.clear()
        split = [_chunks(text) for text in texts]
        new = set().union(*split).difference(known)
        usual = [chunk for chunk in new if not _SPACES.search(chunk)]
        self._learn(usual)
        for chunk in new.difference(usual):  # the white space in it could change the next chunk's tokens
            self._learn([chunk])
        for parts in split:
            found = [known[part] for part in parts]
            if not found or None in found:
                yield b"", 0, 0, np.zeros(0, np.int64)
                continue
            written, a, b, links = zip(*found, strict=True)
            yield b";".join(written), sum(a), sum(b), np.frombuffer(b"".join(links), np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Align chunks in a row, in one call of the libraries. If some can't be, halve the row to find them."""
        if parts and not self._align_row(parts):
            if len(parts) == 1:
                self._known[parts[0]] = None
            else:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])

    def _align_row(self, parts: list[str]) -> bool:
        if parts[0][0] != " ":  # the library for B puts a space before any text
            parts = [" a", *parts]
        text = "".join(parts)
        a, b = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._b.encode(text[1:])
        data = text.encode("utf-8", "replace")
        if b"".join(map(self._bytes_a.__getitem__, a)) != data or b"".join(map(self._bytes_b.__getitem__, b)) != data:
            return False
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links = np.array(a, np.int64)[last_a] * self.pieces + np.array(b, np.int64)[last_b]
        ends = np.cumsum([len(part.encode("utf-8", "replace")) for part in parts])
        cuts = np.searchsorted(ends_a[last_a], ends)
        if (ends_a[last_a][np.minimum(cuts, len(last_a) - 1)] != ends).any():
            return False
        names_a, names_b = list(map(str, a)), list(map(str, b))
        upto_a, upto_b = (last_a + 1).tolist(), (last_b + 1).tolist()
        written = [f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}" for i, j, k, m in zip([0, *upto_a], upto_a, [0, *upto_b], upto_b)]
        start = from_a = from_b = 0
        for part, end in zip(parts, (cuts + 1).tolist(), strict=True):
            to_a, to_b = upto_a[end - 1], upto_b[end - 1]
            self._known[part] = ";".join(written[start:end]).encode(), to_a - from_a, to_b - from_b, links[start:end].tobytes()
            start, from_a, from_b = end, to_a, to_b
        return True


_ALIGNERS: dict[bytes, Aligner] = {}


def _aligner(files: tuple[bytes, bytes]) -> Aligner:
    """This worker's aligner for the two files; later tasks of the worker find it warm."""
    digest = b"".join(hashlib.sha256(file).digest() for file in files)
    if digest not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[digest] = Aligner(*files)
    return _ALIGNERS[digest]


class PairBitmaps:
    """For each pair of a block, and each bit of the number of its links in a document, a bitmap of the documents.

    A bitmap with few documents is stored as the list of their places. ``pair`` and
    ``plane`` describe the bitmaps, ``listed`` says how many places one has, or -1 for plain bits.
    """

    def __init__(self, documents: int, pair: np.ndarray, plane: np.ndarray, listed: np.ndarray, places: np.ndarray, bits: np.ndarray):
        self.documents, self.pair, self.plane, self.listed = documents, pair, plane, listed
        self.places, self.bits = places, bits.reshape(-1, -(-documents // 8) or 1)

    @classmethod
    def build(cls, links: list[np.ndarray]) -> PairBitmaps:
        """``links`` has the linked pairs of each document, repeated as often as they occur."""
        count = len(links)
        pairs, back = np.unique(np.concatenate([np.zeros(0, np.int64), *links]), return_inverse=True)
        held, times = np.unique(back * count + np.repeat(np.arange(count), [len(own) for own in links]), return_counts=True)
        pair, plane, listed, places, bits = [], [], [], [], []
        for bit in range(int(times.max(initial=0)).bit_length()):
            own = held[times >> bit & 1 > 0]
            row, place = own // count, own % count
            rows, first, size = np.unique(row, return_index=True, return_counts=True)
            dense = 16 * size >= count
            in_bits = np.repeat(dense, size)
            full = np.zeros((dense.sum(), count), bool)
            full[(np.cumsum(dense) - 1)[np.repeat(np.arange(len(rows)), size)[in_bits]], place[in_bits]] = True
            pair.append(pairs[rows])
            plane.append(np.full(len(rows), bit, np.uint8))
            listed.append(np.where(dense, -1, size).astype(np.int32))
            places.append(place[~in_bits].astype(np.uint16))
            bits.append(np.packbits(full, axis=1, bitorder="little").ravel())
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        return cls(count, join(pair, np.int64), join(plane, np.uint8), join(listed, np.int32), join(places, np.uint16), join(bits, np.uint8))

    def _entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The bitmap and the document of every bit that is set."""
        dense = np.flatnonzero(self.listed < 0)
        row, place = np.nonzero(np.unpackbits(self.bits, axis=1, count=self.documents, bitorder="little")) if len(dense) else ([], [])
        lists = np.repeat(np.arange(len(self.listed)), np.maximum(self.listed, 0))
        return np.concatenate([lists, dense[row]]).astype(np.int64), np.concatenate([self.places, place]).astype(np.int64)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair with its links, from the bits of each plane, and its documents, from the planes merged by OR."""
        pairs, row = np.unique(self.pair, return_inverse=True)
        size = self.listed.astype(np.int64)
        size[size < 0] = np.bitwise_count(self.bits).sum(1, dtype=np.int64) if (size < 0).any() else 0
        links, documents = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        np.add.at(links, row, size << self.plane.astype(np.int64))
        bitmap, place = self._entries()
        np.add.at(documents, np.unique(row[bitmap] * self.documents + place) // max(self.documents, 1), 1)
        return pairs, links, documents

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Per document, the sum over its links of the value that their pair's bitmaps have."""
        bitmap, place = self._entries()
        total = np.zeros(self.documents, np.int64)
        np.add.at(total, place, values[bitmap] << self.plane[bitmap].astype(np.int64))
        return total


_BITMAPS = {"pair": "<i8", "plane": "u1", "listed": "<i4", "places": "<u2", "bits": "u1"}
_TOTALS = {"n_a": "long", "n_b": "long", "n_links": "long", "groups_sha256": "string"}


def _index(files: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(files.value)
    for batch in batches:
        texts, keys = batch.column("text").to_pylist(), batch.column("key")
        for block, upto in groups(texts, BLOCK_CHARACTERS):
            for start in range(block, upto, _BLOCK_DOCUMENTS):
                end = min(upto, start + _BLOCK_DOCUMENTS)
                written, a, b, links = zip(*[one for i, j in groups(texts[start:end], 1_000_000) for one in aligner.align(texts[start + i : start + j])], strict=True)
                bitmaps = PairBitmaps.build(list(links))
                digests = [hashlib.sha256(own).hexdigest() if own else "" for own in written]
                columns = [keys.slice(start, end - start).to_pylist(), a, b, [len(own) for own in links], digests]
                kinds = [keys.type, pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[pa.array([column], pa.list_(kind)) for column, kind in zip(columns, kinds, strict=True)],
                        *[pa.array([getattr(bitmaps, name).astype(kind).tobytes()], pa.binary()) for name, kind in _BITMAPS.items()],
                    ],
                    ["key", *_TOTALS, *_BITMAPS],
                )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, PairBitmaps]]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            arrays = [np.frombuffer(block[name].as_buffer(), kind) for name, kind in _BITMAPS.items()]
            yield block, PairBitmaps(len(block["key"]), *arrays)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bitmaps in _blocks(batches):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, bitmaps.counts())), ["pair", "n_links", "n_docs"])


def index_alignments(docs: DataFrame, file_a: bytes, file_b: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every whole text and store the index, one row per block of documents.

    A text has a space put before it. Texts that are null or empty, and those whose tokens
    don't give back their bytes, have no links. Repeated rows all count. Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"key array<{kind}>", *(f"{name} array<{of}>" for name, of in _TOTALS.items()), *(f"{name} binary" for name in _BITMAPS)])
    files = docs.sparkSession.sparkContext.broadcast((file_a, file_b))
    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(partial(_index, files), schema), "token-alignment")


def count_pairs(index: DataFrame) -> DataFrame:
    """``pair``, ``n_links`` and ``n_docs`` of all linked pairs; a pair is ``a * pieces + b``.

    Tokens that end together spell the same bytes, so one is the end of the other. There are
    therefore never more pairs than bytes in both vocabularies, however large the corpus is.
    """
    return (
        index.select("key", *_BITMAPS)
        .mapInArrow(_pair_counts, "pair long, n_links long, n_docs long")
        .groupBy("pair")
        .agg(F.sum("n_links").alias("n_links"), F.sum("n_docs").alias("n_docs"))
    )


def _returned(scores: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = scores.value
    for block, bitmaps in _blocks(batches):
        at = np.searchsorted(pairs, bitmaps.pair)
        yield pa.RecordBatch.from_arrays(
            [*(block[name].values for name in ("key", *_TOTALS)), bitmaps.spread(best[at]), bitmaps.spread(counts[at])],
            ["key", *_TOTALS, "n_best", "count_sum"],
        )


def score_alignments(index: DataFrame, pieces: int, *, key: str = "doc_id") -> DataFrame:
    """Per document: its A and B tokens, links, and how common their pairs are in the whole corpus.

    ``n_best`` counts the links whose pair is the most frequent one of its B token, ties
    included, and ``count_sum`` adds up the pairs' frequencies over the links. ``groups_sha256`` is the
    digest of the aligned ids, written as ``a1,a2|b1;a3|b2,b3``, and empty without tokens.
    """
    highest = F.max("n_links").over(Window.partitionBy(F.col("pair") % pieces))
    table = count_pairs(index).select("pair", "n_links", (F.col("n_links") == highest).cast("long").alias("best")).toArrow().sort_by("pair")
    scores = index.sparkSession.sparkContext.broadcast(tuple(table.column(name).to_numpy() for name in ("pair", "n_links", "best")))
    kind = index.schema["key"].dataType.elementType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{name} {of}" for name, of in _TOTALS.items()), "n_best long", "count_sum long"])
    return index.mapInArrow(partial(_returned, scores), schema).withColumnRenamed("key", key)


def align_tokens(docs: DataFrame, file_a: bytes, file_b: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the alignments of all texts (:func:`index_alignments`) and score them (:func:`score_alignments`)."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=file_b).vocab_size()
    return score_alignments(index_alignments(docs, file_a, file_b, key=key, text=text), pieces, key=key)
