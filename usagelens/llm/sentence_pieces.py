"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is composed of the normaliser, the trie of the pieces and the byte
fallback for characters that no piece has. Its arcs read a piece's characters and
write its id. In a unigram model an arc costs the negative log-probability of its piece,
and the cheapest path is the segmentation. A byte-pair model orders its merges, which path weights say like this: a
piece after another costs nothing if merging their characters alone leaves the
boundary between them in place, and infinitely much if not. Of all ways through
a text exactly one then has a finite weight, and it is the model's segmentation.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.character_map import CharacterMap

SPACE = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_UNIGRAM_MODEL, _BYTE_PAIR_MODEL = 1, 2
# How much more a character without a piece costs than the least likely piece.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_CHUNKS, _REMEMBERED_PAIRS = 400_000, 1_000_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbers and raw values of the fields of a protocol buffer message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    at = 0
    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at : at + size]
        at += size


class PieceTransducer:
    """A unigram or byte-pair ``.model`` file, compiled for encoding and decoding.

    The library adds up a unigram path in single precision over the whole text. Where two
    segmentations cost the same but for its rounding, it may choose the other one.
    """

    def __init__(self, model_file: bytes):
        model = list(_fields(model_file))
        trainer, normaliser = (dict(_fields(next((v for n, v in model if n == part), b""))) for part in (2, 3))
        kind_of_model = trainer.get(3, _UNIGRAM_MODEL)
        if kind_of_model not in (_UNIGRAM_MODEL, _BYTE_PAIR_MODEL) or trainer.get(24):
            raise ValueError("only unigram and byte-pair models with spaces before words are supported")
        self._find_path = self._cheapest_path if kind_of_model == _UNIGRAM_MODEL else self._shortest_path
        self._map = CharacterMap(normaliser[2]) if normaliser.get(2) else None
        self._unknown: int | None = None if trainer.get(35) else trainer.get(40, 0)
        self._dummy_prefix, self._strip = normaliser.get(3, 1), normaliser.get(4, 1)
        self._texts: list[bytes] = []
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids = [0] * 256
        for number, (_, message) in enumerate((n, v) for n, v in model if n == 1):
            piece = dict(_fields(message))
            text, kind = piece[1].decode(), piece.get(3, _NORMAL)
            self._texts.append(text.encode() if kind == _NORMAL else b"")
            if kind == _USER_DEFINED:
                raise ValueError("models with user-defined pieces are not supported")
            if kind == _UNKNOWN:
                self._texts[number] = trainer.get(44, " \u2047 ".encode())
            elif kind == _BYTE:
                self._texts[number] = bytes([int(text[3:5], 16)])
                self._byte_ids[int(text[3:5], 16)] = number
            elif kind == _NORMAL:
                self._ids[text], self._scores[text] = number, struct.unpack("<f", piece[2])[0]
        self._trie: dict = {}
        for text in self._ids:
            node = self._trie
            for character in text:
                node = node.setdefault(character, {})
            node[""] = text
        self._id_bytes = {text: struct.pack("<i", number) for text, number in self._ids.items()}
        self._neighbours = {pair for text in self._ids for pair in zip(text, text[1:])}
        self._dearest = _UNKNOWN_PENALTY - min(self._scores.values(), default=0.0)
        # No piece goes on with a space after another character, or holds a line feed: texts can be cut there.
        self._chunk = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        if any(SPACE in text.lstrip(SPACE) or "\n" in text for text in self._ids):
            if kind_of_model == _BYTE_PAIR_MODEL:
                raise ValueError("this byte-pair model has pieces that go across words")
            self._chunk = re.compile(".+", re.DOTALL)
        self._edges: dict[str, tuple[list, list]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}

    def _growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What the first and the last character belong to while merges build a piece.

        Each step has the part and the score of the merge that ends it.
        """
        if piece in self._edges:
            return self._edges[piece]
        parts, first, last, worst = list(piece), [], [], float("inf")
        while len(parts) > 1:
            merges = [(-self._scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not merges:
                break  # merges never make this piece
            cost, k = min(merges)
            worst = min(worst, -cost)  # a merge only made possible by a later one comes after it
            if k == 0:
                first.append((parts[0], worst))
            if k == len(parts) - 2:
                last.append((parts[-1], worst))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        never = float("-inf")
        found = self._edges[piece] = ([*first, (parts[0], never)], [*last, (parts[-1], never)])
        return found

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves the boundary between them."""
        ends, starts = self._growth(left)[1], self._growth(right)[0]
        i = j = 0
        while True:
            (end, end_merge), (start, start_merge) = ends[i], starts[j]
            across = self._scores.get(end + start)
            # The best score merges first, and of equal ones the leftmost.
            if across is not None and across > end_merge and across >= start_merge:
                return False
            if i == len(ends) - 1 and j == len(starts) - 1:
                return True
            if end_merge >= start_merge and i < len(ends) - 1:
                i += 1
            else:
                j += 1

    def _fallback(self, character: str) -> bytes:
        """The ids of a character that no piece has: its bytes, or the unknown piece."""
        ids = [self._byte_ids[b] for b in character.encode("utf-8", "replace")] if self._unknown is None else [self._unknown]
        return np.array(ids, "<i4").tobytes()

    def _cheapest_path(self, chunk: str) -> bytes:
        """The ids on the path of least cost; of equal ones, that whose last piece is longer."""
        costs, last = [0.0, *[float("inf")] * len(chunk)], [""] * (len(chunk) + 1)
        for start in range(len(chunk)):
            so_far, alone = costs[start], False
            for piece in self._pieces_at(chunk, start):
                end, cost = start + len(piece), so_far - self._scores[piece]
                alone |= len(piece) == 1
                if cost < costs[end]:
                    costs[end], last[end] = cost, piece
            if not alone and so_far + self._dearest < costs[start + 1]:
                costs[start + 1], last[start + 1] = so_far + self._dearest, ""
        ids, end = [], len(chunk)
        while end:
            ids.append(self._id_bytes[last[end]] if last[end] else self._fallback(chunk[end - 1]))
            end -= len(last[end]) or 1
        return b"".join(reversed(ids))

    def _shortest_path(self, chunk: str) -> bytes:
        """The ids on the only path of finite weight, found by trying longer pieces first."""
        if chunk not in self._trie and len(chunk) == 1:
            return self._fallback(chunk)
        if len(self._pairs) > _REMEMBERED_PAIRS:
            self._pairs.clear()
        size, pairs = len(chunk), self._pairs
        path: list[str] = []
        before, at, ways = "", 0, [self._pieces_at(chunk, 0)]
        tried = {0}  # only one path of finite weight leads to each place, so a second visit can't do better
        while at < size:
            if not ways[-1]:
                ways.pop()
                at -= len(path.pop())
                before = path[-1] if path else ""
                continue
            piece = ways[-1].pop()
            if at + len(piece) in tried:
                continue
            stays = pairs.get((before, piece))
            if stays is None:
                stays = pairs[before, piece] = self._stays(before, piece) if before else self._growth(piece)[0][-1][0] == piece
            if stays:
                path.append(piece)
                before, at = piece, at + len(piece)
                tried.add(at)
                ways.append(self._pieces_at(chunk, at))
        return b"".join(map(self._id_bytes.__getitem__, path))

    def _pieces_at(self, chunk: str, start: int) -> list[str]:
        """The pieces that the trie finds from there on, the longest last."""
        found, node = [], self._trie
        for character in chunk[start:]:
            node = node.get(character)
            if node is None:
                break
            if "" in node:
                found.append(node[""])
        return found

    def _learn(self, chunk: str) -> bytes:
        """The ids of a new chunk, from parts between which no piece can lie."""
        cuts = [k for k, pair in enumerate(zip(chunk, chunk[1:]), 1) if pair not in self._neighbours]
        known, ids = self._known, []
        for start, end in zip([0, *cuts], [*cuts, len(chunk)]):
            part = chunk[start:end]
            if part not in known:
                known[part] = self._find_path(part)
            ids.append(known[part])
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers, without begin or end."""
        if self._map and text:
            text = self._map.apply(text)
        if self._strip and text:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return b""
        if len(self._known) > _REMEMBERED_CHUNKS:
            self._known.clear()
        chunks = self._chunk.findall((SPACE if self._dummy_prefix else "") + text.replace(" ", SPACE))
        known = self._known
        for chunk in set(chunks).difference(known):
            known[chunk] = self._learn(chunk)
        encoded = b"".join(map(known.__getitem__, chunks))
        if self._unknown is None:
            return encoded
        ids = np.frombuffer(encoded, "<i4")
        again = (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)  # a run of unknown characters is one piece
        return ids[np.append(True, ~again)].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self._dummy_prefix and text.startswith(" ") else text


_TRANSDUCERS: dict[bytes, PieceTransducer] = {}


def transducer(model_file: bytes) -> PieceTransducer:
    """This worker's transducer for the file."""
    digest = hashlib.sha256(model_file).digest()
    if digest not in _TRANSDUCERS:
        _TRANSDUCERS.clear()
        _TRANSDUCERS[digest] = PieceTransducer(model_file)
    return _TRANSDUCERS[digest]


def _encode(model: Broadcast, checksum: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = transducer(model.value)
    for batch in batches:
        encoded = [pieces.encode(text) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
        found = {"key": batch.column("key"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))}
        if checksum:
            texts = (pieces.decode(np.frombuffer(ids, "<i4")) for ids in encoded)
            found["decoded_crc32"] = pa.array([zlib.crc32(text.encode()) for text in texts], pa.int64())
        yield pa.RecordBatch.from_pydict(found)


def _decode(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = transducer(model.value).decode
    for batch in batches:
        texts = [decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])


def encode_pieces(
    docs: DataFrame, model_file: bytes, *, key: str = "doc_id", text: str = "text", decoded_checksum: bool = False
) -> DataFrame:
    """The key and the piece ``ids`` of every row, whole texts, without begin or end.

    ``decoded_checksum`` adds ``decoded_crc32``, the CRC-32 of the UTF-8 text that
    the ids decode to, which shows whether the text survives. Null and empty texts
    have no ids. Repeated rows are all returned, and other columns are ignored.
    """
    model, kind = docs.sparkSession.sparkContext.broadcast(model_file), docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, ids array<int>" + ", decoded_crc32 long" * decoded_checksum
    return rows.mapInArrow(partial(_encode, model, decoded_checksum), schema).withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model_file: bytes, *, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The key and the ``text`` of every row of piece ids; null stays null."""
    model, kind = encoded.sparkSession.sparkContext.broadcast(model_file), encoded.schema[key].dataType.simpleString()
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(partial(_decode, model), f"key {kind}, text string").withColumnRenamed("key", key)
