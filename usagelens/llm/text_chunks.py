"""Token ids of whole texts, encoding each distinct chunk of text once per worker.

Tokenizers that split at white space give the same ids whether they get a text
whole or in chunks cut at single spaces between other characters. Frequent
chunks then cost a dictionary lookup.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np

_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters, and ASCII characters that are neither letters, spaces nor apostrophes.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_OTHERS = "\x00-\x1f!-&(-@\\[-`{-\x7f"
_RUNS = re.compile(f"[{_LETTERS}]+|[{_OTHERS}]+")
_ALL_RUNS = re.compile(f"[{_LETTERS}{_OTHERS}]+")
#: The usual chunk: a word, with a punctuation mark or without.
_WORD_AND_MARK = re.compile(f"([{_LETTERS}]+)([.,;:!?]?)")
_SPACES = re.compile(r"\s\s")
_REMEMBERED_CHUNKS = 900_000


def chunks(text: str | None) -> list[str]:
    """The parts of a text; all but the first keep the space before them."""
    if not text:
        return []
    parts = _LONE_SPACE.split(text) if _SPACE_BESIDE_SPACE.search(text) else text.split(" ")
    if parts[0] == "" or parts[-1] == "":  # a space at either end of the text
        return [text]
    return parts


class ChunkEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Special strings in a text get the library's default treatment. A new chunk is
    put together from its runs of letters and of other characters, because such
    tokenizers never merge across the two.
    """

    def __init__(self, tokenizer_file: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each Spark task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        settings = json.loads(tokenizer_file)
        self._special = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)")
        suffix = settings["model"].get("end_of_word_suffix")
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        # One id of each word shows where it ends or starts.
        self._at_end = bool(suffix)
        self._lowers = '"Lowercase"' in json.dumps(settings.get("normalizer"))
        self._marks = np.array([t.endswith(suffix) if suffix else t.startswith("Ġ") for t in tokens])
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._later) + len(self._first) > _REMEMBERED_CHUNKS:
            self._first.clear()
            self._later.clear()
        split = [chunks(self._plain(text)) for text in texts]
        self._learn_chunks({parts[0] for parts in split if parts}, self._first, "")
        self._learn_chunks(set().union(*[parts[1:] for parts in split]), self._later, " ")
        for parts in split:
            yield self._first[parts[0]] + b"".join(map(self._later.__getitem__, parts[1:])) if parts else b""

    def _plain(self, text: str | None) -> str | None:
        """The text without differences that the tokenizer drops, so that it has fewer distinct chunks."""
        if text and self._at_end:  # such tokenizers only split at white space
            text = text.replace("\n", " ")
        return text.lower() if text and self._lowers and text.isascii() else text

    def _learn_chunks(self, parts: set[str], known: dict[str, bytes], before: str) -> None:
        """``before`` stands before each part in its text; what ``known`` holds was encoded with it."""
        new = parts.difference(known)
        marked, composed, whole, inner = [], {}, set(), set()
        for part in new:
            if usual := _WORD_AND_MARK.fullmatch(part):
                word, mark = usual.groups()
                whole.add(word)
                if mark:
                    marked.append((part, word, mark))
            elif _ALL_RUNS.fullmatch(part) and not _SPACES.search(part) and not self._special.search(part):
                runs = composed[part] = _RUNS.findall(part)
                whole.add(runs[0])
                inner.update(runs[1:])
            else:
                whole.add(part)
        inner.update({mark for _, _, mark in marked})
        self._learn(whole.difference(known), known, before)
        self._learn(inner.difference(self._first), self._first, "")
        first = self._first
        known.update({part: known[word] + first[mark] for part, word, mark in marked})
        for part, runs in composed.items():
            if len(runs) > 1:
                known[part] = known[runs[0]] + b"".join([first[run] for run in runs[1:]])

    def _learn(self, parts: set[str], known: dict[str, bytes], before: str) -> None:
        words = [part for part in parts if before and part.isalpha()]
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join([before + word for word in some])], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(self._marks[ids])
            if len(marks) == len(some):
                ends = [0, *(4 * (marks + 1)).tolist()] if self._at_end else [*(4 * marks).tolist(), 4 * len(ids)]
                data = ids.tobytes()
                known.update(zip(some, [data[a:b] for a, b in zip(ends, ends[1:])]))
        rest = [part for part in parts if part not in known]
        encoded = self._tokenizer.encode_batch_fast([before + part for part in rest], add_special_tokens=False)
        known.update((part, np.array(e.ids, "<u4").tobytes()) for part, e in zip(rest, encoded))


_ENCODERS: dict[bytes, ChunkEncoder] = {}


def encoder(tokenizer_file: bytes) -> ChunkEncoder:
    """This worker's encoder for the file; later tasks of the worker find it warm."""
    digest = hashlib.sha256(tokenizer_file).digest()
    if digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[digest] = ChunkEncoder(tokenizer_file)
    return _ENCODERS[digest]


def groups(texts: list[str | None], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about so many characters, one text at least."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
