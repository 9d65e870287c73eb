"""The character map of a SentencePiece model: which character sequences its normaliser rewrites."""

from __future__ import annotations

import re

import numpy as np


def _rules(data: bytes) -> dict[str, str]:
    """All rules of a stored map: a double-array trie of the sequences, then what they become.

    In a unit of the array, the low byte is the label, bit 8 says that a sequence ends there,
    and the bits from 10 on lead to the children, in steps of 256 if bit 9 is set.
    """
    size = int.from_bytes(data[:4], "little")
    units, texts = np.frombuffer(data[4 : 4 + size], "<u4").astype(np.int64), data[4 + size :]
    labels, found, open_nodes = np.arange(1, 256), {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        unit = int(units[node])
        children = node ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))
        if unit >> 8 & 1:
            start = int(units[children]) & 0x7FFFFFFF
            found[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
        places = children ^ labels
        inside = places < len(units)
        places, own = places[inside], labels[inside]
        for place, label in zip(*(a[units[places] & 0x800000FF == own] for a in (places, own))):
            open_nodes.append((int(place), key + bytes([label])))
    return found


class CharacterMap:
    """Rewrites texts from left to right, always by the longest sequence that has a rule."""

    def __init__(self, data: bytes):
        self._rules = _rules(data)
        self._longest = max(map(len, self._rules), default=0)
        single = "".join(map(re.escape, sorted(key for key in self._rules if len(key) == 1)))
        later = "".join(map(re.escape, sorted({character for key in self._rules for character in key[1:]})))
        # Only these parts of a text can have a rule.
        parts = [f".[{later}]+"] * bool(later) + [f"[{single}]"] * bool(single)
        self._parts = re.compile("|".join(parts) or "(?!)", re.DOTALL)

    def _rewrite(self, part: re.Match) -> str:
        text, at, out = part[0], 0, []
        while at < len(text):
            for end in range(min(len(text), at + self._longest), at, -1):
                if text[at:end] in self._rules:
                    out.append(self._rules[text[at:end]])
                    break
            else:
                end = at + 1
                out.append(text[at])
            at = end
        return "".join(out)

    def apply(self, text: str) -> str:
        return self._parts.sub(self._rewrite, text)
