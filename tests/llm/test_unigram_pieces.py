"""Unigram models and character maps against the library.

The models are put together here from made-up pieces and scores; nothing is trained.
"""

from __future__ import annotations

import itertools
import random
import struct

import numpy as np
import pytest
import sentencepiece

from usagelens.llm.sentence_pieces import PieceTransducer

TEXTS = ["", "  ", "ab  abc", " été ＡＢ ㌔ ﬁn　x ", "zz日本z\nq\tb", "각 한", "½ … ™ ́", "a​b\x07c"]


def field(number: int, value: int | float | bytes) -> bytes:
    """A field of a protocol buffer message."""

    def varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model(rule: str, byte_fallback: bool, extra: tuple[str, ...] = ()) -> bytes:
    pick = random.Random(5)
    pieces = [("<unk>", 0.0, 2)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256) if byte_fallback]
    texts = [*"▁abcefi", *("".join(p) for n in (2, 3) for p in itertools.product("▁abc", repeat=n) if "▁" not in p[1:]), *extra]
    # Eighths add up exactly in single precision, as the library does it.
    pieces += [(text, -pick.randint(8, 64) / 8, 1) for text in texts]
    model = b"".join(field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in pieces)
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    return model + field(2, field(3, 1) + field(35, int(byte_fallback))) + field(3, normaliser)


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(("rule", "extra"), [("identity", ()), ("nmt_nfkc", ()), ("nfkc_cf", ("a▁b", "c▁", "b▁a▁"))])
def test_cheapest_paths_equal_the_library(rule, extra, byte_fallback):
    model = unigram_model(rule, byte_fallback, extra)
    library, own, pick = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model), random.Random(1)
    drawn = ["".join(pick.choices("abcABé \nﬁ日é", k=pick.randint(1, 40))) for _ in range(1500)]
    for text in [*TEXTS, *drawn]:
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == library.encode(text), repr(text)
        if byte_fallback:
            assert own.decode(ids) == library.decode(ids.tolist()), repr(text)
