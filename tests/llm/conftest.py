"""Small corpora made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, rep string, `key` string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents with columns whose names the operators use themselves."""

    def make(texts: list[tuple]) -> object:
        rows = [(key, text, "xx", "other", "other", "other") for key, text in texts]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Invented texts: near and exact copies, null, empty, blank, very long and very short ones."""
    pick = random.Random(7)
    words = ["river", "Stone", "the", "of", "and", "é", "naïve", "x1", "blue,", "sky.", "to", "was", "12", "ocean's", "a", "fig", "owl", "ash"]
    texts = [" ".join(pick.choices(words, k=pick.randint(12, 60))) for _ in range(40)]
    near = [t + " and one more" for t in texts[:8]]
    lines = "\n".join(["the same line of the text"] * 30)
    long = " ".join(pick.choices(words, k=30_000))
    odd = [None, None, "", "", " ", "\n\n", "one", "one", "two words", "*** ### $$$", "a  b   c \n d\t ", lines, long, long, "日本語 テキスト 🙂", "<|endoftext|> x"]
    return list(enumerate([*texts, *texts[:5], *near, *odd]))


@pytest.fixture(scope="session")
def tokenizer_file():
    """Reads a file of public tokenizers from the folder that TOKENIZER_DIR names."""

    def read(name: str) -> bytes:
        if not os.environ.get("TOKENIZER_DIR"):
            pytest.skip("TOKENIZER_DIR is not set")
        return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()

    return read
