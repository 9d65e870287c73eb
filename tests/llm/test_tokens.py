"""Token counts, token files and pieces against the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import pytest

from usagelens.llm import sentence_pieces, token_counts, token_files
from usagelens.llm.scratch import new_folder


def library_ids(data: bytes, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    library_ids.known = getattr(library_ids, "known", {})
    tokenizer = library_ids.known.setdefault(data, None) or Tokenizer.from_buffer(data)
    library_ids.known[data] = tokenizer
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library_and_are_cached(spark, make_docs, odd_texts, tokenizer_file):
    data, cache = tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "cache")
    docs = make_docs(odd_texts)
    for _ in range(2):
        found = token_counts.count_tokens(docs, data, cache).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == [
            (key, len((text or "").encode()), len(library_ids(data, text))) for key, text in odd_texts
        ]
        # The second call encodes nothing: the cache holds each content once.
        assert spark.read.parquet(cache).count() == len({text or "" for _, text in odd_texts})
    assert token_counts.count_tokens(docs.limit(0), data, cache).count() == 0


def test_token_files_give_back_the_ids_in_order(spark, make_docs, odd_texts, tokenizer_file, monkeypatch):
    data = tokenizer_file("word_bpe_49k.json")
    texts = [*odd_texts, (None, "no key"), (3, "a repeated key")]
    folder = new_folder(spark, "files")
    token_files.write_token_files(make_docs(texts), folder, data, end_id=2)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (key, text) in zip(found, sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        ids = [*library_ids(data, text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)
    empty = new_folder(spark, "files")
    token_files.write_token_files(make_docs(texts).limit(0), empty, data)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("largest", [1, 200, 70_000, 20_000_000])
@pytest.mark.parametrize("count", [0, 1, 4, 1003])
def test_packing_is_an_exact_round_trip(largest, count):
    ids = np.random.default_rng(0).integers(0, largest, count).astype("<u4")
    assert (token_files.unpack(*token_files.pack(ids), count) == ids).all()


def test_pieces_equal_the_library_and_decode(spark, make_docs, odd_texts, tokenizer_file):
    import sentencepiece

    data = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoded = sentence_pieces.encode_pieces(make_docs(odd_texts), data)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert found == {key: library.encode(text or "") for key, text in odd_texts}
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_pieces(encoded, data).collect()}
    assert decoded == {key: text or "" for key, text in odd_texts}
    assert sentence_pieces.encode_pieces(make_docs(odd_texts).limit(0), data).count() == 0


def test_random_letters_take_the_path_of_the_merges(tokenizer_file):
    import random

    import sentencepiece

    data, pick = tokenizer_file("piece_bpe_32k.model"), random.Random(3)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), sentence_pieces.PieceTransducer(data)
    for _ in range(2000):
        text = "".join(pick.choices("aeinorst  .é\n=1日", k=25))
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)
