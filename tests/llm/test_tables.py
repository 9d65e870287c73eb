"""Shards, quality rules, the web archive and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from usagelens.llm import quality_rules, sharding, web_archive
from usagelens.llm.scratch import new_folder


def test_the_largest_shard_is_as_small_as_possible():
    pick = random.Random(1)
    for _ in range(500):
        sizes, shards = [pick.choice([0, 1, 2, 5, 30]) for _ in range(pick.randint(0, 8))], pick.randint(1, 5)
        ends = sharding.shard_ends(sizes, shards)
        assert len(ends) == shards and ends == sorted(ends) and ends[-1] == len(sizes)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True))
        every = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert largest(ends[:-1]) == min(map(largest, every))


def test_a_huge_group_leaves_the_other_shards_even():
    sizes = [10] * 1000 + [10_000] + [10] * 1000
    ends = sharding.shard_ends(sizes, 11)
    filled = sorted(sum(sizes[a:b]) for a, b in zip([0, *ends], ends))
    assert filled[-1] == 10_000 and filled[0] >= 0.9 * filled[-2]


def test_shards_keep_equal_texts_together(make_docs, odd_texts):
    texts = [*odd_texts, (None, "no key"), (None, "no key"), (3, "again")]
    found = sharding.balanced_shards(make_docs(texts), 7).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted(
        (key or -1, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for key, text in texts
    )
    slots, shards = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row.shard].append(row.slot)
        shards[row.text_crc32].add(row.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(7))
    assert all(len(own) == 1 for own in shards.values())
    assert sharding.balanced_shards(make_docs(texts).limit(0), 7).count() == 0


def test_quality_counts_equal_a_plain_count(make_docs, odd_texts):
    junk = [(500, "word ### " * 20), (501, "the cat sat on a mat and the cat sat on a mat and so on"), (502, None)]
    texts = [*odd_texts, *junk]
    found = {r.doc_id: r for r in quality_rules.judge_quality(make_docs(texts)).collect()}
    for key, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.kept and row.base_failed)
    assert found[0].kept and not found[500].kept and not found[502].kept
    assert quality_rules.judge_quality(make_docs(texts).limit(0)).count() == 0


def test_archive_gives_back_every_record(spark):
    html = "<p>same</p>"
    pages = [(1, "http://a/1", html), (2, None, html), (5, "u", "é"), (6, "u", None), (7, "u", ""), (None, "u", html)]
    table = spark.createDataFrame([(*page, "other") for page in pages], "page_id long, url string, html string, header string")
    folder = new_folder(spark, "archive")
    web_archive.write_archive(table, folder)
    found = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 5: ("response", None), 6: ("revisit", 7), 7: ("response", None), None: ("response", None)
    }
    for key, _, text in pages:
        data, row = (text or "").encode(), found[key]
        assert row.payload_bytes == len(data) and bytes(row.payload) == data
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert block.endswith((data if row.record_type == "response" else b"") + b"\r\n\r\n")
    # Two distinct payloads and the empty one are stored once each.
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    empty = new_folder(spark, "archive")
    web_archive.write_archive(table.limit(0), empty)
    assert web_archive.read_archive(spark, empty).count() == 0


def test_a_changed_payload_is_noticed(spark):
    folder, copy = new_folder(spark, "archive"), new_folder(spark, "archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), folder)
    spark.read.parquet(f"{folder}/payloads").selectExpr("payload_sha256", "cast('y' AS binary) AS payload").write.parquet(f"{copy}/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{copy}/records")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, copy).collect()


def test_pipeline_keeps_clean_documents(spark, tables_dir, make_docs, odd_texts, tokenizer_file):
    import corpus_pipeline

    tokenizer_file("piece_bpe_32k.model")
    folder = tables_dir(
        spark,
        {
            "documents": make_docs(odd_texts),
            "labels": spark.createDataFrame([(1, 0)], "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame([(1, odd_texts[9][1])], "item_id long, text string"),
        },
    )
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(40)) - found == {9}
    assert not found & set(range(40, 45))
