"""Scores, phrases and alignments against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from usagelens.llm import collocations, language_id, ngram_scores, token_alignment, toxicity


def test_scores_of_single_words_are_exact_and_longer_ones_tell_more(spark, make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(ngram_scores, "FREQUENT_WORDS", 10)  # so that most words take the join
    docs, seen = make_docs([*odd_texts, (None, "no key")]), make_docs(odd_texts[:50])
    model = ngram_scores.train_ngram_model(seen, order=3)
    found = ngram_scores.score_texts(docs, model).collect()
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]
    counts = Counter(token for _, text in odd_texts[:50] for token in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    wanted = {
        key: (len(own := tokens(text)), sum(t in counts for t in own), sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        for key, text in [*odd_texts, (None, "no key")]
    }
    assert len(found) == len(wanted)
    for row in found:
        assert (row.n_tokens, row.n_known) == wanted[row.doc_id][:2] and row.base_score == pytest.approx(wanted[row.doc_id][2])
        assert row.score <= 0 and (row.doc_id not in range(40) or row.score > row.base_score)
    assert ngram_scores.score_texts(docs.limit(0), model).count() == 0
    untrained = ngram_scores.train_ngram_model(docs.limit(0))
    assert {r.n_known for r in ngram_scores.score_texts(docs, untrained).collect()} == {0}


def test_a_filter_in_slices_gives_the_same_scores(spark, make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 50_000)
    docs = make_docs(odd_texts)
    model = ngram_scores.train_ngram_model(docs)
    whole = {r.doc_id: r.score for r in ngram_scores.score_texts(docs, model).collect()}
    monkeypatch.setattr(ngram_scores, "SLICE_BYTES", 1)
    assert len(list(model.slices())) > 3
    assert {r.doc_id: r.score for r in ngram_scores.score_texts(docs, model).collect()} == pytest.approx(whole)


def test_the_filter_gives_back_the_level_of_every_count():
    grams = np.random.default_rng(1).integers(1, 2**63, 5000, np.uint64)
    counts = np.random.default_rng(2).geometric(0.01, 5000)
    part = ngram_scores.FilterSlice(0, 1, [ngram_scores.filter_bits(grams, counts).tobytes()])
    levels = np.searchsorted(ngram_scores.STEPS, counts, "right") - 1
    found = part.levels(grams)
    assert (found >= levels).all() and (found == levels).mean() > 0.98
    assert (part.levels(grams ^ np.uint64(1)) > 0).mean() < 0.02


def plain_collocations(docs, least, most):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        absorbed = {part for p, a in phrases.items() for part in inner(p) if 100 * a >= 80 * f[part]}
        rows = []
        for p in phrases.keys() - absorbed:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), left, right))
        found += [(lang, n, p.decode(), -a, l, r, words[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BYTES_AT_ONCE", 2_000)  # several automata per task
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5_000)
    pick = random.Random(5)
    words = ["New", "york", "city", "hall", "of", "the", "é", "a", "a", "Of", "x."]
    docs = [(" ".join(pick.choices(words, k=pick.randint(0, 60))), pick.choice(["en", "fr", None])) for _ in range(400)]
    docs += [(None, "en"), ("", None), ("a " * 3000, "en"), ("the same line of text\n" * 40, "fr")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "text string, lang string, n int").repartition(3)
    found = collocations.mine_collocations(table, least=30, most=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 30, 50)
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_alignments_equal_a_plain_walk(spark, make_docs, odd_texts, tokenizer_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    texts = [*odd_texts, (700, "\nline\nline"), (701, "nul \0 inside"), (702, " lead"), (703, "tab\there  two"), (None, "no key")]

    def ends(ids, name, size):
        at = 0
        for token in ids:
            at += size(name(token), token)
            yield at, token

    def links(text):
        if not text:
            return None
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        pieces = "".join(chr(int(second.id_to_piece(k)[3:5], 16)) if second.is_byte(k) else second.id_to_piece(k).encode().decode("latin-1") for k in b)
        if pieces.encode("latin-1").decode().replace("▁", " ") != " " + text:
            return None
        ends_a = dict(ends(a, first.id_to_token, lambda name, _: len(name)))
        ends_b = dict(ends(b, second.id_to_piece, lambda name, k: 1 if second.is_byte(k) else len(name.replace("▁", " ").encode())))
        common = sorted(ends_a.keys() & ends_b.keys())
        groups = [
            "|".join(",".join(str(t) for end, t in own.items() if start < end <= stop) for own in (ends_a, ends_b)) for start, stop in zip([0, *common], common)
        ]
        return len(a), len(b), [(ends_a[end], ends_b[end]) for end in common], ";".join(groups)

    short = [(key, text) for key, text in texts if len(text or "") < 5000]
    found, wanted = {r.doc_id: r for r in token_alignment.align_tokens(make_docs(short), *files).collect()}, {key: links(text) for key, text in short}
    counts = Counter(pair for own in wanted.values() if own for pair in own[2])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for key, own in wanted.items():
        a, b, pairs, written = own or (0, 0, [], "")
        row = found[key]
        assert (row.n_a, row.n_b, row.n_links) == (a, b, len(pairs)), key
        assert (row.n_best, row.count_sum) == (sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
    assert token_alignment.align_tokens(make_docs(short).limit(0), *files).count() == 0


def test_pair_bitmaps_count_links_and_documents():
    pick = np.random.default_rng(4)
    links = [pick.integers(0, 30, pick.integers(0, 200)) for _ in range(50)]
    bitmaps = token_alignment.PairBitmaps.build(links)
    pairs, times, documents = bitmaps.counts()
    assert dict(zip(pairs.tolist(), times.tolist())) == Counter(np.concatenate(links).tolist())
    assert dict(zip(pairs.tolist(), documents.tolist())) == Counter(p for own in links for p in set(own.tolist()))
    assert bitmaps.spread(bitmaps.pair).tolist() == [int(own.sum()) for own in links]


def test_a_language_that_was_not_learned_is_rejected(spark, make_docs):
    words = {"aa": "lorem dolor amet sed quia nemo enim", "bb": "zwischen ueber mich dazu weil etwas", "cc": "kukka talvi joki yksi hyvä päivä"}
    pick = random.Random(2)
    text = lambda lang: " ".join(pick.choices(words[lang].split(), k=40))
    table = spark.createDataFrame([(k, text(lang := ("aa", "bb")[k % 2]), lang) for k in range(160)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(table)
    rejected = {r.doc_id: r.rejected for r in language_id.identify_language(make_docs([(k, text("cc" if k < 20 else "aa")) for k in range(40)]), model).collect()}
    assert rejected == {k: k < 20 for k in range(40)}


def test_words_between_two_quotations_are_not_quoted():
    # "grumblefish" stands for an insult.
    model = toxicity.ToxicityModel({(0, "grumblefish"): 1.0}, (1.0, 1.0, 0.0))
    quoted, between = model.measures('he: "you grumblefish", bye "x"'), model.measures('"hello" you grumblefish, bye "x"')
    assert between[0] > quoted[0]
