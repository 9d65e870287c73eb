"""Language identification and toxicity by their accuracy on texts held out."""

from __future__ import annotations

import random

import pytest

from usagelens.llm import language_id, toxicity

WORDS = {"aa": "lorem dolor amet sed quia nemo enim".split(), "bb": "zwischen ueber mich dazu weil etwas".split()}


def texts_in(language, count, seed, extra=()):
    pick = random.Random(seed)
    return [" ".join([*pick.choices(WORDS[language], k=40), *extra]) for _ in range(count)]


def test_languages_are_told_apart_and_odd_texts_rejected(spark, make_docs):
    labelled = [(k, text, lang) for lang in WORDS for k, text in enumerate(texts_in(lang, 80, 1), 1000 * (lang == "bb"))]
    table = spark.createDataFrame([*labelled, (5000, None, "aa"), (5001, "x", None), (None, "y", "aa")], "doc_id long, text string, lang string")
    model = language_id.train_language_model(table)
    assert model.languages == ["aa", "bb"]
    fresh = [(k, text) for k, text in enumerate([*texts_in("aa", 20, 2), *texts_in("bb", 20, 3), None, "", "12 !?", "amet"])]
    found = {r.doc_id: r for r in language_id.identify_language(make_docs(fresh), model).collect()}
    assert [found[k].lang_pred for k in range(40)] == ["aa"] * 20 + ["bb"] * 20
    assert all((found[k].lang_pred, found[k].score, found[k].rejected) == ("und", 0.0, True) for k in (40, 41, 42))
    docs = make_docs(fresh)
    kept = language_id.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if not r.rejected}
    untrained = language_id.train_language_model(table.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(docs, untrained).collect()} == {"und"}


@pytest.fixture(scope="module")
def model(spark, make_docs):
    # "grumblefish" stands for an insult; it is made up for the test.
    toxic, clean = texts_in("aa", 60, 4, ["grumblefish"]), texts_in("aa", 200, 5)
    docs = make_docs([*enumerate([*toxic, *clean]), (900, None)])
    labels = spark.createDataFrame([*((k, int(k < 60)) for k in range(260)), (900, 1), (901, None), (None, 1)], "doc_id long, toxic int")
    return toxicity.learn_toxicity(docs, labels)


def test_misspelled_terms_are_caught_and_quoted_ones_count_less(model, make_docs):
    plain = texts_in("aa", 1, 6)[0]
    texts = [f"{plain} grumblefish", f"{plain} grumbelfish", plain, None, "", f'{plain} he said "you grumblefish" then']
    docs = make_docs(list(enumerate(texts)))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert score[0] >= 0.5 and score[0] >= score[1] > score[2] and score[0] > score[5]
    assert max(score[2], score[3], score[4]) < 0.5
    kept = toxicity.keep_harmless(docs, model)
    assert kept.columns == docs.columns and {2, 3, 4} <= {r.doc_id for r in kept.collect()} == {k for k, s in score.items() if s < 0.5}


def test_matcher_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pick, end = random.Random(1), "\n"
    terms = ["abcab" + end, "bacabcabca" + end, "cabba", "aab" + end]
    matcher = toxicity.TermMatcher(terms)
    for _ in range(3000):
        word = "".join(pick.choices("abc", k=pick.randint(1, 12)))
        wanted = []
        for term in terms:
            edits = distance(word, term[:-1]) if term.endswith(end) else min(distance(word[:n], term) for n in range(len(word) + 1))
            if edits <= toxicity.allowed_edits(term):
                wanted.append((edits, term))
        found = matcher.match(word)
        assert (found and found[0]) == (min(wanted)[0] if wanted else None), word


def test_nothing_is_learned_without_both_classes(spark, make_docs):
    none = toxicity.learn_toxicity(make_docs([(1, "a b c")]), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert none.score("a b c") < 0.5
