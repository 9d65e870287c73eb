"""Toxicity scores from a learned lexicon that also matches misspelled terms."""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import keep_rows, sampled_keys

_WORD = re.compile(r"\w+")
#: At most so many labelled texts of each class are used to learn the lexicon.
TOXIC_TEXTS, CLEAN_TEXTS = 1_500, 4_500
_END = "\n"  # closes a term that must be a whole word
_SHORTEST, _LONGEST = 4, 16
_REMEMBERED = 400_000
#: Matches that clean texts have more than a seventh as often as toxic ones count for nothing.
LEAST_WEIGHT = 2.0

#: Characters before and after a term that show whether it is quoted or aimed at someone.
WINDOW = 40
#: From an opening mark to the next closing one in the same line.
_QUOTATION = re.compile('["“„«‹][^"“”„«»‹›\n]*["”“»›]')
#: Words by which English, French, German and Spanish texts report what others said.
_REPORTED = re.compile(r"\b(said|says|called|wrote|quote|quoted|dit|écrit|sagte|schrieb|dijo|escribió)\b")


def allowed_edits(term: str) -> int:
    """How many characters of a term may be missing, added or replaced."""
    length = len(term.removesuffix(_END))
    return 0 if length < 5 else 1 if length < 10 else 2


class _State:
    """A set of places in the trie, each with the edits so far, and the best open term already passed."""

    __slots__ = ("moves", "open", "places")

    def __init__(self, places: dict[str, int], passed: tuple[int, str] | None):
        self.places, self.open, self.moves = places, passed, {}


class TermMatcher:
    """The Levenshtein automata of all terms at once, walking the trie of the terms.

    States are made when a word first needs them. A term that ends in a line feed
    matches whole words; any other term matches the words that begin with it.
    """

    def __init__(self, terms: Iterable[str]):
        self._terms = set(terms)
        self._edits: dict[str, int] = {"": 0}
        self._children: dict[str, set[str]] = defaultdict(set)
        for term in self._terms:
            for end in range(len(term) + 1):
                self._edits[term[:end]] = max(self._edits.get(term[:end], 0), allowed_edits(term))
                if end:
                    self._children[term[: end - 1]].add(term[end - 1])
        self._states: dict[tuple, _State] = {}
        self._start = self._state({"": 0}, None)

    def _state(self, places: dict[str, int], passed: tuple[int, str] | None) -> _State:
        waiting = list(places)
        while waiting:  # a missing character moves on in the trie alone
            at = waiting.pop()
            for child in self._children.get(at, ()):
                to, edits = at + child, places[at] + 1
                if child != _END and edits <= self._edits[to] and edits < places.get(to, 99):
                    places[to] = edits
                    waiting.append(to)
        found = [(edits, at) for at, edits in places.items() if at in self._terms and edits <= allowed_edits(at)]
        passed = min([*found, *([passed] if passed else [])], default=None)
        return self._states.setdefault((frozenset(places.items()), passed), _State(places, passed))

    def _next(self, state: _State, character: str) -> _State:
        places: dict[str, int] = {}

        def reach(at: str, edits: int) -> None:
            if edits <= self._edits[at] and edits < places.get(at, 99):
                places[at] = edits

        for at, edits in state.places.items():
            reach(at, edits + 1)
            for child in self._children.get(at, ()):
                if child != _END:
                    reach(at + child, edits + (child != character))
        move = state.moves[character] = self._state(places, state.open)
        return move

    def match(self, word: str) -> tuple[int, str] | None:
        """The fewest edits that make the word match a term, and that term."""
        state = self._start
        for character in word:
            state = state.moves.get(character) or self._next(state, character)
            if not state.places:
                return state.open
        whole = [(e, at + _END) for at, e in state.places.items() if at + _END in self._terms and e <= allowed_edits(at)]
        return min([*whole, *([state.open] if state.open else [])], default=None)


class _Matches(dict):
    """Word to match; forgets everything when full."""

    def __init__(self, matcher: TermMatcher):
        self._matcher = matcher

    def __missing__(self, word: str) -> tuple[int, str] | None:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[word] = self._matcher.match(word)
        return found


@dataclass
class ToxicityModel:
    """``weights`` has the terms and, for each number of edits, how strongly a match speaks for toxicity."""

    weights: dict[tuple[int, str], float] = field(default_factory=dict)
    #: Of the logistic regression: for the strength, for the strength per 100 words, and the offset.
    scale: tuple[float, float, float] = (1.0, 0.0, -1.0)

    def __post_init__(self) -> None:
        self._matches = _Matches(TermMatcher({term for _, term in self.weights}))

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.scale)

    def matches(self, words: list[str]) -> set[tuple[int, str]]:
        found = set(map(self._matches.__getitem__, words))
        found.discard(None)
        return found

    def measures(self, text: str | None) -> tuple[float, float, float]:
        """The inputs of the logistic regression."""
        lower = (text or "").lower()
        words = _WORD.findall(lower)
        if not any(self.weights.get(found) for found in self.matches(words)):
            return 0.0, 0.0, 1.0
        strength = self._strength(lower)
        return math.log1p(strength), math.log1p(100 * strength / len(words)), 1.0

    def _strength(self, lower: str) -> float:
        """The weights of all matches, each by what its window says."""
        hits = [(word.span(), found) for word in _WORD.finditer(lower) if self.weights.get(found := self._matches[word[0]])]
        quotations = [quotation.span() for quotation in _QUOTATION.finditer(lower)] if hits else []
        total = 0.0
        for k, ((start, end), found) in enumerate(hits):
            before, after = lower[max(0, start - WINDOW) : start], lower[end : end + WINDOW]
            context = 1.0
            at = bisect.bisect(quotations, (start, end)) - 1
            if at >= 0 and end <= quotations[at][1]:
                context *= 0.25
            if _REPORTED.search(before) or _REPORTED.search(after):
                context *= 0.5
            if any(0 <= k + step < len(hits) and abs(hits[k + step][0][0] - start) <= WINDOW for step in (-1, 1)):
                context *= 1.25
            total += context * self.weights[found]
        return total

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(self.scale, self.measures(text), strict=True))))))


def _learn_terms(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Words and beginnings of words that are common in toxic texts and all but absent from clean ones."""
    stems = lambda words: {(word + _END)[:end] for word in words for end in range(_SHORTEST, min(_LONGEST, len(word) + 1) + 1)}
    found = Counter(stem for words in toxic for stem in stems(words))
    # So many toxic texts and no clean one would be a matter of chance for one stem in a million.
    least = max(3, math.ceil(math.log(1e-6) / math.log(len(toxic) / (len(toxic) + len(clean) + 1))))
    found = {stem: n for stem, n in found.items() if n >= least}
    elsewhere = Counter(stem for words in clean for stem in stems(words) if stem in found)
    telling = {s: n for s, n in found.items() if n / len(toxic) >= 20 * (elsewhere[s] + 0.5) / (len(clean) + 1)}
    children = defaultdict(list)
    for stem in telling:
        children[stem[:-1]].append(stem)
    terms = set()
    for stem in telling:
        if stem[:-1] not in telling:  # the shortest; follow it as long as one way on is usual
            while longer := [s for s in children[stem] if telling[s] >= 0.8 * telling[stem]]:
                stem = max(longer, key=telling.__getitem__)
            terms.add(stem)
    return terms


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    toxic_texts: int = TOXIC_TEXTS,
    clean_texts: int = CLEAN_TEXTS,
) -> ToxicityModel:
    """Learn the lexicon, the weight of each kind of match and the scale of the scores.

    ``labels`` has the key and the label, 1 for toxic and 0 for clean. At most the
    given numbers of labels of each class are used, chosen by a hash of the key.
    Null keys, texts and labels don't count. Without texts of both classes the
    lexicon is empty and every text scores under one half.
    """
    sample = [
        sampled_keys(labels.filter(F.col(label) == value), key, most).withColumn("label", F.lit(value))
        for value, most in ((1, toxic_texts), (0, clean_texts))
    ]
    rows = docs.select(key, F.col(text).alias("text")).dropna().join(F.broadcast(sample[0].unionAll(sample[1])), key).collect()
    rows.sort(key=lambda row: (row[key], row["text"]))
    chosen = {value: [row["text"] for row in rows if row["label"] == value] for value in (1, 0)}
    if not chosen[0] or not chosen[1]:
        return ToxicityModel()
    words = {value: [set(_WORD.findall(t.lower())) for t in texts] for value, texts in chosen.items()}
    terms = _learn_terms(words[1], words[0])
    draft = ToxicityModel({(edits, term): 1.0 for term in terms for edits in range(allowed_edits(term) + 1)})
    seen = {value: Counter(found for t in texts for found in draft.matches(_WORD.findall(t.lower()))) for value, texts in chosen.items()}
    rate = lambda found, value: (seen[value][found] + 0.5) / (len(chosen[value]) + 1)
    weights = {}
    for edits, term in sorted(draft.weights):
        found, weight = (edits, term), math.log(rate((edits, term), 1) / rate((edits, term), 0))
        if not seen[1][found] + seen[0][found]:  # a misspelling that no text has counts for half of the term
            weight = weights.get((0, term), 0.0) / 2
        weights[found] = weight if weight >= LEAST_WEIGHT else 0.0
    model = ToxicityModel(weights)
    inputs = np.array([model.measures(t) for value in (1, 0) for t in chosen[value]])
    target = np.repeat([1.0, 0.0], [len(chosen[1]), len(chosen[0])])
    fitted = np.zeros(3)
    for _ in range(50):  # Newton's method for a logistic regression with a weak prior
        share = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        slope = inputs.T @ (target - share) - 0.05 * fitted
        fitted += np.linalg.solve(inputs.T * (share * (1 - share) + 1e-6) @ inputs + 0.05 * np.eye(3), slope)
    return ToxicityModel(weights, tuple(fitted.tolist()))


def _harmless(model: ToxicityModel, text: str | None) -> bool:
    return model.score(text) < 0.5


def keep_harmless(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """The rows whose text scores under one half, with all their columns."""
    return keep_rows(docs, _harmless, model, text)


def _score(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.value.score(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores, pa.float64())], ["key", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` (0 to 1) of every row of ``docs``.

    Null and empty texts have no match and get the lowest score. Repeated rows are
    all returned. Only the key and the text are read.
    """
    key_type = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(partial(_score, docs.sparkSession.sparkContext.broadcast(model)), f"key {key_type}, score double")
        .withColumnRenamed("key", key)
    )
