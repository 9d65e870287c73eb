"""Language identification by averaged embeddings of hashed character sequences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import keep_rows, sampled_keys

UNDETERMINED = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
#: At most so many labelled texts are used to fit the model.
TRAINING_TEXTS = 4_000
#: Subwords, and how familiar they are, that every text is taken to have as well.
_DOUBT, _DOUBT_FAMILIARITY = 30, 1.5
#: Numbers, keys and addresses are in no language.
_CODES = re.compile(r"\S*[\d@]\S*")


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the 2, 3 and 4-byte sequences of the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    total = np.zeros(BUCKETS, np.float32)
    code = data
    for size in (2, 3, 4):
        if len(data) < size:
            break
        code = code[:-1] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(size)
        total += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=BUCKETS)
    return total


@dataclass(frozen=True)
class LanguageModel:
    """``bucket_scores`` is the product of the embeddings and the linear layer.

    The classifier always prefers some language. Whether a text is in it at all is told by
    ``familiar``: how common each bucket is in the language, as a logarithm.
    """

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0
    familiar: np.ndarray | None = None
    least_familiarity: float = -np.inf

    def accepts(self, text: str) -> bool:
        """Whether a text is close enough to the language that it gets."""
        counts = subword_counts(text)
        found = self._probabilities(counts)
        near = lambda counts: familiarity(counts, self.familiar)[found.argmax()] >= self.least_familiarity
        return found.max() >= self.least_score and bool(near(counts) or near(subword_counts(_CODES.sub("", text))))

    def probabilities(self, text: str) -> np.ndarray:
        return self._probabilities(subword_counts(text))

    def _probabilities(self, counts: np.ndarray) -> np.ndarray:
        scores = self.sharpness * (counts @ self.bucket_scores / max(1.0, counts.sum()) + self.bias)
        shares = np.exp(scores - scores.max())
        return shares / shares.sum()


def familiarity(counts: np.ndarray, familiar: np.ndarray) -> np.ndarray:
    """For each language, how common a text's subwords are in it on average. Short texts get the benefit of the doubt."""
    return (counts @ familiar + _DOUBT * _DOUBT_FAMILIARITY) / (counts.sum(-1, keepdims=True) + _DOUBT)


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "text")), strict=True):
            counts = subword_counts(text)
            hit = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": [language], "buckets": [hit.astype(np.uint16).tobytes()], "counts": [counts[hit].tobytes()]}
            )


def train_language_model(
    labelled: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    texts: int = TRAINING_TEXTS,
    epochs: int = 8,
    rate: float = 4.0,
) -> LanguageModel:
    """Fit embeddings and a linear softmax by stochastic gradient descent.

    Uses ``texts`` labelled rows at most, chosen by a hash of the key; rows with
    a null key, text or label don't count. A fifth of them calibrates the scores and the
    least score that :func:`identify_language` accepts: all but one in a thousand
    right answers reach it, and it stays close to the score of a blind guess. What is too far from
    every language is learned by leaving out one language at a time: the limit lies between how
    familiar its texts are with the others and how familiar known texts are with their own.
    Without labelled rows every text is undetermined.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = (
        usable.join(F.broadcast(sampled_keys(usable, key, texts)), key, "left_semi")
        .select(F.col(language).alias("lang"), F.col(text).alias("text"))
        .mapInArrow(_labelled_counts, "lang string, buckets binary, counts binary")
        .collect()
    )
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    answers = np.array([languages.index(row["lang"]) for row in rows])

    def shares(chosen: np.ndarray) -> np.ndarray:
        found = np.zeros((len(chosen), BUCKETS), np.float32)
        for k, at in enumerate(chosen):
            counts = np.frombuffer(rows[at]["counts"], np.float32)
            found[k, np.frombuffer(rows[at]["buckets"], np.uint16)] = counts / max(1.0, counts.sum())
        return found

    random = np.random.default_rng(0)
    order = random.permutation(len(rows))
    held, used = (order[: len(rows) // 5], order[len(rows) // 5 :]) if len(rows) >= 50 else (order, order)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(used), 32):
            chosen = used[start : start + 32]
            inputs = shares(chosen)
            mean = inputs @ embeddings
            scores = mean @ layer + bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), answers[chosen]] -= 1
            error *= step / len(chosen)
            embeddings -= inputs.T @ (20 * error @ layer.T)  # each bucket has a small share of a text
            layer -= mean.T @ error
            bias -= 0.1 * error.sum(0)

    bucket_scores = embeddings @ layer
    scores = np.concatenate([shares(held[at : at + 256]) @ bucket_scores + bias for at in range(0, len(held), 256)])

    def probabilities(sharpness: float) -> np.ndarray:
        found = np.exp(sharpness * (scores - scores.max(1, keepdims=True)))
        return found / found.sum(1, keepdims=True)

    true = answers[held]
    loss = lambda sharpness: -np.log(probabilities(sharpness)[np.arange(len(held)), true] + 1e-9).mean()
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    found = probabilities(sharpness)
    right = found[found.argmax(1) == true].max(1)
    # Texts in two languages are clean as well, so only scores near those of a blind guess are too low.
    guess = 1 / len(languages)
    least = min(float(np.quantile(right, 0.001)), guess + 0.15 * (1 - guess)) if len(right) else 0.0
    totals = np.stack([sum((shares(np.array([k]))[0] for k in used[answers[used] == own]), np.zeros(BUCKETS, np.float32)) for own in range(len(languages))], 1)
    familiar = np.log(BUCKETS * totals / np.maximum(totals.sum(0), 1e-9) + 0.01).astype(np.float32)
    known, foreign = [], []
    for at, own in zip(held, true, strict=True):
        counts = np.zeros(BUCKETS, np.float32)
        counts[np.frombuffer(rows[at]["buckets"], np.uint16)] = np.frombuffer(rows[at]["counts"], np.float32)
        near = familiarity(counts, familiar)
        known.append(near[own])
        foreign.append(np.delete(near, own).max(initial=-np.inf))
    lowest = float(np.quantile(known, 0.001))
    usual = float(np.median(foreign))
    limit = (lowest + usual) / 2 if -np.inf < usual < lowest else lowest - 0.1 * abs(lowest)
    return LanguageModel(languages, bucket_scores, bias, sharpness, least, familiar, limit)


def _language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    found = model.probabilities(text)
    return model.languages[int(found.argmax())], float(found.max())


def _accepted(model: LanguageModel, text: str | None) -> bool:
    return _language(model, text)[0] != UNDETERMINED and model.accepts(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """The rows that :func:`identify_language` doesn't reject, with all their columns."""
    return keep_rows(docs, _accepted, model, text)


def _identify(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        languages, scores = zip(*[_language(model.value, text) for text in texts], strict=True) if texts else ((), ())
        rejected = [language == UNDETERMINED or not model.value.accepts(text) for language, text in zip(languages, texts, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["key", "lang_pred", "score", "rejected"],
        )


def identify_language(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every row of ``docs``.

    A null text and one without a letter get ``und`` and a score of 0 and are
    rejected, like texts with a score too low, or too far from what the language looks like. Repeated
    rows are all returned. Only the key and the text are read.
    """
    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(text).alias("text"), F.col(key).alias("key")).mapInArrow(
        partial(_identify, docs.sparkSession.sparkContext.broadcast(model)),
        f"key {key_type}, lang_pred string, score double, rejected boolean",
    ).withColumnRenamed("key", key)
