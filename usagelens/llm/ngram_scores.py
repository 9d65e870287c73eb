"""Log-probabilities of texts under an n-gram model whose counts lie in a log-frequency Bloom filter.

A count is rounded down to a step of a rising scale, and the filter holds the n-gram
once with every step up to it. Asking for the steps in turn until one is missing gives
the rounded count back. The filter is built in parts, one for each range of n-gram
numbers, and is broadcast in slices of bounded size. A corpus that needs several
slices is read once for each of them.

A probability mixes the share of a token after its history with its probability after
the shorter history. The latter weighs more the more often the history occurs, because
frequent histories still meet new tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import stored
from usagelens.llm.words import mixed, token_numbers

#: Bits and membership probes of an entry: 0.8 % of the missing ones are reported.
ENTRY_BITS, PROBES = 10, 7
#: Text bytes for which the filter gets one more part.
PART_BYTES = 4_000_000
SLICE_BYTES = 128_000_000
#: Tokens whose n-grams a task counts before it passes them on.
_TOKENS_AT_ONCE = 500_000
#: At most so many frequent words have their exact counts broadcast.
FREQUENT_WORDS = 1_000_000
#: The shorter history weighs as much as ``PRIOR * count ** PRIOR_GROWTH`` tokens after a history of that count.
PRIOR, PRIOR_GROWTH = 4.0, 0.8
_END = b""  # no word is empty


def _steps() -> np.ndarray:
    """The smallest counts of the levels 0, 1, 2, ...: exact to four, then each half as large again."""
    steps = [0, 1]
    while steps[-1] < 2**60:
        steps.append(max(steps[-1] + 1, steps[-1] * 3 // 2))
    return np.array(steps)


STEPS = _steps()
#: What a level says about the count: the middle of its range.
COUNTS = np.append(0, (STEPS[1:-1] + STEPS[2:] - 1) / 2)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all tokens, and how many each text has. Splits at ASCII white space, lowers A-Z only."""
    split = [[*(text or b"").lower().split(), _END] for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    return token_numbers(chain.from_iterable(split), int(lengths.sum())), lengths


def _grams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """For 1 to ``order`` tokens, the number of the n-gram that ends at each token; 0 where its text has too few."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = [mixed(tokens)]
    for size in range(2, order + 1):
        longer = np.zeros_like(tokens)
        longer[1:] = mixed(found[-1][:-1] + tokens[1:] * np.uint64(2 * size + 1))
        longer[place < size - 1] = 0
        found.append(longer)
    return found


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that an n-gram is in; parts follow each other as the numbers do."""
    return (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _entry(grams: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return mixed(grams ^ np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _place(entries: np.ndarray, probe: int, size: np.ndarray | int) -> np.ndarray:
    return (entries + np.uint64(probe) * (entries >> np.uint64(31) | np.uint64(1))) % np.asarray(size, np.uint64)


def filter_bits(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a part that holds these distinct n-grams with their counts."""
    levels = np.searchsorted(STEPS, counts, "right") - 1
    ends = np.cumsum(levels)
    level = np.arange(1, levels.sum() + 1) - np.repeat(ends - levels, levels)
    entries = _entry(np.repeat(grams, levels), level)
    bits = np.zeros(-(-max(64, ENTRY_BITS * len(entries)) // 8) * 8, bool)
    for probe in range(PROBES):
        bits[_place(entries, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little")


class FilterSlice:
    """Some parts of the filter, next to each other."""

    def __init__(self, first: int, parts: int, bits: list[bytes]):
        self._first, self._parts = first, parts
        self._sizes = np.array([8 * len(b) for b in bits], np.uint64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bits = b"".join(bits)  # a worker loads plain bytes without a second copy

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count; 0 if it is missing or in another slice."""
        distinct, back = np.unique(grams, return_inverse=True)
        part = _part(distinct, self._parts).astype(np.int64) - self._first
        bits, found = np.frombuffer(self._bits, np.uint8), np.zeros(len(distinct), np.uint8)
        left = np.flatnonzero((part >= 0) & (part < len(self._sizes)) & (distinct > 0))
        level = 1
        while len(left):
            entries, sizes, starts = _entry(distinct[left], level), self._sizes[part[left]], self._starts[part[left]]
            for probe in range(PROBES):
                at = starts + _place(entries, probe, sizes)
                held = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                left, entries, sizes, starts = left[held], entries[held], sizes[held], starts[held]
            found[left] = level
            level += 1
        return found[back]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about two million bytes of text, to keep the memory of a task small."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // 2_000_000)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _counted(order: int, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of some texts at a time and pass them on by part: single words apart from longer ones."""
    texts: list[bytes | None] = []

    def flush() -> pa.RecordBatch:
        words, *longer = _grams(*_tokens(texts), order)
        texts.clear()
        columns: list[list[bytes]] = []
        for grams in (words, np.concatenate([np.zeros(0, np.uint64), *longer])):
            distinct, counts = np.unique(grams[grams > 0], return_counts=True)
            cuts = np.searchsorted(_part(distinct, parts), np.arange(parts + 1))
            columns += [[values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for values in (distinct, counts.astype("<u4"))]
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int64()), *columns], ["part", "words", "words_counts", "longer", "longer_counts"])

    size = 0
    for batch in _few(batches):
        for text in batch.column("text").to_pylist():
            texts.append(text)
            size += len(text or b"")
            if size >= 6 * _TOKENS_AT_ONCE:
                yield flush()
                size = 0
    if texts:
        yield flush()


def _summed(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    joined = lambda column, kind: np.frombuffer(b"".join(table.column(column).to_pylist()), kind)
    distinct, back = np.unique(joined(name, "<u8"), return_inverse=True)
    return distinct, np.bincount(back, joined(f"{name}_counts", "<u4"), len(distinct)).astype(np.int64)


def _built(table: pa.Table) -> pa.Table:
    """Add up the counts of one part and make its piece of the filter."""
    (words, word_counts), (longer, longer_counts) = _summed(table, "words"), _summed(table, "longer")
    bits = filter_bits(np.concatenate([words, longer]), np.concatenate([word_counts, longer_counts]))
    return pa.table(
        {
            "part": table.column("part")[:1],
            "bits": [bits.tobytes()],
            "words": [words.tobytes()],
            "counts": [word_counts.tobytes()],
            "tokens": [int(word_counts.sum())],
            "distinct": [len(words)],
        }
    )


@dataclass(frozen=True)
class NgramModel:
    """``parts`` is the stored filter with the exact word counts, one row per part."""

    parts: DataFrame
    order: int
    part_count: int
    tokens: int
    distinct: int

    def slices(self) -> list[tuple[int, int]]:
        """The first and last part of each slice, which has at most ``SLICE_BYTES`` or one part."""
        found, room = [], 0
        for part, size in sorted(map(tuple, self.parts.selectExpr("part", "length(bits)").collect())):
            if found and size <= room:
                found[-1] = (found[-1][0], part)
            else:
                found.append((part, part))
                room = SLICE_BYTES
            room -= size
        return found or [(0, 0)]

    def loaded(self, first: int, last: int) -> FilterSlice:
        some = self.parts.filter(F.col("part").between(first, last)).select("part", "bits").collect()
        return FilterSlice(first, self.part_count, [bytes(row.bits) for row in sorted(some)])

    def words(self) -> DataFrame:
        """The number and the exact count of every word."""
        return self.parts.select("words", "counts").mapInArrow(_unpacked, "word long, count long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
            yield pa.RecordBatch.from_arrays([np.frombuffer(column.as_buffer(), "<i8") for column in (words, counts)], ["word", "count"])


def train_ngram_model(docs: DataFrame, *, order: int = 2, text: str = "text") -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in whole texts. A null text is empty; other columns are ignored."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // PART_BYTES + 1
    schema = "part long, words binary, words_counts binary, longer binary, longer_counts binary"
    parts = stored(
        texts.mapInArrow(partial(_counted, order, count), schema)
        .groupBy("part")
        .applyInArrow(_built, "part long, bits binary, words binary, counts binary, tokens long, distinct long"),
        "ngram-filter",
    )
    tokens, distinct = parts.agg(F.sum("tokens"), F.sum("distinct")).first()
    return NgramModel(parts, order, count, tokens or 0, distinct or 0)


def _looked_up(order: int, part: FilterSlice, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of some texts, how many each text has, and the levels of the n-grams that end at each token.

    These are what this slice of the filter knows, together with what earlier ones knew.
    """
    tokens, lengths = _tokens(batch.column("text").to_pylist())
    levels = part.levels(np.concatenate(_grams(tokens, lengths, order))).reshape(order, -1)
    if before := [np.frombuffer(b, np.uint8).reshape(order, -1) for b in batch.column("levels").to_pylist() if b]:
        levels = np.maximum(levels, np.concatenate(before, 1))
    return tokens, lengths, levels


def _probed(order: int, part: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what one slice of the filter knows to the levels found so far."""
    for batch in _few(batches):
        _, lengths, levels = _looked_up(order, part.value, batch)
        ends = np.cumsum(lengths)
        own = [levels[:, a:b].tobytes() for a, b in zip(ends - lengths, ends)]
        yield batch.set_column(batch.schema.get_field_index("levels"), "levels", pa.array(own, pa.binary()))


def _scored(model: dict, part: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ask the last slice of the filter and score texts by their levels.

    Words that aren't frequent are listed, for their exact counts.
    """
    order, total = model["order"], model["tokens"] + model["distinct"] + 1
    known_words, known_counts = frequent.value
    for batch in _few(batches):
        tokens, lengths, levels = _looked_up(order, part.value, batch)
        words = mixed(tokens)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        chance = (COUNTS[levels[0]] + 1) / total
        for size in range(2, order + 1):
            count, history = COUNTS[levels[size - 1]], np.zeros(len(tokens))
            history[1:] = COUNTS[levels[size - 2][:-1]]
            prior = PRIOR * history**PRIOR_GROWTH
            longer = (count + prior * chance) / np.maximum(np.maximum(history, count) + prior, 1)
            chance = np.where((place < size - 1) | (history == 0), chance, longer)
        at = np.minimum(np.searchsorted(known_words, words), max(len(known_words) - 1, 0))
        frequent_word = known_words[at] == words if len(known_words) else np.zeros(len(words), bool)
        counts = np.where(frequent_word, known_counts[at] if len(known_counts) else 0, 0)
        rare = ~frequent_word & (levels[0] > 0)  # what the filter doesn't hold was never counted
        per_text = lambda values: np.bincount(owner, values, len(lengths))
        ends = np.cumsum(per_text(rare)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("key"),
                pa.array(lengths),
                pa.array(per_text(frequent_word).astype(np.int64)),
                pa.array(per_text(np.where(rare, 0, np.log10((counts + 1) / total)))),
                pa.array(per_text(np.log10(chance))),
                pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), words[rare].view(np.int64)),
            ],
            ["row", "key", "n_tokens", "n_known", "base_score", "score", "rare"],
        )


def _frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words, in ascending order, with a count above a power of two that at most ``FREQUENT_WORDS`` reach."""
    sizes = {row.size: row.n for row in words.groupBy(F.floor(F.log2("count")).alias("size")).agg(F.count("*").alias("n")).collect()}
    least, held = 63, 0
    while least and held + sizes.get(least - 1, 0) <= FREQUENT_WORDS:
        least -= 1
        held += sizes.get(least, 0)
    table = words.filter(F.col("count") >= F.lit(2**least if least < 63 else 2**63 - 1)).toArrow()
    numbers = table.column("word").to_numpy().view(np.uint64)
    by_number = np.argsort(numbers)
    return numbers[by_number], table.column("count").to_numpy()[by_number]


def score_texts(docs: DataFrame, model: NgramModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, over its whole text.

    A text's tokens are its words and one end. ``n_known`` counts those that the model
    was trained on. ``score`` is the model's log10 probability of the text, and
    ``base_score`` that of single words with exact counts, each raised by one. A null text is
    empty: only its end is scored. Repeated rows are all returned, and other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), F.lit(None).cast("binary").alias("levels")
    )
    *earlier, last = model.slices()
    for some in earlier:  # written each time, so that one slice at a time is in memory
        part = spark.sparkContext.broadcast(model.loaded(*some))
        rows = stored(rows.mapInArrow(partial(_probed, model.order, part), f"row long, key {kind}, text binary, levels binary"), "ngram-levels")
        part.destroy()
    words, totals = model.words(), {"order": model.order, "tokens": model.tokens, "distinct": model.distinct}
    scored = stored(
        rows.mapInArrow(
            partial(_scored, totals, spark.sparkContext.broadcast(model.loaded(*last)), spark.sparkContext.broadcast(_frequent_words(words))),
            f"row long, key {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>",
        ),
        "ngram-scores",
    )
    total = float(model.tokens + model.distinct + 1)
    found = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("count").alias("more_known"), F.sum(F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(total))).alias("more"))
    )
    return scored.join(found, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
