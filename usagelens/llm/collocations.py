"""Finds phrases whose words stand together more often than their parts alone would explain.

Phrases are counted by weighted acyclic automata: a path reads the words of a phrase, and
the weight of its last arc says how often they follow each other. Every task adds its
sorted word sequences to one automaton, bit by bit. The automata are cut by ranges of
their paths' first two words, and those of one range are united, which adds up their weights.

A phrase can't occur more often than any two words in it. So sequences are cut
beforehand at words, and then between words, that are too rare. What is frequent enough
is kept as a bitmap of fixed size, which may let some rare ones through but misses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.bitmaps import bitmap_of, held
from usagelens.llm.scratch import stored
from usagelens.llm.words import mixed, token_numbers

#: The longest phrase, in words.
LONGEST = 4
#: Text bytes for which there is one more range of paths.
RANGE_BYTES = 16_000_000
#: Bytes of text that a task counts at a time, and the arcs with which it passes its automaton on.
_BYTES_AT_ONCE, _MOST_ARCS = 12_000_000, 4_000_000

_BREAK = b"\xff"  # a byte that UTF-8 never uses
_SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
_CLEAN = bytes.maketrans(bytes(range(65, 91)) + _SEPARATORS, bytes(range(97, 123)) + _BREAK * len(_SEPARATORS))

#: For each length, the arcs after that many words: the arc before, the word, the weight.
Arcs = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text, with breaks between its pieces and at its end."""
    return [*(text or b"").translate(_CLEAN).replace(_BREAK, b" \xff ").split(), _BREAK]


def _batched(count: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Call ``count`` with the words of some texts and a number for each, 0 for breaks.

    The same word has another number in another language.
    """
    texts: list[bytes | None] = []
    langs: list[bytes] = []

    def counted() -> Iterator[pa.RecordBatch]:
        split = [_words(text) for text in texts]
        words = [word for own in split for word in own]
        seeds = np.repeat(mixed(token_numbers(langs, len(langs))), [len(own) for own in split])
        plain = token_numbers(words, len(words))
        numbers = np.where(plain == token_numbers([_BREAK])[0], np.uint64(0), mixed(plain ^ seeds))
        spoken = np.repeat(np.arange(len(split)), [len(own) for own in split])
        yield from count(numbers, words, lambda at: [langs[k] for k in spoken[at].tolist()])
        texts.clear()
        langs.clear()

    size = 0
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            texts.append(text)
            langs.append(lang)
            size += len(text or b"")
            if size >= _BYTES_AT_ONCE:
                yield from counted()
                size = 0
    if texts:
        yield from counted()


def _count_words(numbers: np.ndarray, words: list[bytes], langs: Callable) -> Iterator[pa.RecordBatch]:
    distinct, first, counts = np.unique(numbers, return_index=True, return_counts=True)
    some = distinct > 0
    yield pa.RecordBatch.from_arrays(
        [
            distinct[some].view(np.int64),
            pa.array(langs(first[some]), pa.binary()).cast(pa.string()),
            pa.array([words[k] for k in first[some].tolist()], pa.binary()),
            counts[some],
        ],
        ["number", "lang", "word", "n"],
    )


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """A number for each word with the next one."""
    return mixed(numbers[:-1] + numbers[1:] * np.uint64(3))


def _count_pairs(words: Broadcast, numbers: np.ndarray, _: list[bytes], __: Callable) -> Iterator[pa.RecordBatch]:
    """Count pairs of frequent words."""
    frequent = held(words.value, numbers) & (numbers > 0)
    distinct, counts = np.unique(_pairs(numbers)[frequent[:-1] & frequent[1:]], return_counts=True)
    yield pa.RecordBatch.from_arrays([distinct.view(np.int64), counts], ["number", "n"])


def _frequent(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the numbers whose counts ``n`` add up to ``least`` or more."""
    return bitmap_of(counts.groupBy("number").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def united(arcs: Arcs) -> Arcs:
    """The automaton in which no two arcs leave a state with the same word; their weights are added up."""
    state, found = np.zeros(1, np.int64), []
    for source, word, weight in arcs:
        source = state[source]
        order = np.lexsort((word, source))
        source, word = source[order], word[order]
        new = np.ones(len(order), bool)
        new[1:] = (source[1:] != source[:-1]) | (word[1:] != word[:-1])
        state = np.zeros(len(order), np.int64)
        state[order] = np.cumsum(new) - 1
        found.append((source[new], word[new], np.add.reduceat(weight[order], np.flatnonzero(new)) if len(order) else weight))
    return found


def joined(automata: list[Arcs]) -> Arcs:
    """The arcs of several automata, with one common start."""
    found, before = [], np.zeros(len(automata), np.int64)
    for level in zip(*automata, strict=True):
        sources, words, weights = zip(*level, strict=True)
        found.append((np.concatenate([own + shift for own, shift in zip(sources, before)]), np.concatenate(words), np.concatenate(weights)))
        before = np.cumsum([0, *map(len, sources)])
    return found


def _sequences(pairs: np.ndarray, ranges: int, numbers: np.ndarray) -> Arcs:
    """One path for each place where a frequent pair starts: its range, then up to ``LONGEST`` words."""
    pair = _pairs(numbers)
    follows = np.zeros(len(numbers) + LONGEST, bool)
    follows[: len(pair)] = held(pairs, pair) & (numbers[:-1] > 0) & (numbers[1:] > 0)
    at = np.flatnonzero(follows)
    one = lambda n: np.ones(n, np.int64)
    arcs = [(np.zeros(len(at), np.int64), (pair[at] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), one(len(at)))]
    arcs += [(np.arange(len(at)), numbers[at + k], one(len(at))) for k in (0, 1)]
    for size in range(2, LONGEST):
        longer = np.flatnonzero(follows[at + size - 1])
        at = at[longer]
        arcs.append((longer, numbers[at + size], one(len(at))))
    return arcs


def _by_range(arcs: Arcs) -> Iterator[tuple[int, Arcs]]:
    """The part of a united automaton below each range."""
    _, ranges, _ = arcs[0]
    starts = np.arange(len(ranges) + 1)
    cuts = []
    for source, _, _ in arcs[1:]:
        starts = np.searchsorted(source, starts)  # arcs are in the order of the states that they leave
        cuts.append(starts)
    for k, number in enumerate(ranges.tolist()):
        own, before = [], k
        for (source, word, weight), cut in zip(arcs[1:], cuts, strict=True):
            some = slice(cut[k], cut[k + 1])
            own.append((source[some] - before, word[some], weight[some]))
            before = cut[k]
        yield number, own


def _automata(pairs: Broadcast, ranges: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's automaton, in one row per range."""
    shard: Arcs = []

    def rows() -> pa.RecordBatch:
        found = list(_by_range(shard))
        packed = [_packed(own) for _, own in found]
        return pa.RecordBatch.from_arrays([pa.array([number for number, _ in found], pa.int64()), pa.array(packed, pa.binary())], ["range", "arcs"])

    def add(numbers: np.ndarray, _: list[bytes], __: Callable) -> Iterator[pa.RecordBatch]:
        nonlocal shard
        new = united(_sequences(pairs.value, ranges, numbers))
        shard = united(joined([shard, new])) if shard else new
        if sum(len(source) for source, _, _ in shard) >= _MOST_ARCS:
            yield rows()
            shard = []

    yield from _batched(add, batches)
    if shard:
        yield rows()


def _packed(arcs: Arcs) -> bytes:
    sizes = np.array([len(source) for source, _, _ in arcs], "<i8")
    return b"".join([sizes.tobytes(), *(column.tobytes() for level in arcs for column in level)])


def _unpacked(packed: bytes) -> Arcs:
    sizes, at, arcs = np.frombuffer(packed, "<i8", LONGEST), 8 * LONGEST, []
    for size in sizes.tolist():
        arcs.append(tuple(np.frombuffer(packed, kind, size, at + 8 * size * k) for k, kind in enumerate(("<i8", "<u8", "<i8"))))
        at += 24 * size
    return arcs


def _phrases(least: int, table: pa.Table) -> pa.Table:
    """Unite the automata of one range and read off the phrases of two or more words that are frequent enough."""
    arcs = united(joined([_unpacked(packed) for packed in table.column("arcs").to_pylist()]))
    words, counts = [], []
    path = np.zeros((1, 0), np.uint64)
    for size, (source, word, weight) in enumerate(arcs, 1):
        path = np.concatenate([path[source], word[:, None]], 1)
        if size > 1:
            some = weight >= least
            words += path[some].view(np.int64).tolist()
            counts.append(weight[some])
    return pa.table({"words": pa.array(words, pa.list_(pa.int64())), "n": np.concatenate(counts)})


def count_phrases(docs: DataFrame, *, least: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Two stored tables: all words of each language, and the phrases of 2 to 4 words that occur ``least`` times.

    Words have a ``number``, ``lang``, ``word`` and count ``n``; phrases the numbers of
    their ``words`` and ``n``. Each occurrence counts, overlapping ones too.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.coalesce(F.col(lang), F.lit("und")).cast("binary").alias("lang"))
    words = stored(
        rows.mapInArrow(partial(_batched, _count_words), "number long, lang string, word binary, n long")
        .groupBy("number")
        .agg(F.first("lang").alias("lang"), F.first("word").cast("string").alias("word"), F.sum("n").alias("n")),
        "phrase-words",
    )
    frequent = spark.sparkContext.broadcast(_frequent(words, least))
    pairs = _frequent(rows.mapInArrow(partial(_batched, partial(_count_pairs, frequent)), "number long, n long"), least)
    ranges = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1
    phrases = stored(
        rows.mapInArrow(partial(_automata, spark.sparkContext.broadcast(pairs), ranges), "range long, arcs binary")
        .groupBy("range")
        .applyInArrow(lambda table: _phrases(least, table), "words array<long>, n long"),
        "phrases",
    )
    return words, phrases


def mine_collocations(
    docs: DataFrame, *, least: int = 30, most: int = 2000, absorbed: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The phrases of each language that hold together best, at most ``most``, with their ``rank``.

    Texts are lowered (A-Z only) and cut at punctuation and line ends; a phrase has 2 to 4 words of one piece
    and occurs ``a`` times, ``least`` or more. Cut in two, its parts occur ``l`` and ``r`` times, and the cut scores
    ``2000000 * a / (l + r)``, rounded down. The lowest score counts, and the first cut of equal ones. Phrases are left
    out if a longer one that holds them occurs at least ``absorbed`` percent as often. ``n`` counts all words of the
    language. Null texts are empty, a null language is ``und``, repeated rows count again, other columns are ignored.
    """
    words, phrases = count_phrases(docs, least=least, text=text, lang=lang)
    parts = stored(
        words.filter(F.col("n") >= least).select(F.array("number").alias("part"), F.col("n").alias("times")).unionAll(phrases), "phrase-parts"
    )
    size = F.size("words")
    # Looking both parts up in the counted paths composes the phrase with the automaton.
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left = parts.select(F.col("part").alias("left"), F.col("times").alias("l"))
    right = parts.select(F.col("part").alias("right"), F.col("times").alias("r"))
    whole = lambda number: F.col(number).cast("decimal(19,0)")
    scored = (
        cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
        .join(left, "left")
        .join(right, "right")
        .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))"))
        .groupBy("words", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = (
        phrases.filter(size > 2)
        .select("words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("words", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.col("length")).alias("words"))
        .agg(F.max("n").alias("longer"))
    )
    kept = scored.join(inner, "words", "left").filter(F.coalesce(100 * whole("longer") < absorbed * whole("a"), F.lit(True)))
    names = words.filter(F.col("n") >= least).select("number", "lang", "word")
    spelled = (
        kept.select("words", "a", "cut", F.posexplode("words").alias("place", "number"))
        .join(names, "number")
        .groupBy("words", "a", "cut")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("lang", "a", "cut.score", "cut.l", "cut.r", F.concat_ws(" ", "spelled.word").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= most)
        .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
