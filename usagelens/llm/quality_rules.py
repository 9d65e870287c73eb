"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at by for from he in is it of on that the this to was with "
    "au aux dans des du en est et la le les pour que qui un une "
    "das dem den der des die ein eine für ist mit und von zu "
    "con de del el las los no para por se su y"
)


@dataclass(frozen=True)
class Rule:
    """Keeps a document whose ``measure`` lies between the two bounds, which count as inside."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


#: Measures are SQL expressions over the counts of :func:`text_measures`.
RULES = (
    Rule("n_words", least=10),
    Rule("word_chars / n_words", least=2.5, most=12),
    Rule("n_symbols / n_words", most=0.1),
    Rule("n_stop_words / n_words", least=0.02),
    Rule("n_dup_lines / n_lines", most=0.5),
)


def _bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` refers to it in lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; a window repeats if either neighbour is equal.
        def starts(ordered: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(ordered, i)["window"] == F.get(ordered, j)["window"], F.lit(False))
            return F.array_sort(
                F.filter(
                    F.transform(ordered, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"])),
                    lambda at: at.isNotNull(),
                )
            )

        def length(at: Column) -> Column:
            # Each window adds the words up to the next repeated window, five at most.
            return F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS)))),
                F.lit(0),
                lambda total, x: total + x,
            )

        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _bind(ordered, lambda o: _bind(starts(o), length))
        )

    last = F.size(words) - WINDOW_WORDS
    windows = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])
    )
    return F.when(last < 0, F.lit(0)).otherwise(_bind(windows, covered))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has no words.

    Words are runs of characters other than ASCII white space. Five-word windows
    are compared by a 64-bit hash within one text.
    """
    body = F.coalesce(text, F.lit(""))
    stop_words = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS.split()))])
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    words = F.array_remove(F.split(body, SPACES), "")

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.array_contains(stop_words, F.lower(x)))).cast("long").alias("n_stop_words"),
        )

    counted_lines = F.struct(
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")
    )
    symbols = F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long")
    return F.struct(_bind(words, measured).alias("words"), counted_lines.alias("lines"), symbols.alias("n_symbols"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one condition over the measures; a ratio over nothing doesn't pass a bound."""
    each = [
        F.coalesce(F.expr(f"try_divide({r.measure.replace('/', ',')})" if "/" in r.measure else r.measure).between(r.least, r.most), F.lit(False))
        for r in rules
    ]
    return reduce(Column.__and__, each, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures of every document and whether it is kept.

    ``base_failed`` marks texts of under 10 words or with over a fifth of their
    words in repeated five-word windows. Such texts are never kept; the rules
    decide on the others. Each input row gives one row. Other columns are ignored.
    """
    measured = docs.select(F.col(key).alias(key), text_measures(F.col(text)).alias("m")).select(
        key, "m.words.*", "m.lines.*", "m.n_symbols"
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & passes(rules))
