"""Counts over a text as Spark column expressions.

Words are runs of characters other than ASCII white space. NULL texts count
as empty. Everything works on one row, in time close to linear in the text's
length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Character classes in the order in which they are cut out of a text; what is left is the class "other".
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"\s+",
    "stop": r"[.,;:!?'\"()-]+",
    "symbol": r"[#*$%&|<>]+",
    "upper": r"\p{Lu}+",
    "digit": r"\p{Nd}+",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in some ``window`` consecutive words found twice or more in the list."""

    def by_hash(words: Column) -> Column:
        """Hash and start of every window, equal ones side by side."""
        starts = F.slice(words, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))
        others = range(1, window)
        return F.sort_array(F.transform(
            starts, lambda w, i: F.struct(F.xxhash64(w, *[F.get(words, i + k) for k in others]).alias("hash"), i.alias("at"))
        ))

    def found_again(windows: Column) -> Column:
        """Starts, in text order, of the windows that have an equal one."""

        def equal(one: Column, place: Column) -> Column:
            return F.coalesce(F.get(windows, place)["hash"] == one["hash"], F.lit(False))

        again = F.filter(windows, lambda one, i: equal(one, i - 1) | equal(one, i + 1))
        return F.sort_array(F.transform(again, lambda one: one["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["words"] + at + window - F.greatest(acc["end"], at)).alias("words"), (at + window).alias("end")
            ),
            lambda acc: acc["words"],
        )

    return covered(let(let(words, by_hash), found_again))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def class_lengths(text: Column) -> Column:
    """Characters of each class: a struct of ``lower`` to ``digit`` and ``other``."""
    # Each class is cut out of what the earlier ones left, so only the first patterns scan the whole text.

    def cut(pattern: str) -> Callable[[Column], Column]:
        return lambda rests: F.array_append(rests, F.regexp_replace(F.element_at(rests, -1), pattern, ""))

    rests = F.array(text)
    for pattern in CHARACTER_CLASSES.values():
        rests = let(rests, cut(pattern))
    names = [*CHARACTER_CLASSES, "other"]
    return let(F.transform(rests, F.char_length), lambda n: F.struct(*[
        (F.get(n, F.lit(i)) - F.coalesce(F.get(n, F.lit(i + 1)), F.lit(0))).cast("long").alias(name)
        for i, name in enumerate(names)
    ]))


def text_stats(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long) and classes (see class_lengths)."""
    value = F.coalesce(text.cast("string"), F.lit(""))
    of_words = let(words_of(value), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        repeated_words(ws).cast("long").alias("n_repeat_words"),
    ))
    return let(F.struct(of_words.alias("w"), class_lengths(value).alias("c")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"),
        s["w"]["word_chars"].alias("word_chars"),
        s["c"]["symbol"].alias("n_symbols"),
        repeated_lines(value).cast("long").alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words"),
        s["c"].alias("classes"),
    ))
