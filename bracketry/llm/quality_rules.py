"""Quality rules that compare a text with its language by distributions.

Every document has two histograms: its characters by class, and its words by
the commonest function words of its language, with one bin for all others.
The reference of a language is the mean histogram of its documents. A document
fails when the Jensen-Shannon distance to the reference exceeds the limit.
Histograms of short texts scatter by chance, so texts below a minimum length
are not compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.text_stats import CHARACTER_CLASSES, let, text_stats, words_of
from bracketry.session import scratch_path
from bracketry.sources.sinks import write_table

# Common function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that for it on with as was be by are this from or an at".split(),
    "fr": "de la le et les des en un une du que qui dans est pour au par sur avec ce pas plus".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como es".split(),
}
WORD_BINS = max(map(len, COMMON_WORDS.values())) + 1
CLASS_BINS = [*(c for c in CHARACTER_CLASSES if c != "space"), "other"]


@dataclass(frozen=True)
class Limits:
    """Limits of the rules. Distances run from 0 (equal) to 1 (nothing in common)."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    class_distance: float = 0.3
    class_min_chars: int = 200
    word_distance: float = 0.29
    word_min_words: int = 100


def word_shares(words: Column, language: Column) -> Column:
    """Share of each common word of the language among all words, then the share of the others."""
    small = F.transform(words, lambda w: F.lower(F.regexp_replace(w, r"[^\p{L}]+", "")))

    def counted(common: list[str]) -> Column:
        hits = F.filter(small, lambda w: w.isin(common))
        return let(hits, lambda hs: F.transform(
            F.array(*map(F.lit, common)), lambda c: F.size(F.filter(hs, lambda h: h == c))
        ))

    counts = F.array(F.lit(0))
    for name, common in COMMON_WORDS.items():
        counts = F.when(language == name, counted(common)).otherwise(counts)
    total = F.greatest(F.size(words), F.lit(1))
    return let(counts, lambda cs: F.transform(
        F.array_append(cs, F.size(words) - F.aggregate(cs, F.lit(0), lambda a, c: a + c)), lambda c: c / total
    ))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t), F.lit(0.0)))


def judge(
    documents: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """Counts, distances and verdict of every document.

    Returns doc_id, the counts of ``text_stats``, base_failed (too short, or
    more than half of the words in repeated passages), class_distance and
    word_distance (NULL where the text is too short to compare) and kept.
    NULL texts count as empty. Texts in a NULL or unlisted language share one
    reference and are compared by characters alone. Repeated rows give
    repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    listed = F.col(lang).isin(list(COMMON_WORDS))
    rows = documents.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.when(listed, F.col(lang)).otherwise("").alias("language"),
    )
    measured = rows.select(
        "doc_id", "language", text_stats(F.col("text")).alias("s"),
        let(words_of(F.col("text")), lambda ws: word_shares(ws, F.col("language"))).alias("word_shares"),
    ).select("doc_id", "language", "s.*", "word_shares")
    solid = sum((F.col(f"classes.{c}") for c in CLASS_BINS), F.lit(0))
    shares = F.array(*[F.col(f"classes.{c}") / F.greatest(solid, F.lit(1)) for c in CLASS_BINS])
    measured = measured.withColumns({"solid_chars": solid, "class_shares": shares}).drop("classes")
    measured = write_table(measured, scratch_path(spark, "text-profiles"))

    def mean(column: str, bins: int, enough: Column) -> Column:
        means = [F.avg(F.when(enough, F.get(column, F.lit(i)))) for i in range(bins)]
        return F.filter(F.array(*means), lambda m: m.isNotNull())

    long_enough = F.col("solid_chars") >= limits.class_min_chars
    wordy = F.col("n_words") >= limits.word_min_words
    # One row per listed language and one for all others.
    references = measured.groupBy("language").agg(
        mean("class_shares", len(CLASS_BINS), long_enough).alias("class_reference"),
        mean("word_shares", WORD_BINS, wordy).alias("word_reference"),
    )
    compared = measured.join(F.broadcast(references), "language").withColumns({
        "class_distance": F.when(long_enough, distance(F.col("class_shares"), F.col("class_reference"))),
        "word_distance": F.when(wordy, distance(F.col("word_shares"), F.col("word_reference"))),
        "base_failed": (F.col("n_words") < limits.min_words)
        | (F.col("n_repeat_words") > limits.max_repeat_share * F.col("n_words")),
    })
    far = (F.coalesce("class_distance", F.lit(0.0)) > limits.class_distance) | (
        F.coalesce("word_distance", F.lit(0.0)) > limits.word_distance
    )
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "class_distance", "word_distance", (~F.col("base_failed") & ~far).alias("kept"),
    )
