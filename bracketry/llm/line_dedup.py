"""Removal of lines that repeat, exactly or nearly, across a corpus.

Lines are compared in a normal form: small letters, and ASCII marks and white
space as one space. Two lines are linked when at least 80 % of the longer
line's words survive the edits between them. One occurrence per connected
group of lines stays: the first by document id and place.

Similar lines share runs of three words, since an edit breaks three runs at
most. Every line is entered under a few of its runs, picked in an order that
is the same for all lines, so that similar lines nearly always pick a common
one; lines of up to 14 words always do. Where several lines share a run, each is
first compared with the most frequent ones of its length; afterwards only
lines that this left in different groups are compared with each other. That
finds the same groups as comparing all pairs.

A saying or a name occurs in very many lines that have nothing else in common.
Of the lines that share such a common run, only those go on of whose runs enough
occur elsewhere. They are entered under all their runs that are not common:
similar lines share one of those too, unless both consist of common runs for a
good part. Only lines of that kind still meet under the common run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketry.llm.components import connected_components
from bracketry.llm.line_words import codes_of_texts, hashed_sequences, runs_to_enter, words_of_texts
from bracketry.llm.text_stats import let
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

MIN_WORDS = 5
SIMILARITY = 0.8
# Runs under which a line is entered.
RUNS = 8
# Lines that may share a run before it counts as common.
COMMON = 64
# Runs of a line that an edit of one word breaks at most.
BROKEN = 3
# Occurrences from which a line counts as frequent.
FREQUENT = 1000
# Texts whose words are hashed at once.
STEP_TEXTS = 64


def picked_runs(found: Column) -> Column:
    """The runs under which a line is entered, of those found in it: each once."""
    return F.array_distinct(found)


def row_name(key: str, text: str) -> Column:
    """Tells rows apart that share a key but not their text."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text")).alias("doc")


def small_letters(text: str) -> Column:
    return F.lower(F.col(text).cast("string"))


def sketched_lines(documents: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """Every line that has a word: doc, at (from 0), id (hash of its words), size (words), odd and runs.

    ``odd`` has 64 bits, each telling whether an odd number of words falls on
    it, so an edit of one word changes two at most. Lines of fewer than
    ``min_words`` words have no runs, so they meet no similar line.
    """
    ship_package(documents.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_TEXTS):
                part = batch.slice(at, STEP_TEXTS)
                words = words_of_texts(part.column(1).to_pylist())
                lines = np.flatnonzero(words.per_line)
                sizes = words.per_line[lines]
                first = np.cumsum(sizes) - sizes
                bits = np.uint64(1) << (words.hashes & np.uint64(63))
                odd = np.bitwise_xor.reduceat(bits, first) if len(first) else bits
                runs, counts = runs_to_enter(words, sizes, RUNS)
                texts = np.repeat(np.arange(part.num_rows), words.per_text)[lines]
                opening = np.cumsum(words.per_text) - words.per_text
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(texts)),
                    pa.array((lines - opening[texts]).astype(np.int32)),
                    pa.array(hashed_sequences(words.hashes, first).view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(odd.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(runs.view(np.int64))),
                ], names=["doc", "at", "id", "size", "odd", "runs"])

    rows = documents.select(row_name(key, text), small_letters(text).cast("binary").alias("text")).filter("text IS NOT NULL")
    doc = rows.schema["doc"].dataType.simpleString()
    lines = rows.mapInArrow(sketch, f"doc {doc}, at int, id long, size int, odd long, runs array<long>")
    runs = F.when(F.col("size") >= min_words, picked_runs(F.col("runs"))).otherwise(F.array().cast("array<bigint>"))
    return lines.withColumn("runs", runs)


def repeated_line_places(documents: DataFrame, key: str, text: str, min_words: int, similarity: float) -> DataFrame:
    """Key and place (from 0) of every line that repeats an earlier one."""
    spark = documents.sparkSession
    lines = sketched_lines(documents, key, text, min_words)
    distinct = write_table(
        lines.groupBy("id").agg(
            F.min(F.struct("doc", "at", "size", "odd", "runs")).alias("first"), F.count("*").alias("n")
        ).select("id", F.struct("first.doc", "first.at").alias("first"), "first.size", "first.odd", "first.runs", "n"),
        scratch_path(spark, "distinct-lines"),
    )
    groups = connected_components(verified_links(documents, key, text, distinct, similarity))
    named = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("group", F.coalesce("component", "id"))
    # Only lines that occur again somewhere matter from here on.
    again = named.filter("n > 1 OR component IS NOT NULL")
    first = again.groupBy("group").agg(F.min("first").alias("kept"))
    again = write_table(again.join(first, "group").select("id", "n", "kept"), scratch_path(spark, "repeated-lines"))
    # Few lines can be frequent. Every task gets them, so that none has to take all places of such a line.
    frequent, others = again.filter(F.col("n") > FREQUENT).drop("n"), again.filter(F.col("n") <= FREQUENT).drop("n")
    places = lines.select("doc", "at", "id").join(F.broadcast(frequent), "id", "left")
    places = write_table(places, scratch_path(spark, "line-places"))
    rare = places.filter("kept IS NULL").drop("kept").join(others, "id")
    return places.filter("kept IS NOT NULL").unionByName(rare).filter(F.struct("doc", "at") != F.col("kept")).select("doc", "at")


def verified_links(documents: DataFrame, key: str, text: str, distinct: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar lines that share a picked run."""
    spark = documents.sparkSession
    shared = write_table(shared_runs(distinct), scratch_path(spark, "shared-runs"))
    crowded = shared.filter(F.col("lines") > COMMON).drop("lines")
    met = write_table(close_lines(shared.filter(F.col("lines") <= COMMON).drop("lines"), similarity), scratch_path(spark, "close-lines"))
    wanted = met.select("id").unionByName(crowded.select("id"))
    texts = write_table(line_texts(documents, key, text, distinct, wanted), scratch_path(spark, "near-line-texts"))
    rest = write_table(apart(crowded, texts, similarity), scratch_path(spark, "lines-apart"))
    met = met.unionByName(rest.filter("common").drop("common"))
    rest = rest.filter("NOT common").drop("common")
    hubs = links_to_hubs(met.unionByName(rest), similarity)
    links = write_table(similar(hubs, texts, similarity), scratch_path(spark, "line-links"))
    # What the most frequent lines have joined needs no further look; only pairs across groups do.
    groups = connected_components(links).withColumnRenamed("node", "id")
    runs = distinct.select("id", "runs").join(texts, "id")
    grouped = write_table(across_groups(met, groups).join(runs, "id"), scratch_path(spark, "grouped-lines"))
    # The words are compared within the join, at the first picked run that two lines share, so only similar lines come out of it.
    first = F.expr("array_min(array_intersect(l.runs, r.runs)) = l.key") & spared("l.line", "r.line", similarity)
    across = pairs_across(grouped, similarity, first)
    # A long line has many runs, so its words do not go along with each of them.
    few = pairs_across(write_table(across_groups(rest, groups), scratch_path(spark, "grouped-rest")), similarity).distinct()
    return links.unionByName(across).unionByName(similar(few, texts, similarity))


def across_groups(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines with their group, under the runs where lines of several groups meet."""
    grouped = met.join(groups, "id", "left").select("key", "id", "odd", "size", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return grouped.join(mixed, "key", "left_semi")


def pairs_across(grouped: DataFrame, similarity: float, alike: Column | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of close lines of different groups under a run, for which ``alike`` holds."""
    near = F.expr("l.key = r.key AND l.group < r.group") & close("l.", "r.", similarity)
    return grouped.alias("l").join(grouped.alias("r"), near if alike is None else near & alike).select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b")
    )


def close(one: str, other: str, similarity: float) -> Column:
    """Whether two lines may be similar, by their lengths and the bits of their words. Similar lines always pass."""
    shorter, longer = (f(f"{one}size", f"{other}size") for f in (F.least, F.greatest))
    edits = F.floor(longer * (1 - similarity) + 1e-9)
    bits = F.bit_count(F.col(f"{one}odd").bitwiseXOR(F.col(f"{other}odd")))
    return (bits <= 2 * edits) & (shorter >= longer - edits)


def shared_runs(distinct: DataFrame) -> DataFrame:
    """Every line under each picked run that other lines picked too, with the number of ``lines`` that did."""
    keyed = distinct.select("id", "odd", "size", "n", F.explode("runs").alias("key"))
    return keyed.withColumn("lines", F.count("*").over(Window.partitionBy("key"))).filter("lines > 1")


def close_lines(shared: DataFrame, similarity: float) -> DataFrame:
    """The lines under each run that may be similar to at least one other there. Many lines meet by chance."""
    return shared.alias("l").join(
        shared.alias("r"), F.expr("l.key = r.key AND l.id != r.id") & close("l.", "r.", similarity), "left_semi"
    )


def apart(crowded: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Lines that share a common run, under those of all their runs that a few of them share.

    Similar lines have a share of ``1 - BROKEN * (1 - similarity)`` of their runs
    in common, so a line with fewer runs that occur again is similar to none.
    Where common runs alone make up that share of a line, it stays under its
    common runs as well; ``common`` tells these rows.
    """
    lines = crowded.select("id", "odd", "size", "n").distinct().join(texts, "id")
    runs = lines.select("id", "odd", "size", "n", F.explode(all_runs(F.col("line"))).alias("key"))
    runs = runs.withColumn("lines", F.count("*").over(Window.partitionBy("key"))).filter("lines > 1")
    runs = write_table(runs, scratch_path(crowded.sparkSession, "runs-of-crowded-lines"))
    least = F.col("size") * (1 - BROKEN * (1 - similarity)) - 1e-9
    again = runs.groupBy("id", "size").agg(F.count("*").alias("again"), F.count_if(F.col("lines") > COMMON).alias("usual"))
    few = runs.filter(F.col("lines") <= COMMON).drop("lines").distinct()
    few = few.join(again.filter(F.col("again") >= least), "id", "left_semi").withColumn("common", F.lit(False))
    return few.unionByName(
        crowded.join(again.filter(F.col("usual") >= least), "id", "left_semi").withColumn("common", F.lit(True))
    )


def all_runs(line: Column) -> Column:
    """Hashes of all runs of three words of a line that ``word_codes`` returned; its end runs on into its start."""
    return let(F.split(line, ""), lambda codes: F.transform(
        codes, lambda code, i: F.xxhash64(code, *[F.get(codes, (i + step) % F.size(codes)) for step in (1, 2)])
    ))


def links_to_hubs(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of each line and the most frequent line of its length, or of the next, under a key.

    Lengths are classed so that neighbouring classes hold lines that may be similar.
    """
    step = F.log(F.lit(1 + (1 - similarity) / 2))
    classed = met.withColumn("class", F.floor(F.log(F.col("size") + 1) / step))
    hubs = classed.groupBy("key", "class").agg(F.max(F.struct("n", "id", "odd", "size")).alias("hub"))
    either = classed.withColumn("class", F.explode(F.array("class", F.col("class") + 1)))
    return either.alias("l").join(
        hubs.select("key", "class", "hub.*").alias("h"), F.expr("l.key = h.key AND l.class = h.class AND l.id != h.id") & close("l.", "h.", similarity)
    ).select(F.col("l.id").alias("a"), F.col("h.id").alias("b")).distinct()


def line_texts(documents: DataFrame, key: str, text: str, distinct: DataFrame, wanted: DataFrame) -> DataFrame:
    """Words of the lines whose ``id`` is in ``wanted``, a character for each word, read where each line occurs first."""
    wanted = distinct.join(wanted.select("id").distinct(), "id").select("id", "first.doc", "first.at")
    codes = documents.select(row_name(key, text), word_codes(text).alias("codes"))
    lines = codes.select("doc", F.posexplode(F.split("codes", "\n")).alias("at", "line")).filter("line != ''")
    return lines.join(wanted, ["doc", "at"]).select("id", "line").dropDuplicates(["id"])


def word_codes(text: str) -> Column:
    """The text with one character per word and its line breaks, so that edits of words are edits of characters."""

    @F.pandas_udf("string")
    def codes(texts: pd.Series) -> pd.Series:
        known = [t.encode() if t else b"" for t in texts]
        return pd.Series([c for at in range(0, len(known), STEP_TEXTS) for c in codes_of_texts(known[at : at + STEP_TEXTS])])

    return codes(small_letters(text))


def spared(one: str, other: str, similarity: float) -> Column:
    """Whether the edits between two lines spare enough words of the longer one."""
    allowed = f"cast(floor(greatest(length({one}), length({other})) * {1 - similarity:.6f} + 1e-9) as int)"
    # The distance is -1 beyond the allowed number of edits.
    return F.expr(f"levenshtein({one}, {other}, {allowed}) >= 0")


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose lines are similar."""
    of_a, of_b = (texts.select(F.col("id").alias(side), F.col("line").alias(line)) for side, line in (("a", "x"), ("b", "y")))
    return pairs.join(of_a, "a").join(of_b, "b").filter(spared("x", "y", similarity)).select("a", "b")


def drop_repeated_lines(
    documents: DataFrame, text: str = "text", key: str = "doc_id",
    min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
) -> DataFrame:
    """The documents with repeated lines taken out of their texts; all columns stay, ``n_lines_removed`` is added.

    Lines of fewer than ``min_words`` words go only where they repeat exactly,
    and lines without a word always stay.
    A document may end up with an empty text; NULL and empty texts stay as they
    are, and so do rows with a NULL key. Of rows that share a key, those with
    the same text are treated alike. An empty table stays empty. An existing ``n_lines_removed`` is
    replaced.
    """
    documents = documents.drop("n_lines_removed")
    places = repeated_line_places(documents.filter(F.col(key).isNotNull()), key, text, min_words, similarity)
    gone = places.groupBy(F.col("doc").alias("gone_from")).agg(F.collect_set("at").alias("gone_lines"))
    joined = documents.join(gone, row_name(key, text) == F.col("gone_from"), "left")
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(
        F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone_lines")), lambda i: F.get(lines, i)
        ), "\n",
    ))
    columns = [F.when(F.col("gone_lines").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(f"`{c}`")
               for c in documents.columns]
    return joined.select(*columns, F.coalesce(F.size("gone_lines"), F.lit(0)).alias("n_lines_removed"))
