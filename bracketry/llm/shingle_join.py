"""Documents with nearly the same word shingles, by an exact Jaccard join.

Two documents are linked when the shingles they share are at least
``percent`` percent of all their shingles together. Groups are the connected
components of the links.

Finding them takes three steps:

* A set can only be linked if enough of its shingles occur in other sets. The
  lowest hashes of each set suffice to tell, which leaves few sets.
* These meet by their rarest shingles. Small sets are entered under every pair
  of them; two linked ones always have a pair in common. Large sets have too
  many pairs and are entered in the lists of single shingles, together with
  the small ones that are near enough in size. The boundary is where the pairs
  to enter cost as much as the lists to scan, by the counts of all sets.
* Sets that met, directly or through others, are compared in one task by
  scanning its lists of who holds which shingle. Once a set was compared with
  all others it is done, and what remains connected needs no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.components import connected_components
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

SHINGLE_WORDS = 4
PERCENT = 85
# Part of a set's shingles that must be found elsewhere among those looked at first, in percent.
SCREEN_PERCENT = 10
# Shingles and sets compared in one task; more are split into parts that meet in pairs.
TASK_SHINGLES = 2 << 20
TASK_SETS = 4096
# List entries counted in one step.
STEP_ENTRIES = 1 << 22


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word shingles of a UTF-8 text.

    ASCII capitals count as small letters; words are separated by ASCII white
    space. A text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    n = max(1, len(words) - shingle_words + 1)
    columns = [words[k : n + k] for k in range(min(shingle_words, len(words)))]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns))), dtype=np.uint64, count=n))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set it is linked to, at least."""
    return -(-percent * size // 100)


def screened(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's lowest hashes to look at, and how many of them any linked set has too.

    None for a set so small that only an equal one can be linked.
    """
    spare = size - least_overlap(size, percent)
    if spare == 0 and 100 * size // percent == size:
        return 0, 1
    shared = -(-SCREEN_PERCENT * size // 100)
    return spare + shared, shared


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.uint64)
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def document_sets(documents: DataFrame, key: str, text: str, shingle_words: int, least: Callable[[int], int]) -> DataFrame:
    """doc_id, set_id (digest of the set), n_shingles and the ``least(n_shingles)`` lowest hashes of every document."""
    ship_package(documents.sparkSession)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            # In steps of some documents, so that few sets are held at once.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, sizes, lowest = [], [], []
                for value in part.column(1):
                    found = shingle_set(value.as_py(), shingle_words)
                    ids.append(xxhash.xxh3_128_digest(found.tobytes()))
                    sizes.append(len(found))
                    lowest.append(found[: least(len(found))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), _lists(lowest)],
                    names=["doc_id", "set_id", "n_shingles", "shingles"],
                )

    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary"))
    return rows.mapInArrow(sets, "doc_id long, set_id binary, n_shingles long, shingles array<long>")


def sets_to_compare(found: DataFrame, percent: int) -> DataFrame:
    """Ids of the sets (column ``set_id``) of which enough shingles occur in other sets to be linked to one."""
    sets = found.filter("size(shingles) > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("shingles").alias("shingles")
    )
    # A short id does here: sets mistaken for one another only add to what is compared later.
    rows = sets.select(F.xxhash64("set_id").alias("set"), F.explode("shingles").alias("shingle"))
    rows = write_table(rows, scratch_path(found.sparkSession, "lowest-shingles"))
    known = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    hits = rows.join(known, "shingle", "left_semi").groupBy("set").agg(F.count("*").alias("hits"))
    named = found.groupBy("set_id").agg(F.first("n_shingles").alias("n")).withColumn("set", F.xxhash64("set_id"))
    return named.join(hits, "set").filter(F.col("hits") >= F.ceil(F.col("n") * SCREEN_PERCENT / 100)).select("set_id")


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """Shingles that other sets have too, rarest first: set_id, n, class (of size), spare and ``ranked``.

    ``spare`` is how many of them may be missing in a linked set. Sizes of
    linked sets are in the same class or in neighbouring ones.
    """
    rows = sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    known = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    ranked = rows.join(known, "shingle").groupBy("set_id", F.col("n_shingles").alias("n")).agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked")
    )
    alone = F.col("n") - F.size("ranked")
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) - alone
    size_class = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent))).cast("int")
    return ranked.withColumn("spare", spare.cast("int")).withColumn("class", size_class).filter("spare >= 0")


def cheapest_boundary(ranked: DataFrame) -> int:
    """The last size class whose sets are entered under pairs of shingles.

    Entering a pair costs as much as meeting a set in a list. There is one row
    per size class, whose number grows with the logarithm of the longest text.
    """
    entered = F.col("spare") + 2
    met = F.aggregate(F.slice("ranked", 1, F.col("spare") + 1), F.lit(0).cast("long"), lambda n, s: n + s["sets"])
    costs = ranked.groupBy("class").agg(
        F.sum((entered * (entered - 1) / 2).cast("double")).alias("pairs"), F.sum(met.cast("double")).alias("lists")
    ).orderBy("class").collect()
    total = best = sum(c.lists for c in costs)
    boundary = -1
    for c in costs:
        total += c.pairs - c.lists
        if total < best:
            best, boundary = total, c["class"]
    return boundary


def meeting_keys(ranked: DataFrame, boundary: int) -> DataFrame:
    """Every set under the keys by which linked sets meet: pairs of rare shingles up to the boundary, single ones beyond.

    Two linked sets have one of their ``spare + 1`` rarest shingles in common,
    and two of their ``spare + 2`` rarest.
    """

    def rarest(n: Column) -> Column:
        return F.transform(F.slice("ranked", 1, n), lambda s: s["shingle"])

    few = rarest(F.col("spare") + 2)
    pairs = F.flatten(F.transform(few, lambda a, i: F.transform(
        F.slice(few, i + 2, F.size(few)), lambda b: F.xxhash64(a, b)
    )))
    small = ranked.filter(F.col("class") <= boundary).select("set_id", F.explode(pairs).alias("key"))
    # The largest small sets are listed too, since they may be linked to sets beyond the boundary.
    large = ranked.filter(F.col("class") >= boundary).select("set_id", F.explode(rarest(F.col("spare") + 1)).alias("key"))
    return small.unionByName(large)


def sets_that_met(keys: DataFrame) -> DataFrame:
    """Component (of sets that share keys) of every set that shares one: node, component."""
    keys = write_table(keys, scratch_path(keys.sparkSession, "shingle-keys"))
    first = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first < last")
    met = keys.join(first, "key").filter("set_id > first").select("first", "set_id")
    return connected_components(met)


def links_within(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets; ``shingles`` holds the sets one after the other.

    The next set to compare is one from the smallest group so far, and of
    these the one whose shingles are held most, so that the centre of a group
    joins most of it at once.
    """
    n = len(sizes)
    place = np.unique(shingles, return_inverse=True)[1]
    holders = np.repeat(np.arange(n, dtype=np.int32), sizes)[np.argsort(place, kind="stable")]
    held = np.bincount(place)
    first = np.cumsum(held) - held
    ends = np.cumsum(sizes)
    typical = np.add.reduceat(held[place], ends - sizes) / sizes
    labels, links = np.arange(n), []
    waiting = np.argsort(-typical, kind="stable")
    while len(waiting):
        groups = np.bincount(labels[waiting], minlength=n)
        if np.count_nonzero(groups) == 1:
            break
        at = int(np.argmin(groups[labels[waiting]]))
        one, waiting = int(waiting[at]), np.delete(waiting, at)
        shared = np.zeros(n, dtype=np.int64)
        own = place[ends[one] - sizes[one] : ends[one]]
        steps = np.searchsorted(np.cumsum(held[own]), np.arange(STEP_ENTRIES, held[own].sum(), STEP_ENTRIES), side="right")
        for part in np.split(own, steps):
            count = held[part]
            entries = np.repeat(first[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared += np.bincount(holders[entries], minlength=n)
        linked = (100 + percent) * shared >= percent * (sizes + sizes[one])
        others, which = np.unique(labels[linked & (labels != labels[one])], return_index=True)
        if len(others):
            partners = np.flatnonzero(linked & (labels != labels[one]))[which]
            links += [(one, int(other)) for other in partners]
            labels[np.isin(labels, others)] = labels[one]
    return links


def _compare_task(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(sets: pa.Table) -> pa.Table:
        ids = sets.column("set_id").to_pylist()
        lists = sets.column("shingles").combine_chunks()
        links = links_within(np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), percent)
        ends = [pa.array([ids[link[side]] for link in links], pa.binary()) for side in (0, 1)]
        return pa.table(ends, names=["a", "b"])

    return run


def compared(sets: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked sets among those that met."""
    grouped = sets.select("set_id", "n_shingles", "shingles").join(met.withColumnRenamed("node", "set_id"), "set_id")
    load = F.greatest(F.sum("n_shingles") / TASK_SHINGLES, F.count("*") / TASK_SETS)
    parts = met.withColumnRenamed("node", "set_id").join(sets.select("set_id", "n_shingles"), "set_id").groupBy(
        "component"
    ).agg(F.ceil(load).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")
    ))
    dealt = grouped.join(parts, "component").select("component", "set_id", "shingles", F.explode(meetings).alias("meeting"))
    return dealt.groupBy("component", "meeting").applyInArrow(_compare_task(percent), "a binary, b binary")


def similar_documents(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Set size and group of every document: doc_id, n_shingles, component_id (smallest id in the group).

    NULL texts and texts without words have an empty set and are linked with
    nothing, not even with each other. Repeated rows give repeated results. A
    NULL id takes no part in naming a group. Other columns are ignored.
    """
    spark = documents.sparkSession
    found = document_sets(documents, key, text, shingle_words, lambda size: screened(size, percent)[0])
    found = write_table(found, scratch_path(spark, "shingle-sets"))
    wanted = write_table(sets_to_compare(found, percent), scratch_path(spark, "sets-to-compare"))
    holders = found.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("holder"))
    texts = documents.join(holders.select("holder").distinct(), F.col(key).cast("long").eqNullSafe(F.col("holder")), "left_semi")
    sets = document_sets(texts, key, text, shingle_words, lambda size: size).join(wanted, "set_id", "left_semi")
    sets = write_table(
        sets.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles")),
        scratch_path(spark, "whole-sets"),
    )
    ranked = write_table(rare_first(sets, percent), scratch_path(spark, "ranked-shingles"))
    met = sets_that_met(meeting_keys(ranked, cheapest_boundary(ranked)))
    groups = connected_components(compared(sets, met, percent)).withColumnRenamed("node", "set_id")
    distinct = found.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = distinct.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(smallest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
