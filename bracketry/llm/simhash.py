"""Near-duplicate documents by SimHash, found with an index in Gray order.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of those links.
Fingerprints within ``max_bits`` agree on at least one of ``max_bits + 1`` bit
blocks, so each fingerprint is sent to the tasks of its block values. A task
sorts what it gets by Gray rank, which puts similar fingerprints side by side,
and builds a tree over it: a node keeps the bits on which everything below it
agrees, less those its parent already holds. A search adds up differences on
the way down and leaves a node out, with all below it, once they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.llm.components import connected_components
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

SHINGLE_WORDS = 4
MAX_BITS = 4
# Shingles turned into bits at a time: 64 bytes each.
STEP_SHINGLES = 1 << 16
FANOUT = 16
# Pairs of fingerprint and node compared at a time.
STEP_PAIRS = 1 << 21
# Fingerprints of one block value that a task takes; more are split into parts that meet in pairs.
TASK_FINGERPRINTS = 500_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash over word shingles of a UTF-8 text, as an unsigned integer; zero without words.

    ASCII capitals count as small letters; words are separated by ASCII white
    space. A text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hash_shingle = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, STEP_SHINGLES):
        upto = min(n, at + STEP_SHINGLES)
        columns = [words[at + k : upto + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter(map(hash_shingle, map(b" ".join, zip(*columns))), dtype="<u8", count=upto - at)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over 64-bit codes, one root per bucket; codes come sorted by bucket and Gray rank."""

    def __init__(self, codes: np.ndarray, bucket_starts: np.ndarray):
        self.codes = codes
        self.labels = np.arange(len(codes))
        self.bucket = np.repeat(np.arange(len(bucket_starts)), np.diff(np.append(bucket_starts, len(codes))))
        # Per level, from single codes up: the children's first places, shared ones, shared zeros.
        ones, zeros, bucket = codes, ~codes, self.bucket
        self.levels: list[dict[str, np.ndarray]] = [{"ones": ones, "zeros": zeros}]
        while True:
            first = np.searchsorted(bucket, np.arange(len(bucket_starts)))
            nth = np.arange(len(bucket)) - first[bucket]
            starts = np.nonzero(nth % FANOUT == 0)[0]
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            sizes = np.diff(np.append(starts, len(bucket)))
            shared = np.repeat(ones | zeros, sizes)
            below = self.levels[-1]
            below["own"] = (below["ones"] | below["zeros"]) & ~shared
            bucket = bucket[starts]
            self.levels.append({"ones": ones, "zeros": zeros, "starts": starts, "sizes": sizes})
            if len(starts) == len(bucket_starts):
                break
        self.levels[-1]["own"] = ones | zeros
        self.levels[0]["last"] = np.arange(len(codes))
        for below, level in zip(self.levels, self.levels[1:]):
            level["last"] = below["last"][level["starts"] + level["sizes"] - 1]

    def link(self, max_bits: int) -> np.ndarray:
        """Label every code by the least place it is linked with, directly or through others."""
        n = len(self.codes)
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= max_bits
        near &= self.bucket[1:] == self.bucket[:-1]
        at = np.nonzero(near)[0]
        self._join(at, at + 1)
        step = max(4096, n // 64)
        for lo in range(0, n, step):
            self._mark_settled()
            query = np.arange(lo, min(n, lo + step))
            self._descend(len(self.levels) - 1, query, self.bucket[query], np.zeros(len(query), dtype=np.uint8), max_bits)
        return self.labels

    def _mark_settled(self) -> None:
        """Note for each node the label that all codes below it share, or -1."""
        settled = self.labels
        for level in self.levels[1:]:
            low = np.minimum.reduceat(settled, level["starts"])
            settled = np.where(low == np.maximum.reduceat(settled, level["starts"]), low, -1)
            level["settled"] = settled

    def _descend(self, depth: int, query: np.ndarray, node: np.ndarray, bits: np.ndarray, max_bits: int) -> None:
        level = self.levels[depth]
        bits = bits + np.bitwise_count((self.codes[query] ^ level["ones"][node]) & level["own"][node])
        # A pair is met from its earlier code; codes already joined have nothing to add.
        keep = (bits <= max_bits) & (level["last"][node] > query)
        if depth:
            keep &= level["settled"][node] != self.labels[query]
        query, node, bits = query[keep], node[keep], bits[keep]
        if depth == 0:
            self._join(query, node)
            return
        sizes = level["sizes"][node]
        ends = np.cumsum(sizes)
        lo = 0
        while lo < len(node):
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + STEP_PAIRS, side="right")))
            count = sizes[lo:hi]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            child = np.repeat(level["starts"][node[lo:hi]], count) + nth
            self._descend(depth - 1, np.repeat(query[lo:hi], count), child, np.repeat(bits[lo:hi], count), max_bits)
            lo = hi

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        labels = self.labels
        while True:
            x, y = labels[a], labels[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
            while True:
                further = labels[labels]
                if np.array_equal(further, labels):
                    break
                labels[:] = further


def _index_task(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or table.num_rows < 2:
            return
        bucket = table.column("bucket").to_numpy()
        codes = table.column("fp").to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(codes), bucket))
        bucket, codes = bucket[order], codes[order]
        starts = np.nonzero(np.append(True, bucket[1:] != bucket[:-1]))[0]
        labels = GrayIndex(codes, starts).link(max_bits)
        moved = np.nonzero(labels != np.arange(len(labels)))[0]
        signed = codes.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[labels[moved]]), pa.array(signed[moved])], names=["a", "b"])

    return run


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints (column ``fp``, long) within ``max_bits`` of each other.

    Within a task, a connected set of n fingerprints gives n - 1 links, not
    all its pairs.
    """
    ship_package(distinct.sparkSession)
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int)
    blocks = F.array(*[
        F.shiftrightunsigned("fp", int(lo)).bitwiseAND(F.lit((1 << int(hi - lo)) - 1)) * (max_bits + 1) + F.lit(k)
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ])
    rows = distinct.select("fp", F.explode(blocks).alias("block"))
    # Block values shared by more fingerprints than a task takes: a table of at most rows / TASK_FINGERPRINTS.
    crowded = rows.groupBy("block").count().filter(F.col("count") > TASK_FINGERPRINTS).select(
        "block", F.ceil(F.col("count") / TASK_FINGERPRINTS).cast("long").alias("parts")
    )
    own = F.pmod(F.xxhash64("fp"), "parts")
    meet = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("block", F.least(own, other), F.greatest(own, other)),
    )
    dealt = rows.join(F.broadcast(crowded), "block", "left").select(
        "fp", F.explode(F.when(F.col("parts").isNull(), F.array("block")).otherwise(meet)).alias("bucket")
    )
    return dealt.repartition("bucket").mapInArrow(_index_task(max_bits), "a long, b long")


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fp (long), component_id (smallest id in the group).

    NULL and empty texts share fingerprint zero and link like any other.
    Repeated rows give repeated results. A NULL id takes no part in naming a
    group. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, dtype=np.uint64).view(np.int64))], names=["doc_id", "fp"]
            )

    found = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary"))
    found = write_table(found.mapInArrow(prints, "doc_id long, fp long"), scratch_path(spark, "fingerprints"))
    distinct = write_table(
        found.groupBy("fp").agg(F.min("doc_id").alias("first")), scratch_path(spark, "distinct-fingerprints")
    )
    groups = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def keep_one_per_group(documents: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group; rows without an id stay, repeats of an id count as one."""
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    kept = documents.join(first, key, "left_semi").dropDuplicates([key]).select(documents.columns)
    return kept.unionByName(documents.filter(F.col(key).isNull()))
