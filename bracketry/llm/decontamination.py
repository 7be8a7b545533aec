"""Benchmark passages in documents, exact or edited, found by the CGK embedding.

Texts are lists of words without case and punctuation. A document contains an
item when some passage of it turns into the item by edits (a word inserted,
left out or replaced) of at most a fifth of the item's words.

The search slides a window of every item's length over each document. A
passage with k edits keeps all but 2k of the item's neighbouring word pairs,
so windows with fewer known pairs are passed over. The rest are embedded by
the random walk of Chakraborty, Goldenberg and Koucky: it copies a word, then
moves on or stays by a random bit that depends on the step and the word, so
two texts get back in step after an edit and a small edit distance becomes a
small Hamming distance. Samples of a few places of the embedding are compared
with those of the items, over many walks and samples; every window that
agrees in one of them is verified by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

MAX_EDITS = 0.2
MIN_WORDS = 8
WALKS = 5
SAMPLES = 8
SAMPLED_PLACES = 2
# Items searched in one pass over the documents, and bytes of their texts; more take more passes.
PASS_ITEMS = 20_000
PASS_BYTES = 16 << 20
STEP_WORDS = 1 << 20
STEP_WINDOWS = 1 << 14
PAIR_BUCKETS = 1 << 20
# Small letters for capitals, white space for ASCII marks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text without case and punctuation in ASCII."""
    return (text or b"").translate(PLAIN).split()


def _pair_bucket(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 1_000_003 + second) % PAIR_BUCKETS


class ItemIndex:
    """Benchmark items prepared for the search of documents."""

    def __init__(self, items: list[tuple[int, bytes]], max_edits: float, min_words: int, seed: int = 11):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        coded = [(i, [number.setdefault(w, len(number) + 1) for w in plain_words(t)]) for i, t in items]
        self.items = [(i, np.array(c, dtype=np.int64)) for i, c in coded if len(c) >= min_words]
        self.edits = [int(max_edits * len(c)) for _, c in self.items]
        self.by_length: dict[int, list[int]] = {}
        for k, (_, c) in enumerate(self.items):
            self.by_length.setdefault(len(c), []).append(k)
        # Which item lengths have a word pair, one bit each; lengths share bits when there are many.
        self.bit = {n: np.uint64(1 << (k % 64)) for k, n in enumerate(sorted(self.by_length))}
        self.pairs = np.zeros(PAIR_BUCKETS, dtype=np.uint64)
        for _, c in self.items:
            self.pairs[_pair_bucket(c[:-1], c[1:])] |= self.bit[len(c)]
        random = np.random.default_rng(seed)
        self.walks = []
        for _ in range(WALKS):
            factors = random.integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)
            self.walks.append((factors, [random.random(SAMPLED_PLACES) for _ in range(SAMPLES)]))
        self.signatures = {n: self._sign_items(n) for n in self.by_length}

    def embed(self, windows: np.ndarray, walk: int) -> np.ndarray:
        """Random walk over each row: the word copied in each step; 0 past the row's end.

        A row is passed in about twice its length of steps; the walk stops at
        three quarters of that, before the rows begin to end.
        """
        (a, b), _ = self.walks[walk]
        count, length = windows.shape
        padded = np.concatenate([windows, np.zeros((count, 1), dtype=windows.dtype)], axis=1)
        at, rows = np.zeros(count, dtype=np.int64), np.arange(count)
        out = np.empty((3 * length // 2, count), dtype=np.int64)
        for step in range(len(out)):
            out[step] = padded[rows, at]
            bits = ((out[step].astype(np.uint64) + np.uint64(step + 1) * b) * a) >> np.uint64(63)
            at = np.minimum(at + bits.astype(np.int64), length)
        return out

    def _signatures(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """One code per row for every walk and sample; 0 where a sampled place holds no known word."""
        for walk in range(WALKS):
            steps = self.embed(windows, walk)
            for places in self.walks[walk][1]:
                words = steps[(places * len(steps)).astype(int)]
                code = np.zeros(len(windows), dtype=np.int64)
                for w in words:
                    code = code * (len(self.vocabulary) + 1) + w
                yield np.where((words > 0).all(axis=0), code, 0)

    def _sign_items(self, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        members = np.array(self.by_length[length])
        signed = self._signatures(np.stack([self.items[k][1] for k in members]))
        return [(codes[order := np.argsort(codes, kind="stable")], members[order]) for codes in signed]

    def dense_places(self, words: np.ndarray) -> np.ndarray:
        """Places of words that may lie in a window with enough known pairs for its length.

        Such a window has a stretch as short as the shortest item in which
        known pairs are as frequent as in the whole window.
        """
        stretch = min(self.by_length) - 1
        least = min(
            -(-max(1, n - 1 - 2 * self.edits[members[0]]) // -(-(n - 1) // stretch))
            for n, members in self.by_length.items()
        )
        count = np.concatenate([[0], np.cumsum(self._known_pairs(words) > 0)])
        end = np.minimum(np.arange(len(count)) + stretch, len(count) - 1)
        dense = np.nonzero(count[end] - count >= least)[0]
        reach = 2 * max(self.by_length)
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, np.maximum(dense - reach, 0), 1)
        np.add.at(edge, np.minimum(dense + reach, len(words)), -1)
        return np.nonzero(np.cumsum(edge[:-1]) > 0)[0]

    def _known_pairs(self, words: np.ndarray) -> np.ndarray:
        return np.where((words[:-1] > 0) & (words[1:] > 0), self.pairs[_pair_bucket(words[:-1], words[1:])], 0)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows (first word) and items that agree in a sample; ``words`` are coded, 0 for unknown."""
        places = self.dense_places(words)
        words = words[places]
        if len(words) < 2:
            return
        known = self._known_pairs(words)
        for length, members in self.by_length.items():
            count = np.concatenate([[0], np.cumsum((known & self.bit[length]) > 0)])
            start = np.arange(len(count) - 1)
            end = np.minimum(start + length - 1, len(count) - 1)
            least = max(1, length - 1 - 2 * self.edits[members[0]])
            passing = np.nonzero(count[end] - count[start] >= least)[0]
            for lo in range(0, len(passing), STEP_WINDOWS):
                first = passing[lo : lo + STEP_WINDOWS]
                place = first[:, None] + np.arange(length)
                windows = np.where(place < len(words), words[np.minimum(place, len(words) - 1)], 0)
                for codes, (item_codes, items) in zip(self._signatures(windows), self.signatures[length]):
                    low, high = np.searchsorted(item_codes, codes), np.searchsorted(item_codes, codes, side="right")
                    hits = np.where(codes > 0, high - low, 0)
                    if hits.any():
                        nth = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
                        yield places[np.repeat(first, hits)], items[np.repeat(low, hits) + nth]

    def best_passage(self, item: int, words: np.ndarray) -> int:
        """Fewest edits between the item and any passage of ``words``."""
        places = np.arange(len(words) + 1)
        row = np.zeros(len(words) + 1, dtype=np.int64)
        for word in self.items[item][1]:
            new = row + 1
            new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
            row = np.minimum.accumulate(new - places) + places
        return int(row.min())

    def search(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item id, edits, item words) for every item found in a text."""
        get, coded = self.vocabulary.get, []
        for text in texts:
            found = plain_words(text)
            coded.append(np.fromiter(map(get, found, repeat(0)), dtype=np.int64, count=len(found)))
            coded.append(np.zeros(1, dtype=np.int64))
        words = np.concatenate(coded) if coded else np.zeros(0, dtype=np.int64)
        ends = np.cumsum([len(a) + len(b) for a, b in zip(coded[::2], coded[1::2])])
        hits = [np.stack(pair) for pair in self.candidates(words)]
        if not hits:
            return
        start, item = np.unique(np.concatenate(hits, axis=1), axis=1)
        doc = np.searchsorted(ends, start, side="right")
        order = np.lexsort((start, item, doc))
        start, item, doc = start[order], item[order], doc[order]
        # Windows of one item that overlap are verified together.
        size = np.array([len(c) for _, c in self.items])[item]
        cut = np.nonzero((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + size[1:]))[0] + 1
        done: dict[tuple[int, int], int] = {}
        for lo, hi in zip([0, *cut], [*cut, len(start)]):
            d, k = int(doc[lo]), int(item[lo])
            slack = 2 * self.edits[k] + 1
            low = max(int(start[lo]) - slack, int(ends[d - 1]) if d else 0)
            high = min(int(start[hi - 1]) + int(size[lo]) + slack, int(ends[d]) - 1)
            edits = self.best_passage(k, words[low:high])
            if edits <= self.edits[k]:
                done[d, k] = min(edits, done.get((d, k), edits))
        for (d, k), edits in done.items():
            yield d, self.items[k][0], edits, len(self.items[k][1])


def find_leaks(
    documents: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item_key: str = "item_id", max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS,
) -> DataFrame:
    """A row per document and benchmark item it contains: doc_id, item_id, edits, item_words.

    Items with fewer than ``min_words`` words are not searched: ordinary text
    contains them by chance. NULL and empty texts contain nothing. Repeated
    documents and items give repeated rows; a NULL id is passed on. Without
    documents or items there are no rows. Other columns are ignored.

    Each pass keeps its rows as a table before the next one fetches its items,
    so the items of one pass are all that the driver and the tasks hold.
    """
    spark = documents.sparkSession
    ship_package(spark)
    wanted = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).cast("string").cast("binary").alias("text"))
    count, size = wanted.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // PASS_ITEMS), -(-size // PASS_BYTES))
    rows = documents.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary"))
    found = None
    for turn in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == turn).collect()
        shared = spark.sparkContext.broadcast([(r.id, bytes(r.text or b"")) for r in part])
        leaks = write_table(
            rows.mapInArrow(
                _search_task(shared, max_edits, min_words), "doc_id long, item_id long, edits int, item_words int"
            ),
            scratch_path(spark, "leaks"),
        )
        shared.destroy()
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search_task(items, max_edits: float, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value, max_edits, min_words)
        for batch in batches:
            if not index.items:
                continue
            keys, texts, size = [], [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(value.as_py())
                size += len(texts[-1] or b"") // 4
                if size >= STEP_WORDS:
                    yield _leaks(index, keys, texts)
                    keys, texts, size = [], [], 0
            yield _leaks(index, keys, texts)

    return run


def _leaks(index: ItemIndex, keys: list[int | None], texts: list[bytes | None]) -> pa.RecordBatch:
    rows = [(keys[d], item, edits, words) for d, item, edits, words in index.search(texts)]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "edits", "item_words"]
    )


def drop_leaks(documents: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents without any benchmark item; rows with a NULL key stay."""
    return documents.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(documents.columns)
