"""Packing of documents into training sequences of a fixed number of tokens.

Best fit works on the histogram of piece lengths, not on the documents: the
lengths are placed from the longest down, all pieces of a length at once,
each into the sequences with the least room that still holds it. The plan is
a list of runs ("pieces number 400 to 899 of length 310 go to the sequences
from 7120 on, at offset 1700"), whose size depends on the sequence length and
not on the number of documents. Every piece then takes its slot by its rank
among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bracketry.llm.tokens import encoder, tokenizer_file
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

SEQUENCE_TOKENS = 2048
# Ids held back before a task hands pieces on.
BATCH_BYTES = 2 << 20


class Run(NamedTuple):
    """Pieces of one length, from rank ``first`` on, ``per`` of them side by side in each sequence."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int
    per: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over a histogram of lengths (each from 1 to ``capacity``)."""
    runs: list[Run] = []
    rooms: list[int] = []  # the distinct amounts of room in open sequences, ascending
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, sequences)
    next_sequence = 0

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((sequence, count))

    for length in sorted(histogram, reverse=True):
        placed, total = 0, histogram[length]
        while placed < total:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, count = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                room, sequence = capacity, next_sequence
                count = -(-(total - placed) // (capacity // length))
                next_sequence += count
            per = room // length
            full, rest = divmod(min(total - placed, count * per), per)
            if full:
                runs.append(Run(length, placed, full * per, sequence, capacity - room, per))
                leave(room - per * length, sequence, full)
                placed += full * per
            if rest:
                runs.append(Run(length, placed, rest, sequence + full, capacity - room, rest))
                leave(room - rest * length, sequence + full, 1)
                placed += rest
            used = full + bool(rest)
            leave(room, sequence + used, count - used)
    return runs


def token_pieces(
    documents: DataFrame, text: str = "text", key: str = "doc_id",
    tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Token ids of every document, cut only where it exceeds ``capacity``.

    A long document's first piece takes the remainder, the others are full.
    ``part`` and ``nth`` number the pieces of each length within a task.
    """
    ship_package(documents.sparkSession)
    path = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen, enc = TaskContext.get().partitionId(), Counter(), encoder(path)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = enc.encode(value.as_py())
                total = len(ids) // 4
                end = total % capacity or capacity
                start = piece = 0
                while start < total:
                    length = end - start
                    rows.append((doc, piece, start, length, part, seen[length], ids[4 * start : 4 * end]))
                    seen[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
                held += len(ids)
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, part int, nth long, token_ids binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "piece", "start", "length", "part", "nth", "token_ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def pack_documents(
    documents: DataFrame, text: str = "text", key: str = "doc_id",
    tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Give every document, or piece of a long one, its place in a training sequence.

    Returns doc_id, piece, start (ids of the document before the piece),
    length, token_ids (little-endian unsigned 32-bit), sequence_id and offset.
    Each document ends with the end id, so a NULL or empty text is one piece of
    one id. Repeated rows are packed as often as they occur; a NULL key stays
    NULL; other columns are ignored; an empty table gives no sequence.
    """
    return place_pieces(token_pieces(documents, text, key, tokenizer, capacity), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces made by ``token_pieces``, with whatever columns they carry.

    The pieces are stored and joined once on the way, so columns that are not
    needed afterwards, such as the ids themselves, are best dropped before.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("part", "nth")]
    # Kept as a table: ranks must not change between planning and placing.
    pieces = write_table(pieces, scratch_path(spark, "token-pieces"))
    # One row per task and length. The running sum over a length's tasks turns ranks in a task into ranks overall.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(_tasks_before())
    bases = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("base"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_best_fit(histogram, capacity))
    plan_columns = [np.array(c, dtype=np.int64) for c in zip(*runs)] if runs else [np.empty(0, np.int64)] * 6
    plan = spark.sparkContext.broadcast(plan_columns)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, first, _, sequence, offset, per = plan.value
        size, rank = length.to_numpy(), rank.to_numpy()
        run = np.empty(len(size), dtype=np.int64)
        for value in np.unique(size):
            lo, hi = np.searchsorted(lengths, [value, value + 1])
            own = size == value
            run[own] = lo + np.searchsorted(first[lo:hi], rank[own], side="right") - 1
        nth, place = np.divmod(rank - first[run], per[run])
        return pd.DataFrame({"sequence_id": sequence[run] + nth, "offset": offset[run] + place * size})

    placed = pieces.join(bases, ["length", "part"]).withColumn("slot", slot("length", F.col("base") + F.col("nth")))
    return placed.select(*columns, "slot.sequence_id", "slot.offset")


def _tasks_before() -> WindowSpec:
    return Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence: sequence_id and its token ids in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.hex("token_ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(pieces["ids"], "")).alias("token_ids"))
