"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of many documents back to back, cut into blocks of 1024
ids. A block stores its least id once and the distances from it, packed at
the width that covers a chosen share of them; the distances that need more
bits are exceptions, listed behind the packed ones. An index of block starts
and the documents' ids and lengths end the file, so any block can be read on
its own. Layout, all little-endian 64-bit words:

    block:   least id (32 bits) | width (16) | exceptions (16)
             16 x width words of packed distances
             one word per exception: place in the block (32) | distance (32)
    tail:    block starts (in words), doc ids, document lengths, NULL flags of doc ids
    last:    number of blocks, number of documents, number of ids, magic number
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.storage import new_file, open_file
from bracketry.llm.tokens import encoder, tokenizer_file
from bracketry.session import ship_package

BLOCK = 1024
LANES = 64
ROWS = BLOCK // LANES
# Blocks packed or unpacked in one step: bounds a task's memory, not the file.
STEP_BLOCKS = 512
MAGIC = 0x524F465044495450
# Ids held back before a task hands documents on.
BATCH_BYTES = 16 << 20


def _bit_length(x: np.ndarray) -> np.ndarray:
    """Bits needed for each value below 2**32."""
    return np.frexp(x.astype(np.float64))[1].astype(np.int64)


def pack_blocks(ids: np.ndarray, coverage: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode whole blocks; returns their words and the start of each block among them.

    ``coverage`` is the share of a block's distances that the packed width
    must hold; the rest become exceptions.
    """
    blocks = ids.reshape(-1, BLOCK).astype(np.uint64)
    least = blocks.min(axis=1)
    dist = blocks - least[:, None]
    nth = min(BLOCK - 1, int(np.ceil(coverage * BLOCK)) - 1)
    width = _bit_length(np.partition(dist, nth, axis=1)[:, nth])
    late_row, late_col = np.nonzero(dist >> width.astype(np.uint64)[:, None])
    late = np.bincount(late_row, minlength=len(blocks))
    size = 1 + ROWS * width + late
    end = np.cumsum(size)
    start = end - size
    words = np.zeros(int(end[-1]) if len(end) else 0, dtype=np.uint64)
    words[start] = least | (width.astype(np.uint64) << np.uint64(32)) | (late.astype(np.uint64) << np.uint64(48))
    for w in np.unique(width):
        if w == 0:
            continue
        rows = np.nonzero(width == w)[0]
        v = (dist[rows] & np.uint64((1 << int(w)) - 1)).reshape(len(rows), ROWS, LANES)
        packed = np.zeros((len(rows), ROWS, int(w)), dtype=np.uint64)
        for lane in range(LANES):
            word, shift = divmod(lane * int(w), 64)
            packed[:, :, word] |= v[:, :, lane] << np.uint64(shift)
            if shift + w > 64:
                packed[:, :, word + 1] |= v[:, :, lane] >> np.uint64(64 - shift)
        words[start[rows][:, None] + 1 + np.arange(ROWS * w)] = packed.reshape(len(rows), -1)
    first = np.cumsum(late) - late
    at = start[late_row] + 1 + ROWS * width[late_row] + np.arange(len(late_row)) - first[late_row]
    words[at] = late_col.astype(np.uint64) | (dist[late_row, late_col] << np.uint64(32))
    return words, start


def unpack_blocks(words: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at ``start`` within ``words``."""
    head = words[start]
    least = head & np.uint64(0xFFFFFFFF)
    width = ((head >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.int64)
    late = (head >> np.uint64(48)).astype(np.int64)
    dist = np.zeros((len(start), BLOCK), dtype=np.uint64)
    for w in np.unique(width):
        if w == 0:
            continue
        rows = np.nonzero(width == w)[0]
        packed = words[start[rows][:, None] + 1 + np.arange(ROWS * w)].reshape(len(rows), ROWS, int(w))
        v = np.empty((len(rows), ROWS, LANES), dtype=np.uint64)
        for lane in range(LANES):
            word, shift = divmod(lane * int(w), 64)
            v[:, :, lane] = packed[:, :, word] >> np.uint64(shift)
            if shift + w > 64:
                v[:, :, lane] |= packed[:, :, word + 1] << np.uint64(64 - shift)
        dist[rows] = (v & np.uint64((1 << int(w)) - 1)).reshape(len(rows), BLOCK)
    row = np.repeat(np.arange(len(start)), late)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(late) - late, late)
    entry = words[start[row] + 1 + ROWS * width[row] + nth]
    dist[row, (entry & np.uint64(0xFFFFFFFF)).astype(np.int64)] = entry >> np.uint64(32)
    return (dist + least[:, None]).astype("<u4").reshape(-1)


class TokenFileWriter:
    """Writes one file document by document, holding a bounded number of blocks."""

    def __init__(self, folder: str, coverage: float):
        self.uri, self.out = new_file(folder, ".pfor")
        self.coverage = coverage
        self.pending: list[bytes] = []
        self.pending_bytes = 0
        self.words = 0
        self.starts: list[np.ndarray] = []
        self.docs: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending.append(ids)
        self.pending_bytes += len(ids)
        if self.pending_bytes >= 4 * BLOCK * STEP_BLOCKS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.pending), dtype="<u4")
        whole = len(ids) // BLOCK * BLOCK
        rest = ids[whole:]
        if last and len(rest):
            ids = np.concatenate([ids, np.full(BLOCK - len(rest), rest.min(), dtype="<u4")])
            whole, rest = len(ids), ids[:0]
        for at in range(0, whole, BLOCK * STEP_BLOCKS):
            words, start = pack_blocks(ids[at : min(whole, at + BLOCK * STEP_BLOCKS)], self.coverage)
            self.out.write(words.astype("<u8").tobytes())
            self.starts.append(start + self.words)
            self.words += len(words)
        self.pending = [rest.tobytes()]
        self.pending_bytes = 4 * len(rest)

    def close(self) -> None:
        self._flush(last=True)
        starts = np.concatenate(self.starts) if self.starts else np.empty(0, dtype=np.int64)
        missing = np.array([d is None for d in self.docs], dtype="<u8")
        for part in (starts, [d or 0 for d in self.docs], self.lengths):
            self.out.write(np.asarray(part, dtype="<i8").tobytes())
        self.out.write(missing.tobytes())
        self.out.write(np.array([len(starts), len(self.docs), sum(self.lengths), MAGIC], dtype="<u8").tobytes())
        self.out.close()


def read_file(uri: str) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids, in file order, a bounded number of blocks at a time."""
    with open_file(uri) as f:
        size = f.size()
        n_blocks, n_docs, _, magic = np.frombuffer(f.read_at(32, size - 32), dtype="<u8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token file")
        tail = 8 * (n_blocks + 3 * n_docs)
        data_words = (size - 32 - tail) // 8
        table = np.frombuffer(f.read_at(tail, size - 32 - tail), dtype="<i8")
        starts = np.append(table[:n_blocks], data_words)
        docs, lengths, missing = table[n_blocks:].reshape(3, n_docs)
        ids, at, block = b"", 0, 0
        for doc, length, null in zip(docs.tolist(), lengths.tolist(), missing.tolist()):
            need = 4 * length
            if len(ids) - at < need:
                parts, held = [ids[at:]], len(ids) - at
                while held < need:
                    upto = min(n_blocks, block + STEP_BLOCKS)
                    lo, hi = int(starts[block]), int(starts[upto])
                    words = np.frombuffer(f.read_at(8 * (hi - lo), 8 * lo), dtype="<u8")
                    parts.append(unpack_blocks(words, starts[block:upto] - lo).tobytes())
                    held += len(parts[-1])
                    block = upto
                ids, at = b"".join(parts), 0
            yield (None if null else doc), ids[at : at + need]
            at += need


def write_tokens(
    documents: DataFrame, folder: str, text: str = "text", key: str = "doc_id",
    tokenizer: str | None = None, coverage: float = 0.98,
) -> None:
    """Encode every text and write its ids, then an end id, into ``folder`` in ascending key order.

    Files follow each other in key order, and so do the documents in a file.
    NULL and empty texts hold the end id alone; repeated keys stay repeated;
    a NULL key comes first; other columns are ignored. An empty table gives
    an empty list of files. ``folder/manifest`` lists the files and the
    number of ids before each.
    """
    path = tokenizer_file(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, writer, first = encoder(path), None, None
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    writer, first = TokenFileWriter(folder, coverage), doc
                writer.add(doc, enc.encode(value.as_py()))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "file": [writer.uri], "first_key": pa.array([first], pa.int64()),
                "n_docs": [len(writer.docs)], "n_ids": [sum(writer.lengths)],
            })

    spark = documents.sparkSession
    ship_package(spark)
    ordered = documents.select(F.col(key).cast("long").alias("k"), F.col(text).cast("string").alias("t"))
    ordered = ordered.repartitionByRange("k").sortWithinPartitions("k")
    files = ordered.mapInArrow(write, "file string, first_key long, n_docs long, n_ids long").collect()
    start, rows = 0, []
    for f in sorted(files, key=lambda f: (f.first_key is not None, f.first_key)):
        rows.append((len(rows), f.file, start, f.n_docs, f.n_ids))
        start += f.n_ids
    schema = "position long, file string, start long, n_docs long, n_ids long"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids before it in the folder), n_tokens, token_ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids. Files are read side by side.
    """
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_files = manifest.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows, held = file["start"], [], 0
                for doc, ids in read_file(file["file"]):
                    rows.append((doc, start, len(ids) // 4, ids))
                    start += len(ids) // 4
                    held += len(ids)
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return manifest.repartitionByRange(max(1, n_files), "position").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "token_ids"])
