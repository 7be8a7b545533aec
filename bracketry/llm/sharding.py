"""Shards of equal size on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells, and a row belongs to
the next virtual node clockwise from the cell its key hashes to. A shard
takes no more than its load bound; rows that find it full continue clockwise
to the next shard with room. So the shards stay balanced however the keys
fall, and most rows keep their shard when the table grows.

The ring is planned on row counts per cell, never on rows: the plan has a row
for each cell and a few more where a cell is split between shards.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096
VIRTUAL_NODES = 64


def ring_owners(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """The virtual nodes in clockwise order: (cell, shard)."""

    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")

    nodes = sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    return [(at * cells >> 64, shard) for at, shard in nodes]


def plan_ring(
    counts: Mapping[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS
) -> list[tuple[int, int, int, int, int]]:
    """Divide the rows of each cell among the shards, with loads at most one row apart.

    Returns (cell, first rank, last rank, shard, slot of the first rank).
    Rows go to their own shard while it has room; the others then continue
    clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring_owners(shards, virtual_nodes, cells)
    per_cell = [0] * cells
    for cell, _ in nodes:
        per_cell[cell] += 1
    # The first virtual node at or after each cell; beyond the last one the ring closes.
    home = [n - c for n, c in zip(accumulate(per_cell), per_cell)]
    plan = []

    def take(cell: int, done: int, node: int) -> int:
        shard = nodes[node % len(nodes)][1]
        n = min(counts[cell] - done, room[shard] - used[shard])
        if n:
            plan.append((cell, done, done + n - 1, shard, used[shard]))
            used[shard] += n
        return done + n

    placed = {cell: take(cell, 0, home[cell]) for cell in sorted(counts)}
    for cell, done in placed.items():
        node = home[cell]
        while done < counts[cell]:
            node += 1
            done = take(cell, done, node)
    return plan


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Row counts of shards differ by one at most. Rows that share a key share a
    cell, NULL keys among them, and are divided like any others; existing
    columns named ``shard`` or ``slot`` are replaced. An empty table stays
    empty. The row's rank in its cell goes by key and then by all sortable
    columns, so equal tables give equal results.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    cell = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 32) * cells / F.lit(float(1 << 32))
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.floor(cell).alias("cell"))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    plan = json.dumps(plan_ring(counts, shards, virtual_nodes, cells))
    parts = rows.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(plan), "array<array<long>>")).alias("p")
    ).select(*[F.col("p")[i].alias(n) for i, n in enumerate(["cell", "low", "high", "shard", "from"])])
    ranked = placed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy(F.col("row").getField(key), "row")) - 1
    )
    # The plan has at most ``cells`` rows and one more for each time a shard fills up.
    return (
        ranked.join(F.broadcast(parts), "cell")
        .filter(F.col("rank").between(F.col("low"), F.col("high")))
        .select("row.*", F.col("shard").cast("int"), (F.col("from") + F.col("rank") - F.col("low")).alias("slot"))
    )
