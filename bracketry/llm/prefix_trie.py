"""Trie of the turns that conversations have in common from their start.

Conversations are read in blocks of a fixed number of turns. Every turn's
node id is a digest chained from the start of the conversation, so a block's
last id stands for all turns up to there. Conversations are first grouped by
whole blocks. Only where different blocks follow the same beginning are turns
counted one by one, to find the turn at which they part; all other nodes take
over the numbers of their block.

Sums over subtrees are taken by doubling: each round adds what lies twice as
deep, and only nodes with ancestors that far up take part, so few long
conversations cost few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.batches import batches_of, rows_of
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

BLOCK_TURNS = 4
# Id of the node before the first turn.
ROOT = bytes(16)

BLOCKS = "conv long, level int, before binary, path array<binary>, sizes array<long>, last boolean"


def conversation_blocks(turns: DataFrame, conv: str, turn: str, role: str, text: str, block_turns: int) -> DataFrame:
    """One row per conversation and block: the node ids of its turns, their text sizes, and whether it ends there."""
    schema = pa.schema([
        ("conv", pa.int64()), ("level", pa.int32()), ("before", pa.binary()), ("path", pa.list_(pa.binary())),
        ("sizes", pa.list_(pa.int64())), ("last", pa.bool_()),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, level, before, path, sizes = None, 0, ROOT, [], []
        for c, digest, size in rows_of(batches):
            if c != now:
                if path:
                    yield now, level, before, path, sizes, True
                now, level, before, path, sizes = c, 0, ROOT, [], []
            elif len(path) == block_turns:
                yield now, level, before, path, sizes, False
                level, before, path, sizes = level + 1, path[-1], [], []
            path.append(hashlib.blake2b((path[-1] if path else before) + digest, digest_size=16).digest())
            sizes.append(size)
        if path:
            yield now, level, before, path, sizes, True

    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(who), who, said), 256))
    rows = turns.filter(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), digest.alias("digest"),
        F.octet_length(said).cast("long").alias("size"),
    )
    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv", "digest", "size").mapInArrow(lambda batches: batches_of(blocks(batches), schema), BLOCKS)


def build(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    members: DataFrame | None = None, block_turns: int = BLOCK_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    Nodes: node and parent (ids; the root's parent is NULL), depth (turns up
    to and with the node's), conv_id (least conversation through the node),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes below, the
    node itself included) and saved_bytes (summed over the node and all below:
    bytes of its text times the conversations that need not store it again).
    Ends: conv_id, node.

    Turns are ordered by ``turn``, NULL first; equal ones in an order that
    depends on their content alone, and repeated rows count as repeated turns.
    NULL roles and texts count as empty; rows without a conversation are left
    out; other columns are ignored. ``members`` may list conversations
    (column ``conv``) of which some have no turn: these end at the root. An
    empty table gives no node.
    """
    spark = turns.sparkSession
    ship_package(spark)
    walked = conversation_blocks(turns, conv, turn, role, text, block_turns)
    if members is not None:
        ids = members.filter(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")).distinct()
        silent = ids.join(turns.select(F.col(conv).cast("long").alias("conv")), "conv", "left_anti").select(
            "conv", F.lit(0).alias("level"), F.lit(ROOT).alias("before"), F.expr("cast(array() as array<binary>)").alias("path"),
            F.expr("cast(array() as array<bigint>)").alias("sizes"), F.lit(True).alias("last"),
        )
        walked = walked.unionByName(silent)
    walked = write_table(walked, scratch_path(spark, "conversation-blocks"))
    nodes = write_table(count_nodes(walked, block_turns), scratch_path(spark, "turn-nodes"))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = write_table(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))),
        scratch_path(spark, "turn-nodes"),
    )
    own = nodes.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"),
    )
    sums = subtree_sums(own, ["n_leaves", "saved_bytes"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, "node").join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    ends = walked.filter("last").select(
        F.col("conv").alias("conv_id"), F.coalesce(F.try_element_at("path", F.lit(-1)), "before").alias("node")
    )
    return trie, ends


def count_nodes(walked: DataFrame, block_turns: int) -> DataFrame:
    """Every node with its parent, depth, text size, number of conversations and the least of them."""
    starts = walked.filter("level = 0").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"))
    root = starts.filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("size"), "n_convs", "conv_id",
    )
    blocks = walked.filter("size(path) > 0").groupBy("level", "before", "path", "sizes").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id")
    )
    siblings = blocks.groupBy("before").agg((F.count("*") > 1).alias("parting"))
    in_block = F.transform("path", lambda node, i: F.struct(
        node.alias("node"), F.when(i == 0, F.col("before")).otherwise(F.get("path", i - 1)).alias("parent"),
        (F.col("level") * block_turns + i + 1).cast("long").alias("depth"), F.get("sizes", i).alias("size"),
    ))
    turns = blocks.join(siblings, "before").select("parting", "n_convs", "conv_id", F.inline(in_block))
    columns = ["node", "parent", "depth", "size"]
    parted = turns.filter("parting").groupBy(*columns).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return root.unionByName(turns.filter("NOT parting").drop("parting")).unionByName(parted)


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` (long) over every node and all nodes below it.

    ``nodes`` has node, parent, depth (0 at the root) and the values.
    """
    spark = nodes.sparkSession
    total = nodes.select("node", *values)
    reach = 1
    # Nodes with an ancestor ``reach`` levels up, and the sums over the levels below them that are nearer than that.
    state = nodes.filter("depth > 0").select("node", F.col("parent").alias("up"), "depth", *values)
    while not state.isEmpty():
        gained = write_table(
            state.groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(v) for v in values]), scratch_path(spark, "subtree-sums")
        )
        total = total.unionByName(gained)
        reach *= 2
        further = state.select(F.col("node").alias("up"), F.col("up").alias("further"))
        more = gained.select("node", *[F.col(v).alias(f"more_{v}") for v in values])
        state = write_table(
            state.filter(F.col("depth") >= reach).join(further, "up").join(more, "node", "left").select(
                "node", F.col("further").alias("up"), "depth",
                *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values],
            ),
            scratch_path(spark, "subtree-state"),
        )
    return total.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the ascending, comma-joined conversation ids that end at each node: node, ends_sha256.

    A task reads the ids of a node one after the other and holds none of them.
    """
    ship_package(ends.sparkSession)
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now = digest = None
        for node, conv in rows_of(batches):
            if node != now:
                if digest:
                    yield now, digest.hexdigest()
                now, digest = node, hashlib.sha256(b"%d" % conv)
            else:
                digest.update(b",%d" % conv)
        if digest:
            yield now, digest.hexdigest()

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(lambda batches: batches_of(digests(batches), schema), "node binary, ends_sha256 string")
