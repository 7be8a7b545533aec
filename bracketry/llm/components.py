"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.session import scratch_path
from bracketry.sources.sinks import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component`` (its smallest node).

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links do not matter. Each round renames every node to the first of
    itself and its neighbours, which keeps what is connected connected, and
    drops the links that became self-links. The first round goes by value,
    which settles stars around their smallest node at once; later rounds go
    by a fresh random order, so long chains shrink by a constant factor too.
    Minima are combined before the shuffle, so a node with very many links
    does not burden one task.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    left = write_table(
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct(),
        scratch_path(spark, "links"),
    )
    names, turn = None, 0
    while not left.isEmpty():
        order = F.col("other") if turn == 0 else F.xxhash64("other", F.lit(turn))
        both = left.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("other")),
        )).alias("l")).select("l.*")
        renamed = write_table(
            both.groupBy("node").agg(F.min_by("other", order).alias("name")), scratch_path(spark, "names")
        )
        if names is None:
            names = renamed
        else:
            again = renamed.select(F.col("node").alias("name"), F.col("name").alias("newer"))
            names = write_table(
                names.join(again, "name", "left").select("node", F.coalesce("newer", "name").alias("name")),
                scratch_path(spark, "names"),
            )
        of_a = renamed.select(F.col("node").alias("a"), F.col("name").alias("x"))
        of_b = renamed.select(F.col("node").alias("b"), F.col("name").alias("y"))
        left = write_table(
            left.join(of_a, "a").join(of_b, "b").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .filter("a < b").distinct(),
            scratch_path(spark, "links"),
        )
        turn += 1
    if names is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")
