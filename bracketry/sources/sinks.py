"""Writers for result tables and submission files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Write a result table as Parquet, replacing an earlier one, and read it back.

    Reading back the written files cuts the lineage: later steps start from
    the stored table, not from a re-run of the plan that built it. The table
    comes back with the columns in their original order, partition columns
    included. Rows of a partitioned table are sorted by ``sort_by`` within each
    file, so a filter on those columns skips most of it.
    """
    if partition_by:
        # Rows arrive hashed on another key, so every task would write a file
        # into every folder. Rebalancing on the folder columns lets adaptive
        # execution group small folders into one task and split a large one
        # over several, so a hot season neither lands in one task nor
        # shatters into a file per task.
        dealt = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)
        writer = dealt.write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def write_submission(preds: DataFrame, path: str) -> None:
    """Write ``ID,Pred`` as one CSV file with a header, replacing an earlier one.

    A submission holds the matchups of one division and stage, which the
    bracket size bounds, so one output file is cheap. The rows are brought
    together only after the steps before have run side by side.
    """
    (
        preds.select("ID", "Pred")
        .repartition(1)
        .sortWithinPartitions("ID")
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def write_submissions(preds: DataFrame, path: str, by: Sequence[str] = ("Division", "Stage")) -> None:
    """Write one ``ID,Pred`` CSV per group (default: per division and stage).

    Each group lands in its own ``Division=.../Stage=...`` folder; the rows of
    one group are brought to one task so each folder holds one file.
    """
    (
        preds.select(*by, "ID", "Pred")
        .repartition(*by)
        .sortWithinPartitions(*by, "ID")
        .write.mode("overwrite")
        .partitionBy(*by)
        .option("header", True)
        .csv(path)
    )
