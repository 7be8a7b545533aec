"""A change-log table: base snapshots plus one folder of changed rows per batch.

The current state of the table is the latest row per key over the newest
base and the batches written after it: merge on read. Writing a batch is
idempotent (the batch's folder is overwritten), so re-running a batch after a
failure cannot double rows. ``compact`` writes the current state as a new
base, so reads stop paying for every batch ever written; older folders stay
until the owner of the table removes them.

Layout: ``<table>/base/upto_<n>`` holds all changes up to batch n (n = -1
for the initial snapshot); ``<table>/changes/batch_<n>`` holds batch n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch"
BASE_BATCH = -1


def _name(prefix: str, n: int) -> str:
    return f"{prefix}_{n:+013d}"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/changes/{_name(BATCH_COLUMN, batch_id)}"


def base_path(table: str, upto: int) -> str:
    return f"{table}/base/{_name('upto', upto)}"


def _numbered_dirs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Sub-folders ``<prefix>_<n>`` of ``folder`` that hold a committed write, by n."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and "_" in name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            try:
                out[int(name.rsplit("_", 1)[1])] = status.getPath().toString()
            except ValueError:
                continue
    return out


def write_base(df: DataFrame, table: str, upto: int = BASE_BATCH) -> None:
    """Write a snapshot holding every change up to batch ``upto``."""
    df.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")).write.mode("overwrite").parquet(base_path(table, upto))


def has_base(spark: SparkSession, table: str) -> bool:
    return bool(_numbered_dirs(spark, f"{table}/base"))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the changed rows of one batch, replacing an earlier attempt at the same batch."""
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows one batch wrote."""
    return spark.read.schema(_with_batch(schema)).parquet(batch_path(table, batch_id))


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])


def read_all(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of the newest base and of the batches after it, with their batch number."""
    full = _with_batch(schema)
    bases = _numbered_dirs(spark, f"{table}/base")
    upto = max(bases) if bases else None
    paths = [bases[upto]] if bases else []
    changes = _numbered_dirs(spark, f"{table}/changes")
    paths += [p for n, p in sorted(changes.items()) if upto is None or n > upto]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def current(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Latest row per key by ``order`` (compared in sequence), without the batch column.

    One grouped ``max`` over a struct: map-side combined, one shuffle on the key.
    """
    values = [c for c in rows.columns if c not in keys and c not in order and c != BATCH_COLUMN]
    picked = rows.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_v"))
    cols = [c for c in rows.columns if c != BATCH_COLUMN]
    return picked.select(*[F.col(c) if c in keys else F.col("_v." + c).alias(c) for c in cols])


def compact(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], order: Sequence[str]) -> int | None:
    """Write the current state as a new base covering every batch written so far.

    Returns the last batch folded in, or None when there is nothing to fold.
    Keys that repeat across batches are reduced by ``order`` as on read.
    """
    changes = _numbered_dirs(spark, f"{table}/changes")
    bases = _numbered_dirs(spark, f"{table}/base")
    if not changes or (bases and max(bases) >= max(changes)):
        return None
    upto = max(changes)
    state = current(read_all(spark, table, schema), keys, order)
    write_base(state, table, upto)
    return upto
