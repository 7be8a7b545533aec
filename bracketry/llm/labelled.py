"""Choice of a bounded set of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_labels(labels: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """At most ``rows`` pairs ``key``, ``label`` (0 or 1), chosen by a hash of the key.

    Rows with a NULL key or label are left out; a key that repeats counts
    once, with its largest label.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    once = known.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
    return once.orderBy(F.xxhash64("key"), "key").limit(rows)
