"""Toxicity scores from a factorization machine over hashed terms.

Terms are the small-letter words of a text and their first five and seven
letters, so inflected forms share a term. Each term is hashed to a bucket.
The buckets whose presence says most about the label become features, with
the logarithm of the count as value. The machine learns a weight per feature
and a weight per pair of features, the product of short factor vectors, so a
combination can count for more than its parts, such as an insult next to the
mention of a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.worker import let_go
from bracketry.llm.labelled import training_labels
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

BUCKETS = 1 << 20
PREFIXES = (5, 7)
FEATURES = 400
FACTORS = 4
# Labelled documents used for fitting, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
# Words whose features a Python worker remembers.
REMEMBERED_WORDS = 500_000
STEP_TEXTS = 1000


def term_buckets(word: str) -> set[int]:
    """Buckets of a word and of its prefixes."""
    import xxhash

    return {xxhash.xxh64_intdigest(t) % BUCKETS for t in {word, *(word[:n] for n in PREFIXES if len(word) >= n)}}


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().translate(MARKS).split()


# Marks that may cling to a word count as white space.
MARKS = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}|*#$%&<>", " "))


@dataclass
class FactorizationMachine:
    """A fitted model: the bucket, weight and factors of each feature."""

    buckets: dict[int, int]
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def features(self, text: str | None) -> np.ndarray:
        """Value of every feature in a text: the logarithm of one more than its count."""
        counts = np.zeros(len(self.buckets))
        known = self.known
        for word, n in Counter(words_of(text)).items():
            at = known.get(word)
            if at is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                at = known[word] = tuple(self.buckets[b] for b in term_buckets(word) if b in self.buckets)
            for k in at:
                counts[k] += n
        return np.log1p(counts)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label for rows of feature values."""
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + x @ self.weights + pairs, -700, 700)))


def labelled_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every bucket found in a text next to the text's label."""
    let_go()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            found = sorted(set().union(*map(term_buckets, set(words_of(text.as_py())))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array([label] * len(found), pa.int32())], names=["bucket", "label"]
            )


def choose_buckets(examples: DataFrame, features: int) -> dict[int, int]:
    """The buckets whose share of documents differs most between the labels, relative to its chance spread."""
    rows = examples.select("text", "label").mapInArrow(labelled_buckets, "bucket int, label int")
    total = examples.agg(F.sum("label").alias("ones"), F.count("*").alias("n")).first()
    ones, n = total["ones"] or 0, total["n"]
    share = F.lit(ones / n if n else 0.0)
    counted = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).filter("n >= 3")
    # Distance of the label's count from its expected one, in standard deviations.
    spread = F.sqrt(F.col("n") * share * (1 - share) * (1 - F.col("n") / F.lit(n + 1)) + F.lit(1e-9))
    best = counted.orderBy(F.desc(F.abs(F.col("ones") - F.col("n") * share) / spread), "bucket").limit(features)
    return {r.bucket: i for i, r in enumerate(best.collect())}


def fit(
    documents: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id",
    features: int = FEATURES, factors: int = FACTORS, training_rows: int = TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit the machine on at most ``training_rows`` labelled documents.

    Rows with a NULL label or key are not used. Without examples of both
    labels the score is the same for every text: the label's share, or a half
    without any.
    """
    spark = documents.sparkSession
    ship_package(spark)
    chosen = training_labels(labels, label, key, training_rows)
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    examples = write_table(texts.join(F.broadcast(chosen), "key"), scratch_path(spark, "labelled-texts"))
    model = FactorizationMachine(choose_buckets(examples, features), 0.0, np.zeros(0), np.zeros((0, factors)))
    counts = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    size = len(model.buckets)
    if len(counts) < 2 or not size:
        share = min(max(counts.get(1, 0) / sum(counts.values()), 1e-6), 1 - 1e-6) if counts else 0.5
        model.intercept, model.weights, model.factors = float(np.log(share / (1 - share))), np.zeros(size), np.zeros((size, factors))
        return model

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            rows = [model.features(t.as_py()).tolist() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.float64()))], names=["label", "x"])

    table = write_table(
        examples.select("text", F.col("label").cast("double")).mapInArrow(vectors, "label double, x array<double>"),
        scratch_path(spark, "labelled-features"),
    )
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        x = np.stack(rows.column("x").to_numpy())
        intercept, weights, v = learn_weights(x, rows.column("label").to_numpy(), factors)
        yield pa.RecordBatch.from_arrays(
            [pa.array([intercept]), pa.array([weights.tolist()]), pa.array([v.ravel().tolist()])], names=["b", "w", "v"]
        )

    # One task learns from the training rows, whose number and width are parameters.
    learned = table.coalesce(1).mapInArrow(learn, "b double, w array<double>, v array<double>").first()
    model.intercept, model.weights = learned.b, np.array(learned.w)
    model.factors = np.array(learned.v).reshape(size, factors)
    return model


def learn_weights(
    x: np.ndarray, y: np.ndarray, factors: int, rounds: int = 400, step: float = 0.05, shrink: float = 2e-4
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize log loss plus ``shrink`` times the squared weights by Adam steps over all rows."""
    n, size = x.shape
    squares = x**2
    values = np.concatenate([[0.0], np.zeros(size), np.random.default_rng(7).normal(0, 0.01, size * factors)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        w, v = values[1 : size + 1], values[size + 1 :].reshape(size, factors)
        sums = x @ v
        raw = values[0] + x @ w + (sums**2 - squares @ v**2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - y) / n
        of_factors = x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * v
        gradient = np.concatenate([[error.sum()], x.T @ error + shrink * w, (of_factors + shrink * v).ravel()])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values = values - step * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return float(values[0]), values[1 : size + 1], values[size + 1 :].reshape(size, factors)


def score(documents: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row; NULL counts as an empty text.

    All other columns stay; an existing ``score`` is replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        let_go()
        machine = shared.value
        parts = [
            machine.score(np.stack([machine.features(t) for t in texts.iloc[at : at + STEP_TEXTS]]))
            for at in range(0, len(texts), STEP_TEXTS)
        ]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn("score", scored(F.col(text).cast("string")))
