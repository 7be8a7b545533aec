"""Text quality from a sparse ensemble of rules that runs as plain column expressions.

Shallow trees are grown on statistics of the labelled texts. Every path from
a tree's root is a rule, a conjunction of limits on statistics. A logistic
model with a lasso penalty weighs the rules and drops most of them. What
remains is compiled into one Spark expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.labelled import training_labels
from bracketry.llm.text_stats import text_stats
from bracketry.session import scratch_path
from bracketry.sources.sinks import write_table

TREES = 20
DEPTH = 3
# Labelled documents used for fitting, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
LASSO = 0.001
TEST = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

# Statistic -> SQL over the columns of ``text_stats``.
STATISTICS = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "stop_share": "classes.stop / greatest(word_chars, 1)",
    "upper_share": "classes.upper / greatest(word_chars, 1)",
    "digit_share": "classes.digit / greatest(word_chars, 1)",
    "other_share": "classes.other / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}

Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of tests (statistic, "<=" or ">", limit)."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of the label from the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(Column.__and__, tests)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """All paths of a printed tree or forest, each with the tightest limit per statistic and side."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        elif found := TEST.match(line):
            indent, feature, sign, limit = found.groups()
            while path and path[-1][0] >= len(indent):
                path.pop()
            path.append((len(indent), names[int(feature)], sign, float(limit)))
            tightest: dict[tuple[str, str], float] = {}
            for _, name, side, value in path:
                known = tightest.get((name, side), value)
                tightest[name, side] = min(known, value) if side == "<=" else max(known, value)
            rules.add(tuple((name, side, value) for (name, side), value in sorted(tightest.items())))
    return rules


def statistics(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id`` and every statistic of each text; NULL counts as empty."""
    counts = documents.select(F.col(key).alias("doc_id"), text_stats(F.col(text)).alias("s")).select("doc_id", "s.*")
    return counts.select("doc_id", *[F.expr(sql).alias(name) for name, sql in STATISTICS.items()])


def fit(
    stats: DataFrame, labels: DataFrame, label: str, key: str = "doc_id",
    trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO, training_rows: int = TRAINING_ROWS,
) -> RuleModel:
    """Learn rules from at most ``training_rows`` labelled documents.

    Without examples of both labels the score is the label's share for every
    text, or a half without any.
    """
    spark, names = stats.sparkSession, list(STATISTICS)
    chosen = training_labels(labels, label, key, training_rows).withColumnRenamed("key", "doc_id")
    examples = write_table(stats.join(F.broadcast(chosen), "doc_id"), scratch_path(spark, "labelled-statistics"))
    found = examples.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    if not found.n or found.ones in (0, found.n):
        share = min(max(found.ones / found.n, 1e-6), 1 - 1e-6) if found.n else 0.5
        return RuleModel(math.log(share / (1 - share)), ())
    vectors = examples.select(F.col("label").cast("double"), array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log(found.ones / (found.n - found.ones)), ())
    marks = F.array(*[holds(r).cast("double") for r in rules])
    marked = examples.select(F.col("label").cast("double"), array_to_vector(marks).alias("features"))
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=100).fit(marked)
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleModel(float(model.intercept), tuple((r, w) for r, w in weights if w))
