"""Many penalized logistic models at once, one per group, fitted by distributed Newton steps.

Each group (for example a division and stage) gets its own model minimizing
Σ log loss + (l2/2)·Σw² (intercept not penalized), on features standardized
by the group's own mean and population deviation.

No group's rows are gathered in one place. Every pass is one aggregation
over the training rows, grouped by the model key: it sums the loss, the
gradient and the upper triangle of the Hessian of every group at its
current weights, combining map-side before the shuffle, so a hot group costs
no more than its share of the scan. That leaves one row per group, and the
executors solve those small systems, many groups to a task. Weights and step
state live in a table with a row per group; the Spark driver only learns how
many groups are unfinished. Scoring joins that table to the rows and
evaluates the model as a SQL expression, inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless_all, sql_string
from bracketry.session import scratch_path, ship_package
from bracketry.sources.sinks import write_table

STATE = (
    "_active array<boolean>, _mean array<double>, _scale array<double>, _w array<double>, "
    "_kept array<double>, _step array<double>, _best double, _t double, _done boolean"
)
# Share of a Newton step below which a group that keeps getting worse is at its best point.
LEAST_SHARE = 1e-10


def _q(name: str) -> str:
    return f"`{name}`"


def _finite_sql(name: str) -> str:
    c = _q(name)
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) != double('inf'))"


@dataclass
class GroupedLogistic:
    """Fitted weights of every group; ``predict`` scores rows of the same groups.

    ``table`` has one row per group: the keys, whether each feature is used,
    its mean and scale, and the weights, intercept first.
    """

    keys: list[str]
    features: list[str]
    table: DataFrame
    passes: int = 0

    def _z_sql(self, j: int, what: str | None = None) -> str:
        f = _q(self.features[j])
        if what is None:
            return f"CASE WHEN _active[{j}] THEN ({f} - _mean[{j}]) / _scale[{j}] ELSE 0D END"
        message = f"concat('{what}: feature {self.features[j]} is NULL or not finite for ', {key_text_sql(self.keys)})"
        return (
            f"CASE WHEN NOT _active[{j}] THEN 0D WHEN {_finite_sql(self.features[j])} "
            f"THEN ({f} - _mean[{j}]) / _scale[{j}] ELSE raise_error({message}) END"
        )

    def _eta_sql(self, what: str | None = None) -> str:
        terms = ["_w[0]"] + [f"_w[{j + 1}] * ({self._z_sql(j, what)})" for j in range(len(self.features))]
        return " + ".join(terms)

    def predict(self, frame: DataFrame, keep: Sequence[str] = ("ID",)) -> DataFrame:
        """Keys, ``keep`` columns and the probability that the first team wins, for rows of fitted groups.

        A row of a group without a model makes the query fail, as does a
        NULL or non-finite value of a feature the group's model uses.
        """
        joined = frame.join(self.table, self.keys, "left")
        missing = f"raise_error(concat('no model for ', {key_text_sql(self.keys)}))"
        eta = self._eta_sql("scoring frame")
        pred = f"CASE WHEN _w IS NOT NULL THEN 1D / (1D + exp(-({eta}))) ELSE {missing} END AS Pred"
        out = [_q(k) for k in self.keys] + [_q(c) for c in keep if c not in self.keys]
        return joined.selectExpr(*out, pred)

    def terms(self) -> DataFrame:
        """One row per group and term: keys, Term, Mean, Scale and Coefficient on the standardized scale."""
        names = ", ".join(sql_string(f) for f in self.features)
        rows = self.table.selectExpr(
            *map(_q, self.keys), "_active", "_mean", "_scale", "_w", f"posexplode(array('intercept', {names})) AS (_j, Term)"
        )
        return rows.filter("_j = 0 OR _active[_j - 1]").selectExpr(
            *map(_q, self.keys), "Term", "get(_mean, _j - 1) AS Mean", "get(_scale, _j - 1) AS Scale", "_w[_j] AS Coefficient"
        )


def key_text_sql(keys: Sequence[str]) -> str:
    parts = ", ".join(f"'{k}=', coalesce(CAST({_q(k)} AS STRING), 'NULL'), ' '" for k in keys)
    return f"concat({parts})"


def _starting_state(
    train: DataFrame, keys: list[str], features: list[str], used_when: Mapping[str, str], label: str, scale: bool
) -> DataFrame:
    """One row per group with its scaling and zero weights; fails on unusable labels, keys and features."""
    aggs = [F.count(F.when(~F.col(label).isin(0, 1) | F.col(label).isNull(), F.lit(1))).alias("_badlabel")]
    for j, f in enumerate(features):
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"_m{j}"))
        aggs.append(F.stddev_pop(F.col(f).cast("double")).alias(f"_s{j}"))
        aggs.append(F.count(F.when(~F.expr(_finite_sql(f)), F.lit(1))).alias(f"_bad{j}"))
    used = [f"({used_when.get(f, 'true')})" for f in features]
    where = key_text_sql(keys)
    checks = [(f"{_q(k)} IS NOT NULL", sql_string(f"a training row has a NULL in the model key {k}")) for k in keys]
    checks.append(("_badlabel = 0", f"concat('training frame: label {label} is not 0 or 1 for ', {where})"))
    checks += [
        (f"NOT {use} OR _bad{j} = 0", f"concat('training frame: feature {f} is NULL or not finite for ', {where})")
        for j, (f, use) in enumerate(zip(features, used))
    ]
    stats = fail_unless_all(train.groupBy(*keys).agg(*aggs), checks)
    n = len(features)
    means = [f"IF({use}, _m{j}, 0D)" if scale else "0D" for j, use in enumerate(used)]
    scales = [f"IF({use} AND _s{j} > 0, _s{j}, 1D)" if scale else "1D" for j, use in enumerate(used)]
    zeros = f"array_repeat(0D, {n + 1})"
    return stats.selectExpr(
        *map(_q, keys), f"array({', '.join(used)}) AS _active", f"array({', '.join(means)}) AS _mean",
        f"array({', '.join(scales)}) AS _scale", f"{zeros} AS _w", f"{zeros} AS _kept", f"{zeros} AS _step",
        "double('inf') AS _best", "1D AS _t", "false AS _done",
    )


def fit_by_group(
    train: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    used_when: Mapping[str, str] | None = None,
    label: str = "Result",
    scale: bool = True,
    l2: float = 1.0,
    max_passes: int = 100,
    tol: float = 1e-7,
) -> GroupedLogistic:
    """Fit one logistic model per group of ``keys`` over the training rows.

    ``features`` lists every feature column; ``used_when`` restricts a feature
    to the groups whose keys meet a SQL condition. A used feature that is NULL
    or not finite on a training row fails the fit. ``train`` is read once per
    Newton pass, so it should be a materialized table.

    A step that raises a group's objective is halved on the next pass. A group
    is done when its full step is below ``tol`` (relative to the weights);
    that last step is taken without another pass, since Newton steps converge
    quadratically and the error left is of order ``tol``².
    """
    spark = train.sparkSession
    ship_package(spark)
    keys, features = list(keys), list(features)
    start = _starting_state(train, keys, features, used_when or {}, label, scale)
    model = GroupedLogistic(keys, features, write_table(start, scratch_path(spark, "logistic-state")))
    if model.table.isEmpty():
        raise ValueError("no training rows")
    sums = _pass_sums(model, label)
    columns = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in model.table.schema if f.name in keys)
    left = None
    while left != 0:
        if model.passes == max_passes:
            some = [r.asDict() for r in model.table.filter("NOT _done").select(*keys).take(5)]
            raise ValueError(f"logistic fit did not converge in {max_passes} passes for {some}")
        model.passes += 1
        stepped = model.table.join(sums(train, model.table), keys, "left").mapInPandas(
            _step_task(keys, l2, tol), f"{columns}, {STATE}"
        )
        model.table = write_table(stepped, scratch_path(spark, "logistic-state"))
        left = model.table.filter("NOT _done").count()
    return model


def _pass_sums(model: GroupedLogistic, label: str):
    """The sums of one Newton pass per unfinished group: loss, gradient and Hessian upper triangle.

    Each row's loss, residual p - y and weight p(1 - p) are computed once in
    a projection, so every sum is a plain product of projected columns.
    """
    k = len(model.features) + 1
    keys = [_q(c) for c in model.keys]
    z = ["1D"] + [f"({model._z_sql(j)})" for j in range(len(model.features))]
    proj = keys + [f"{z[j]} AS _z{j}" for j in range(k)]
    proj += [f"CAST({_q(label)} AS DOUBLE) AS _y", f"{model._eta_sql()} AS _eta"]
    terms = keys + [f"_z{j}" for j in range(k)]
    terms.append("log1p(exp(-abs(_eta))) + greatest(_eta, 0D) - _y * _eta AS _l")
    terms.append("1D / (1D + exp(-_eta)) - _y AS _r")
    terms.append("exp(-abs(_eta)) / ((1D + exp(-abs(_eta))) * (1D + exp(-abs(_eta)))) AS _v")
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    aggs = [F.expr("sum(_l)").alias("_loss")]
    aggs += [F.expr(f"sum(_r * _z{j})").alias(f"_g{j}") for j in range(k)]
    aggs += [F.expr(f"sum(_v * _z{a} * _z{b})").alias(f"_h{a}_{b}") for a, b in pairs]
    gradient = ", ".join(f"_g{j}" for j in range(k))
    hessian = ", ".join(f"_h{a}_{b}" for a, b in pairs)

    def sums(train: DataFrame, state: DataFrame) -> DataFrame:
        weights = state.filter("NOT _done").select(*model.keys, "_active", "_mean", "_scale", "_w")
        rows = train.join(weights, model.keys).selectExpr(*proj).selectExpr(*terms)
        return rows.groupBy(*model.keys).agg(*aggs).selectExpr(
            *keys, "_loss", f"array({gradient}) AS _gradient", f"array({hessian}) AS _hessian"
        )

    return sums


def _step_task(keys: list[str], l2: float, tol: float):
    """Move every unfinished group of a batch by its Newton step."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            moved = [row if row["_done"] else newton_step(row, l2, tol) for row in rows.to_dict("records")]
            columns = [*keys, *(part.split()[0] for part in STATE.split(", "))]
            yield pd.DataFrame(moved, columns=columns)

    return run


def newton_step(row: dict, l2: float, tol: float) -> dict:
    """The state of one group after the sums at its current weights are known."""
    w, kept, step = (np.array(row[c], dtype=float) for c in ("_w", "_kept", "_step"))
    penalty = np.full(len(w), l2)
    penalty[0] = 0.0
    value = row["_loss"] + 0.5 * float(np.sum(penalty * w * w))
    best = row["_best"]
    if np.isfinite(best) and value > best + 1e-12 * abs(best):
        share = row["_t"] / 2
        done = share < LEAST_SHARE
        return row | {"_t": share, "_done": done, "_w": kept if done else kept - share * step}
    gradient = np.array(row["_gradient"], dtype=float) + penalty * w
    hessian = np.zeros((len(w), len(w)))
    hessian[np.triu_indices(len(w))] = row["_hessian"]
    hessian = hessian + np.triu(hessian, 1).T + np.diag(penalty)
    mask = np.concatenate([[True], np.array(row["_active"], dtype=bool)])
    system, right = hessian[np.ix_(mask, mask)], gradient[mask]
    step = np.zeros(len(w))
    try:
        step[mask] = np.linalg.solve(system, right)
    except np.linalg.LinAlgError:
        # Probabilities saturated to 0 or 1 leave no curvature in some
        # direction; take the least-squares step there.
        step[mask] = np.linalg.lstsq(system, right, rcond=None)[0]
    done = bool(np.max(np.abs(step)) < tol * max(1.0, float(np.max(np.abs(w)))))
    return row | {"_kept": w, "_best": value, "_step": step, "_t": 1.0, "_w": w - step, "_done": done}
