"""How far outside forecasts can be trusted: intervals for their losses, and their correction by past outcomes."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.functions.columns import clip_probability, split_matchup_id
from bracketry.operators.forecasts import DEFAULT_LIMIT, ensemble_forecasts, played, unique_forecasts
from bracketry.session import ship_package

DRAWS = 1000
# Equal parts of 0 to 1 in which outcomes are first smoothed apart, and in which a correction is looked up.
PARTS = 256


def leaderboard_confidence(forecasts: DataFrame, results: DataFrame, matchups: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The leaderboard's log losses with a 95 % interval, and how often each forecaster would be first.

    Every draw weighs the played games anew, as if the tournament had been
    drawn from many like it. A task holds one tournament, whose games its
    bracket bounds. The draws depend on the tournament's games alone, so equal
    input gives equal rows.
    """
    ship_package(forecasts.sparkSession)

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        losses = rows.pivot(index="EntryID", columns="ID", values="loss").sort_index().sort_index(axis=1)
        known = losses.notna().to_numpy(float)
        random = np.random.default_rng(crc32(f"{key[0]} {key[1]}".encode()))
        weights = random.poisson(1.0, (draws, losses.shape[1])).astype(float)
        total = weights @ known.T
        drawn = np.divide(weights @ losses.fillna(0).to_numpy().T, total, out=np.full(total.shape, np.nan), where=total > 0)
        least = np.fmin.reduce(drawn, axis=1)
        counted = ~np.isnan(least)
        # Equal losses may differ in their last digits.
        first = (drawn[counted] <= least[counted, None] * (1 + 1e-12)).mean(axis=0) if counted.any() else np.nan
        low, high = np.nanquantile(drawn, [0.025, 0.975], axis=0)
        return pd.DataFrame({
            "Division": key[0], "Season": key[1], "EntryID": losses.index, "LogLoss": losses.mean(axis=1).to_numpy(),
            "Low": low, "High": high, "FirstShare": first,
        })

    scored = played(unique_forecasts(forecasts), results).filter("Pred IS NOT NULL").join(matchups.select("ID", "Division"), "ID")
    return scored.select("Division", "Season", "EntryID", "ID", "loss").groupBy("Division", "Season").applyInPandas(
        resample, "Division string, Season int, EntryID long, LogLoss double, Low double, High double, FirstShare double"
    )


def _pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring blocks until their means rise (pool adjacent violators)."""
    kept: list[list[float]] = []
    for lo, hi, total, n in blocks.sort_values("lo")[["lo", "hi", "total", "n"]].itertuples(index=False):
        while kept and kept[-1][2] * n >= total * kept[-1][3]:
            lo, _, before, count = kept.pop()
            total, n = total + before, n + count
        kept.append([lo, hi, total, n])
    return pd.DataFrame(kept, columns=["lo", "hi", "total", "n"])


def isotonic_steps(points: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares non-decreasing fit of y on x (0 to 1) for every group: keys, lo, hi and the value between.

    Joining neighbours may begin anywhere, so parts of the range are smoothed
    side by side first. Only the few blocks they leave come together.
    """
    ship_package(points.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema if f.name in keys)

    def smooth(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        return _pool(blocks).assign(**dict(zip(keys, key)))[[*keys, "lo", "hi", "total", "n"]]

    blocks = points.groupBy(*keys, F.col("x").alias("lo")).agg(
        F.sum(F.col("y").cast("double")).alias("total"), F.count("*").cast("double").alias("n")
    ).withColumn("hi", F.col("lo"))
    schema += ", lo double, hi double, total double, n double"
    for by in ([*keys, F.floor(F.col("lo") * PARTS).alias("part")], keys):
        blocks = blocks.groupBy(*by).applyInPandas(smooth, schema)
    return blocks.select(*keys, "lo", "hi", (F.col("total") / F.col("n")).alias("value"))


def recalibrated_forecasts(
    forecasts: DataFrame, results: DataFrame, matchups: DataFrame, limit: float = DEFAULT_LIMIT
) -> DataFrame:
    """The forecasters' mean for every matchup, and the same corrected by how such forecasts came true before.

    The correction of a season learns from all earlier tournaments of men's or
    of women's divisions. It is linear between the forecasts it learned from.
    Where there is no earlier game the forecast stands. Both are kept within
    ``limit``.
    """
    season, first, second = split_matchup_id("ID")
    means = ensemble_forecasts(forecasts).join(matchups.select("ID", "Division"), "ID").select(
        "ID", F.substring("Division", 1, 1).alias("Gender"), "Pred", season, first, second
    )
    known = means.join(results, ["Season", "t1_id", "t2_id"]).select("Gender", F.col("Season").alias("Past"), F.col("Pred").alias("x"), "y")
    seasons = means.select("Gender", "Season").distinct()
    steps = isotonic_steps(known.join(seasons, "Gender").filter("Past < Season"), ["Gender", "Season"])

    # Each step is level; a slope leads on to the next one.
    order = Window.partitionBy("Gender", "Season").orderBy("lo")
    infinity = F.lit(float("inf"))
    ahead = steps.select(
        "Gender", "Season", "lo", "hi", "value", F.lead("lo").over(order).alias("next_lo"),
        F.lead("value").over(order).alias("next_value"), F.lag("lo").over(order).isNull().alias("lowest"),
    )
    level = F.struct(
        F.when(F.col("lowest"), -infinity).otherwise(F.col("lo")).alias("start"), F.col("hi").alias("end"),
        F.col("value").alias("low"), F.col("value").alias("high"),
    )
    slope = F.struct(
        F.col("hi").alias("start"), F.coalesce("next_lo", infinity).alias("end"),
        F.col("value").alias("low"), F.coalesce("next_value", "value").alias("high"),
    )

    def part(value: F.Column) -> F.Column:
        return F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * PARTS)

    pieces = ahead.select("Gender", "Season", F.inline(F.array(level, slope))).filter("start < end").withColumn(
        "part", F.explode(F.sequence(part(F.col("start")), part(F.col("end"))))
    )
    found = means.withColumn("part", part(F.col("Pred"))).alias("f").join(
        pieces.alias("p"),
        F.expr("f.Gender = p.Gender AND f.Season = p.Season AND f.part = p.part AND f.Pred >= p.start AND f.Pred < p.end"), "left",
    )
    share = (F.col("Pred") - F.col("start")) / (F.col("end") - F.col("start"))
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        F.least("high", F.col("low") + share * (F.col("high") - F.col("low")))
    )
    return found.select("ID", "f.Gender", "f.Season", "Pred", clip_probability(F.coalesce(between, "Pred"), limit).alias("Calibrated"))
