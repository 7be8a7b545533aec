"""Models with further features: quadrant wins and losses, roster depth and conferences.

Conferences differ from division to division, so each model has features of
its own. A model learns from one division's tournament games, whose number
the brackets bound, and a task fits it on the rows it holds. Each Newton step
is that of the models fitted over tables, so both agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import LOSS_EPSILON
from bracketry.operators.grouped_logistic import newton_step
from bracketry.operators.pairs import DIFF12, is_mens, model_features
from bracketry.operators.quadrants import quadrant_records
from bracketry.operators.records import TEAM_SEASON
from bracketry.operators.teams import roster_depth, team_conferences
from bracketry.session import ship_package

# Feature and the column of the extended profile whose difference it is.
QUADRANTS = {"dquad1": "Quad1Wins", "dquad4": "Quad4Losses"}
DEPTH = {"dclass": "ClassAvg", "dgames": "GamesAvg"}
# The first and the second team's conference; every conference is a feature of its own.
CONFERENCES = ("Conference_1", "Conference_2")
EXTENSION = [*QUADRANTS, *DEPTH, *CONFERENCES]


def extended_profile(profile: DataFrame, games: DataFrame, conferences: DataFrame, players: DataFrame) -> DataFrame:
    """Quadrant 1 wins, quadrant 4 losses, conference and roster depth of every team-season of the profile.

    The quadrant counts are NULL in a season without ranked teams.
    """
    ranked = profile.filter("FinalRank IS NOT NULL").select(*TEAM_SEASON, "FinalRank")
    counts = quadrant_records(games, ranked).groupBy(*TEAM_SEASON).agg(
        F.sum(F.when(F.col("Quadrant") == 1, F.col("Wins"))).alias("_wins"),
        F.sum(F.when(F.col("Quadrant") == 4, F.col("Losses"))).alias("_losses"),
    )
    seasons = ranked.select("Division", "Season").distinct().withColumn("_none", F.lit(0).cast("long"))
    joined = profile.select(*TEAM_SEASON).join(seasons, ["Division", "Season"], "left").join(counts, TEAM_SEASON, "left")
    joined = joined.join(team_conferences(conferences), TEAM_SEASON, "left").join(roster_depth(players), TEAM_SEASON, "left")
    known = F.col("_none").isNotNull()
    return joined.select(
        *TEAM_SEASON, F.when(known, F.coalesce("_wins", "_none")).alias("Quad1Wins"),
        F.when(known, F.coalesce("_losses", "_none")).alias("Quad4Losses"), "Conference", "ClassAvg", "GamesAvg",
    )


def with_extension(frame: DataFrame, extended: DataFrame, first: str, second: str) -> DataFrame:
    """Add the differences of quadrants and depth, and both conferences, to rows of two teams."""
    columns = [c for c in extended.columns if c not in TEAM_SEASON]
    for number, team in enumerate((first, second), 1):
        side = extended.select("Division", "Season", F.col("TeamID").alias(team), *[F.col(c).alias(f"{c}_{number}") for c in columns])
        frame = frame.join(side, ["Division", "Season", team], "left")
    differences = {f: (F.col(f"{c}_1") - F.col(f"{c}_2")).cast("double") for f, c in (QUADRANTS | DEPTH).items()}
    return frame.withColumns(differences).drop(*[f"{c}_{n}" for c in columns if c != "Conference" for n in (1, 2)])


def feature_matrix(rows: pd.DataFrame, features: Sequence[str], conferences: Sequence[str]) -> np.ndarray:
    """The features, then 1 for the first team's conference and -1 for the second's unless they are the same.

    Fails on a missing or infinite value.
    """
    plain = rows[list(features)].to_numpy(float)
    bad = ~np.isfinite(plain).all(axis=0)
    if bad.any():
        raise ValueError(f"NULL or infinite values in {[f for f, b in zip(features, bad) if b]} of {rows['Division'].iloc[0]}")
    first, second = (rows[c].to_numpy(object)[:, None] == np.array(conferences, dtype=object)[None, :] for c in CONFERENCES)
    return np.hstack([plain, first.astype(float) - second.astype(float)])


def fit(x: np.ndarray, y: np.ndarray, l2: float = 1.0, tol: float = 1e-7, max_passes: int = 100) -> tuple[np.ndarray, ...]:
    """Mean, scale and weights (intercept first) of a penalized logistic model on standardized features."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 0, scale, 1.0)
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / scale])
    k = z.shape[1]
    upper = np.triu_indices(k)
    state = {"_active": np.ones(k - 1, bool), "_w": np.zeros(k), "_kept": np.zeros(k), "_step": np.zeros(k), "_best": np.inf, "_t": 1.0}
    for _ in range(max_passes):
        eta = z @ state["_w"]
        p = 1 / (1 + np.exp(-eta))
        sums = {
            "_loss": float(np.sum(np.logaddexp(0, eta) - y * eta)), "_gradient": z.T @ (p - y),
            "_hessian": ((z * (p * (1 - p))[:, None]).T @ z)[upper],
        }
        state = newton_step(state | sums, l2, tol)
        if state["_done"]:
            return mean, scale, state["_w"]
    raise ValueError(f"logistic fit did not converge in {max_passes} passes")


def win_chance(model: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    mean, scale, w = model
    return 1 / (1 + np.exp(-(w[0] + ((x - mean) / scale) @ w[1:])))


def all_features(division: str) -> list[str]:
    """Every feature of a division's extended model but the conferences; women's divisions have no ranks."""
    return [*model_features(division), *(QUADRANTS if is_mens(division) else ()), *DEPTH]


def _conferences(rows: pd.DataFrame) -> list[str]:
    return sorted({c for column in CONFERENCES for c in rows[column].dropna()})


def predict_extended(train: DataFrame, score: DataFrame) -> DataFrame:
    """Division, Stage, ID and Pred of every row to score, by the model of its division and stage."""
    ship_package(train.sparkSession)

    def predict(key: tuple, known: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        division, stage = key
        if rows.empty:
            return pd.DataFrame({"Division": [], "Stage": [], "ID": [], "Pred": []})
        if known.empty:
            raise ValueError(f"no training rows for {division} stage {stage}")
        features, conferences = all_features(division), _conferences(known)
        model = fit(feature_matrix(known, features, conferences), known["Result"].to_numpy(float))
        chance = win_chance(model, feature_matrix(rows, features, conferences))
        return pd.DataFrame({"Division": division, "Stage": stage, "ID": rows["ID"], "Pred": chance})

    keys = ["Division", "Stage"]
    return train.groupBy(*keys).cogroup(score.groupBy(*keys)).applyInPandas(
        predict, "Division string, Stage int, ID string, Pred double"
    )


def candidate_models(division: str, conferences: Sequence[str]) -> dict[str, list[str]]:
    """Features of every kind of model that is compared; two of them differ only in their training rows."""
    quadrants = {"quadrants": list(QUADRANTS)} if is_mens(division) else {}
    own = quadrants | {"depth": list(DEPTH), "conference": list(conferences)}
    more = {"reference": [], "symmetric": []} | own | {"extended": [f for features in own.values() for f in features]}
    return {name: [*model_features(division), *features] for name, features in more.items()}


class PastGames:
    """A division's tournament games as rows of numbers, two per game, from which every kind of model is fitted."""

    def __init__(self, division: str, rows: pd.DataFrame):
        rows = rows.sort_values(["Season", "TeamID_1", "TeamID_2", "Result"], ignore_index=True)
        features, conferences = all_features(division), _conferences(rows)
        self.division, self.conferences, self.names = division, conferences, [*features, *conferences]
        self.models = candidate_models(division, conferences)
        self.x = feature_matrix(rows, features, conferences)
        self.y, self.season = rows["Result"].to_numpy(float), rows["Season"].to_numpy()
        # Both rows of a game hold the box-score differences of winner and loser.
        self.same = np.where((self.y == 0)[:, None] & np.isin(self.names, DIFF12), -self.x, self.x)
        self.once = (rows["TeamID_1"] < rows["TeamID_2"]).to_numpy()

    def columns(self, model: str) -> list[int]:
        return [self.names.index(f) for f in self.models[model]]

    def fit(self, model: str, rows: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
        known = self.x if model == "symmetric" else self.same
        return fit(known[rows][:, self.columns(model)], self.y[rows])

    def backtest(self) -> pd.DataFrame:
        """Log loss of every tournament but the first by every kind of model, fitted on the earlier ones."""
        out = []
        for now in np.unique(self.season)[1:]:
            before, test = self.season < now, (self.season == now) & self.once
            for name in self.models:
                p = win_chance(self.fit(name, before), self.x[test][:, self.columns(name)])
                p = np.clip(p, LOSS_EPSILON, 1 - LOSS_EPSILON)
                loss = -np.mean(self.y[test] * np.log(p) + (1 - self.y[test]) * np.log(1 - p))
                out.append((self.division, now, name, before.sum() // 2, test.sum(), loss))
        return pd.DataFrame(out, columns=["Division", "Season", "Model", "TrainGames", "Games", "LogLoss"])

    def best_model(self) -> str:
        """The kind with the least mean loss over all past games, to six decimals; the first by name of equal ones."""
        past = self.backtest()
        if past.empty:
            return "reference"
        sums = past.assign(Loss=past["LogLoss"] * past["Games"]).groupby("Model")[["Loss", "Games"]].sum()
        return (sums["Loss"] / sums["Games"]).round(6).sort_index().idxmin()


def season_backtest(games: DataFrame) -> DataFrame:
    """Log loss of every tournament by models that know only earlier ones: with other mirroring, and with further features.

    ``games`` has two rows per game, one from each team's side, and every
    feature changes sign between them. A task holds a division's rows and
    fits all of its seasons and models on ever longer parts of them.
    """
    ship_package(games.sparkSession)
    return games.groupBy("Division").applyInPandas(
        lambda key, rows: PastGames(key[0], rows).backtest(),
        "Division string, Season int, Model string, TrainGames long, Games long, LogLoss double",
    )


def predict_by_best_model(games: DataFrame, score: DataFrame, limit: float) -> DataFrame:
    """Division, Model, ID and Pred of every row to score, by the kind of model that did best on the division's past games.

    ``games`` is as in ``season_backtest``. Predictions are kept within
    ``limit``. Fails on a missing or infinite feature that a model uses, and
    where a division to score has no past games.
    """
    ship_package(games.sparkSession)

    def predict(key: tuple, known: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"Division": [], "Model": [], "ID": [], "Pred": []})
        if known.empty:
            raise ValueError(f"no training rows for {key[0]}")
        past = PastGames(key[0], known)
        best = past.best_model()
        used = past.models[best]
        x = feature_matrix(rows, [f for f in used if f not in past.conferences], [f for f in used if f in past.conferences])
        chance = np.clip(win_chance(past.fit(best), x), 1 - limit, limit)
        return pd.DataFrame({"Division": key[0], "Model": best, "ID": rows["ID"], "Pred": chance})

    return games.groupBy("Division").cogroup(score.groupBy("Division")).applyInPandas(
        predict, "Division string, Model string, ID string, Pred double"
    )
