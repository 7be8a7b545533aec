"""Ratings of teams from whom they played: adjusted efficiency, win network and Elo.

The first two solve one linear system per division and season. Games are
summed per pair of teams before a season comes together in a task, so what it
holds is bounded by the number of teams of one league, however many rows were
delivered. Elo carries ratings from game to game: a task passes over a
division's games in order and holds one number per team.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.batches import batches_of, rows_of
from bracketry.operators.metrics import DIVISION_SEASON, box_sides, side_metrics
from bracketry.session import ship_package

ELO_START = 1500.0
ELO_K = 20.0
DAMPING = 0.85

Solver = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], dict[str, np.ndarray]]


def _by_season(pairs: DataFrame, solve: Solver, columns: list[str]) -> DataFrame:
    """Ratings of every team of a season from its summed pairs (TeamID, OppTeamID, n, total)."""
    ship_package(pairs.sparkSession)

    def rate(key: tuple, season: pd.DataFrame) -> pd.DataFrame:
        teams, at = np.unique(season[["TeamID", "OppTeamID"]].to_numpy(), return_inverse=True)
        own, opponent = at.reshape(-1, 2).T
        values = solve(own, opponent, season["n"].to_numpy(float), season["total"].to_numpy(float), len(teams))
        return pd.DataFrame({"Division": key[0], "Season": key[1], "TeamID": teams, **values})

    schema = "Division string, Season int, TeamID long, " + ", ".join(f"{c} double" for c in columns)
    return pairs.groupBy(*DIVISION_SEASON).applyInPandas(rate, schema)


def adjusted_efficiency(box_games: DataFrame, k: float = 1.0) -> DataFrame:
    """Points per possession that a team scores and allows against an average opponent, and their difference.

    A side's points per possession are taken as the season's level plus its
    offence less the opponent's defence; the squares of both are penalized by
    ``k`` (above 0). Sides without a finite value count for nothing.
    """
    if k <= 0:
        raise ValueError("k must be above 0")

    def solve(own: np.ndarray, opponent: np.ndarray, n: np.ndarray, total: np.ndarray, teams: int) -> dict[str, np.ndarray]:
        # Unknowns: the level, the offences, the defences. Each side adds n times the outer product of (1, own, -opponent).
        system, right = np.diag(np.append(0.0, np.full(2 * teams, k))), np.zeros(1 + 2 * teams)
        terms = ((np.zeros_like(own), 1), (1 + own, 1), (1 + teams + opponent, -1))
        for row, sign in terms:
            np.add.at(right, row, sign * total)
            for column, other in terms:
                np.add.at(system, (row, column), sign * other * n)
        level, offence, defence = np.split(np.linalg.solve(system, right), [1, 1 + teams])
        return {"Offence": level + offence, "Defence": level - defence, "Net": offence + defence}

    value = F.col("PtsPerPoss")
    sides = side_metrics(box_sides(box_games)).filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    pairs = sides.groupBy(*DIVISION_SEASON, "TeamID", "OppTeamID").agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    return _by_season(pairs, solve, ["Offence", "Defence", "Net"])


def win_network(games: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Rating of every team by whom it beat: each team hands its rating on to those that beat it.

    A share of ``damping`` is handed on, in proportion to the losses; a team
    without losses gives to all alike. The ratings of a season average 1.
    """

    def solve(winner: np.ndarray, loser: np.ndarray, n: np.ndarray, _: np.ndarray, teams: int) -> dict[str, np.ndarray]:
        losses = np.bincount(loser, n, minlength=teams)
        handed = np.zeros((teams, teams))
        np.add.at(handed, (winner, loser), n / losses[loser])
        handed[:, losses == 0] = 1 / teams
        return {"Rating": np.linalg.solve(np.eye(teams) - damping * handed, np.full(teams, 1 - damping))}

    pairs = games.groupBy(*DIVISION_SEASON, F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("OppTeamID")).agg(
        F.count("*").alias("n"), F.lit(0).alias("total")
    )
    return _by_season(pairs, solve, ["Rating"])


ELO_SCHEMA = pa.schema([
    ("Division", pa.string()), ("Season", pa.int32()), ("DayNum", pa.int32()), ("Tourney", pa.bool_()),
    ("WTeamID", pa.int64()), ("LTeamID", pa.int64()), ("WBefore", pa.float64()), ("LBefore", pa.float64()),
    ("WinProb", pa.float64()), ("WAfter", pa.float64()), ("LAfter", pa.float64()),
])


def elo_ratings(season_games: DataFrame, tourney_games: DataFrame, start: float = ELO_START, k: float = ELO_K) -> DataFrame:
    """Ratings of both teams before and after the day of every game, and the winner's chance by them.

    Ratings carry over between seasons. All games of a day start from the
    ratings before it, and a team's changes of the day add up.
    """
    ship_package(season_games.sparkSession)

    def rate(rows: Iterator[tuple]) -> Iterator[tuple]:
        now, ratings = None, {}
        for (division, _, _), day in groupby(rows, itemgetter(0, 1, 2)):
            if division != now:
                now, ratings = division, {}
            games, after = [], {}
            for game in day:
                winner, loser = game[4:]
                w, l = ratings.get(winner, start), ratings.get(loser, start)
                chance = 1 / (1 + 10 ** ((l - w) / 400))
                games.append((*game, w, l, chance))
                after[winner] = after.get(winner, w) + k * (1 - chance)
                after[loser] = after.get(loser, l) - k * (1 - chance)
            ratings.update(after)
            for game in games:
                yield *game, after[game[4]], after[game[5]]

    columns = ["Division", "Season", "DayNum", "Tourney", "WTeamID", "LTeamID"]
    games = season_games.withColumn("Tourney", F.lit(False)).select(columns).unionByName(
        tourney_games.withColumn("Tourney", F.lit(True)).select(columns)
    )
    ordered = games.repartition("Division").sortWithinPartitions("Division", "Season", "DayNum", "WTeamID", "LTeamID", "Tourney")
    return ordered.mapInArrow(
        lambda batches: batches_of(rate(rows_of(batches)), ELO_SCHEMA),
        "Division string, Season int, DayNum int, Tourney boolean, WTeamID long, LTeamID long, "
        "WBefore double, LBefore double, WinProb double, WAfter double, LAfter double",
    )
