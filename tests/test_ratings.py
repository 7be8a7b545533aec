"""Ratings against dense solutions, a plain loop and a brute-force lookup (all games are made up)."""

import random

import numpy as np
import pytest

from bracketry.operators import metrics, rankings, ratings
from bracketry.plans import jobs
from tests.builders import HAND_GAMES, hand_folder, result_row, teams_rows, write_folder


@pytest.mark.parametrize("k", [0.5, 1.0])
def test_adjusted_efficiency_is_the_penalized_least_squares_solution(spark, k):
    folder = hand_folder(spark)
    sides = jobs.game_metrics(spark, folder).select("TeamID", "OppTeamID", "PtsPerPoss").collect()
    got = {r.TeamID: (r.Offence, r.Defence, r.Net) for r in jobs.adjusted_efficiency(spark, folder, k).collect()}
    teams = [1101, 1102, 1103]
    design = np.zeros((len(sides) + 6, 7))
    for row, s in zip(design, sides):
        row[0], row[1 + teams.index(s.TeamID)], row[4 + teams.index(s.OppTeamID)] = 1, 1, -1
    design[len(sides):, 1:] = np.sqrt(k) * np.eye(6)
    level, *rest = np.linalg.lstsq(design, np.array([s.PtsPerPoss for s in sides] + [0] * 6), rcond=None)[0]
    assert abs(sum(rest[:3])) < 1e-9 and abs(sum(rest[3:])) < 1e-9
    for team, offence, defence in zip(teams, rest[:3], rest[3:]):
        assert got[team] == pytest.approx((level + offence, level - defence, offence + defence), abs=1e-9)
    with pytest.raises(ValueError):
        ratings.adjusted_efficiency(spark.range(0), 0)


def season(seed, teams=9, games=40, seasons=(2015,)):
    rng = random.Random(seed)
    rows = []
    for year in seasons:
        for day in range(games // 4):
            order = rng.sample(range(1, teams + 1), 8)
            for w, l in zip(order[::2], order[1::2]):
                rows.append((year, day, w, 70 + rng.randrange(20), l, 60, rng.choice("HAN"), 0))
    return rows


def test_win_network_of_one_game_and_of_a_league(spark):
    one = write_folder(spark, {"teams": teams_rows([1, 2]), "season_results": [result_row((2015, 1, 1, 70, 2, 60, "H", 0))]})
    assert {r.TeamID: round(r.Rating, 6) for r in jobs.win_network_ratings(spark, one).collect()} == {1: 1.298246, 2: 0.701754}
    games = season(1)
    folder = write_folder(spark, {"teams": teams_rows(range(1, 10)), "season_results": [result_row(g) for g in games]})
    got = {r.TeamID: r.Rating for r in jobs.win_network_ratings(spark, folder).collect()}
    n, losses = len(got), {t: sum(g[4] == t for g in games) for t in got}
    want = dict.fromkeys(got, 1.0)
    for _ in range(400):
        handed = {t: sum(want[g[4]] / losses[g[4]] for g in games if g[2] == t) for t in got}
        idle = sum(want[t] for t in got if not losses[t]) / n
        want = {t: 0.15 + 0.85 * (handed[t] + idle) for t in got}
    assert got == pytest.approx(want, rel=1e-9) and sum(got.values()) == pytest.approx(n)


def test_elo_equals_a_plain_loop_with_corrections(spark):
    games = season(2, seasons=(2014, 2015))
    cup = [(2014, 140, 3, 80, 4, 70, "N", 0), (2014, 140, 5, 80, 6, 70, "N", 0)]
    wrong = (2014, 2, games[8][4], 99, games[8][2], 60, "N", 0)
    rows = [result_row(g) for g in games]
    early = result_row(wrong)[:-1] + (rows[8][-1].replace(year=2014),)
    folder = write_folder(spark, {
        "teams": teams_rows(range(1, 10)), "season_results": [early, *rows[::-1], rows[3]], "tourney_results": [result_row(g) for g in cup],
    })
    got = {(r.Season, r.DayNum, r.WTeamID): (r.LTeamID, r.WBefore, r.LBefore, r.WinProb, r.WAfter, r.LAfter) for r in jobs.elo_ratings(spark, folder).collect()}
    now, want = dict.fromkeys(range(1, 10), 1500.0), {}
    for day in sorted({g[:2] for g in games + cup}):
        before, played = dict(now), [g for g in games + cup if g[:2] == day]
        for g in played:
            p = 1 / (1 + 10 ** ((before[g[4]] - before[g[2]]) / 400))
            now[g[2]] += 20 * (1 - p)
            now[g[4]] -= 20 * (1 - p)
            want[(*day, g[2])] = [g[4], before[g[2]], before[g[4]], p]
        for g in played:
            want[(*day, g[2])] += [now[g[2]], now[g[4]]]
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(tuple(want[k]), abs=1e-9) for k in want)


def test_ranks_in_force_are_those_of_the_latest_list(spark):
    games = season(3)
    lists = {("POM", 2): {1: 1, 2: 2, 3: 3}, ("POM", 6): {2: 1, 9: 2}, ("pom", 5): {4: 1}, ("LAT", 90): {1: 1}}
    rows = [("M", 2015, day, system, team, rank) for (system, day), ranks in lists.items() for team, rank in ranks.items()]
    folder = write_folder(spark, {
        "teams": teams_rows(range(1, 10)), "season_results": [result_row(g) for g in games], "rankings": rows + rows[:2],
    })
    got = sorted(tuple(r)[2:] for r in jobs.ranks_in_force(spark, folder).collect())
    want = []
    for g in games:
        for system in ("POM", "pom", "LAT"):
            days = [d for s, d in lists if s == system and d <= g[1]]
            if days:
                ranks = lists[system, max(days)]
                want.append((g[1], g[2], g[4], system, max(days), ranks.get(g[2]), ranks.get(g[4])))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_lookup_of_one_rank(spark):
    rows = [("M", 2016, 133, "POM", 1139, 41), ("M", 2016, 133, "POM", 1140, 7), ("M", 2016, 128, "POM", 1139, 44), ("M", 2016, 133, "SAG", 1139, 39)]
    folder = write_folder(spark, {"rankings": [*rows, rows[0]]})
    assert [r.OrdinalRank for r in jobs.ranking_lookup(spark, folder).collect()] == [41]
    assert [r.OrdinalRank for r in jobs.ranking_lookup(spark, folder, system="SAG").collect()] == [39]
    assert jobs.ranking_lookup(spark, folder, team=1).count() == 0
    assert rankings.DEFAULT_SYSTEM == "POM"


def test_efficiency_rating_of_a_hand_worked_side(spark):
    got = {(r.DayNum, r.TeamID): r.Rating for r in jobs.team_efficiency_rating(spark, hand_folder(spark)).collect()}
    # The winner of the first game: its stats, and the season's sums over both sides of all four games.
    names = metrics.BOX_STATS
    total = {s: sum(g[8 + i] + g[8 + len(names) + i] for g in HAND_GAMES) for i, s in enumerate(names)}
    points = sum(g[3] + g[5] for g in HAND_GAMES)
    factor = 2 / 3 - (0.5 * total["Ast"] / total["FGM"]) / (2 * total["FGM"] / total["FTM"])
    vop = points / (total["FGA"] - total["OR"] + total["TO"] + 0.44 * total["FTA"])
    drbp = total["DR"] / (total["OR"] + total["DR"])
    want = (
        5 - 16 * total["FTM"] / total["PF"] + 25 / 2 * (2 - 18 / 3 * 30) + 30 * (2 - factor * 18 / 30) + 2 * 18 / 3
        + vop * (drbp * (2 * 10 + 4 - 0.2464 * (25 - 15) - (60 - 30) - (10 + 24)) + 0.44 * total["FTA"] * 16 / total["PF"]
                 - (9 + 10) + 6 + 10 + 24 - 0.1936 * (25 - 15))
    )
    assert dict(zip(names, HAND_GAMES[0][8:21])) == {
        "FGM": 30, "FGA": 60, "FGM3": 5, "FGA3": 15, "FTM": 15, "FTA": 25, "OR": 10, "DR": 24, "Ast": 18, "TO": 9, "Stl": 6, "Blk": 4, "PF": 16
    }
    assert got[10, 1101] == pytest.approx(want)
