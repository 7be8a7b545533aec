"""Bracket odds, corrected forecasts and leaderboard intervals against brute force (all values are made up)."""

import itertools
import random

import numpy as np
import pytest

from bracketry.operators import brackets, forecast_skill

SEEDS = "Division string, Season int, TeamID long, Region string, SeedLine int"


def small_bracket():
    """Four regions of two places; two teams play for place 2 of region Y."""
    places = [(r, s) for r in "WXYZ" for s in (1, 2)] + [("Y", 2)]
    return [("M", 2020, team, *place) for team, place in enumerate(places, 1)]


def test_odds_equal_those_of_listing_every_outcome(spark):
    seeds, rng = small_bracket(), random.Random(1)
    chance = {(a, b): rng.random() for a, b in itertools.combinations(range(1, 10), 2)}
    preds = spark.createDataFrame([("M", f"2020_{a}_{b}", p) for (a, b), p in chance.items()], "Division string, ID string, Pred double")
    got = {(r.TeamID, r.Round): r.WinProb for r in brackets.tournament_odds(preds, spark.createDataFrame(seeds, SEEDS)).collect()}
    want = {}
    for outcome in itertools.product((0, 1), repeat=8):
        flips, p, wins = iter(outcome), 1.0, []

        def play(a, b, number):
            nonlocal p
            low, high = sorted((a, b))
            first = next(flips)
            p *= chance[low, high] if first else 1 - chance[low, high]
            wins.append((low if first else high, number))
            return wins[-1][0]

        last = play(6, 9, 0)
        w, x, y, z = play(1, 2, 1), play(3, 4, 1), play(5, last, 1), play(7, 8, 1)
        play(play(w, x, 2), play(y, z, 2), 3)
        for win in wins:
            want[win] = want.get(win, 0) + p
    assert got == pytest.approx(want)
    assert sum(p for (_, number), p in got.items() if number == 3) == pytest.approx(1)


def test_places_of_a_full_region(spark):
    seeds = [("M", 2020, 100 * i + s, r, s) for i, r in enumerate("WXYZ") for s in range(1, 17)]
    paths = {r.TeamID: r.path for r in brackets.bracket_paths(spark.createDataFrame(seeds, SEEDS)).collect()}
    assert paths[12] == ["W12", "W5", "W4", "W1", "W1", "WX", "title"]
    assert paths[302] == ["Z2", "Z2", "Z2", "Z2", "Z1", "YZ", "title"]


def test_an_empty_place_fails(spark):
    seeds = spark.createDataFrame([s for s in small_bracket() if s[2] != 4], SEEDS)
    with pytest.raises(Exception, match="empty place"):
        brackets.bracket_paths(seeds).collect()


def test_isotonic_fit_is_the_least_squares_one(spark):
    rng = random.Random(3)
    points = [(g, round(rng.random() * 50) / 50, int(rng.random() < 0.6)) for g in "ab" for _ in range(300)]
    steps = forecast_skill.isotonic_steps(spark.createDataFrame(points, "g string, x double, y int"), ["g"]).collect()
    for g in "ab":
        ys = {}
        for _, x, y in (p for p in points if p[0] == g):
            ys.setdefault(x, []).append(y)
        xs = sorted(ys)
        mean = lambda a, b: np.mean([y for x in xs[a : b + 1] for y in ys[x]])
        for i, x in enumerate(xs):
            want = max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1))
            assert [s.value for s in steps if s.g == g and s.lo <= x <= s.hi] == [pytest.approx(want)]


def test_recalibration_learns_from_earlier_seasons_alone(spark):
    # One forecaster; in 2016 forecasts of 0.2 and 0.6 came true in half of the games and in all.
    matchups, forecasts, results = [], [], []
    for season, preds in ((2016, [0.2, 0.2, 0.6, 0.6]), (2017, [0.1, 0.2, 0.4, 0.5, 0.6, 0.9]), (2018, [0.5])):
        for i, p in enumerate(preds, 1):
            matchups.append((f"{season}_{i}_99", 1, "M7", 0.5))
            forecasts.append((1, f"{season}_{i}_99", p))
            if season == 2016:
                results.append((season, i, 99, int(i != 1)))
    frames = (
        spark.createDataFrame(forecasts, "EntryID long, ID string, Pred double"),
        spark.createDataFrame(results, "Season int, t1_id long, t2_id long, y int"),
        spark.createDataFrame(matchups, "ID string, Stage int, Division string, Pred double"),
    )
    got = {r.ID: r.Calibrated for r in forecast_skill.recalibrated_forecasts(*frames).collect()}
    assert [got[f"2016_{i}_99"] for i in range(1, 5)] == [0.2, 0.2, 0.6, 0.6]
    assert [got[f"2017_{i}_99"] for i in range(1, 7)] == pytest.approx([0.5, 0.5, 0.75, 0.875, 0.98, 0.98])
    assert got["2018_1_99"] == pytest.approx(0.875)


def test_leaderboard_intervals(spark):
    rng = np.random.default_rng(4)
    seasons, games, covered = range(1900, 2000), 60, 0
    ids = [(f"{s}_{i}_99", 1, "M", 0.5) for s in seasons for i in range(games)]
    truth = {i[0]: rng.random() < 0.7 for i in ids}
    forecasts = [(e, i[0], p) for i in ids for e, p in ((1, 0.7), (2, 0.7), (3, 0.2))]
    results = [(int(i.split("_")[0]), int(i.split("_")[1]), 99, int(y)) for i, y in truth.items()]
    frames = (
        spark.createDataFrame(forecasts, "EntryID long, ID string, Pred double"),
        spark.createDataFrame(results, "Season int, t1_id long, t2_id long, y int"),
        spark.createDataFrame(ids, "ID string, Stage int, Division string, Pred double"),
    )
    rows = forecast_skill.leaderboard_confidence(*frames, draws=400).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, forecast_skill.leaderboard_confidence(*frames, draws=400).collect()))
    expected = -(0.7 * np.log(0.7) + 0.3 * np.log(0.3))
    for r in rows:
        assert r.Low <= r.LogLoss <= r.High
        if r.EntryID == 1:
            covered += r.Low <= expected <= r.High
    # Equal forecasts share the first place; nominal coverage is 95 of 100 seasons.
    first = {(r.Season, r.EntryID): r.FirstShare for r in rows}
    assert all(first[s, 1] == first[s, 2] and first[s, 1] + first[s, 3] == pytest.approx(1) for s in seasons)
    assert np.mean([first[s, 1] for s in seasons]) > 0.9 and 85 <= covered <= 100
