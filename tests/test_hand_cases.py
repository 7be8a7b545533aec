"""Hand-worked edge cases: expected values follow from the formulas, computed by hand."""

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from bracketry.plans import jobs
from tests.builders import HAND_GAMES, box_row, hand_folder, result_row, teams_rows, ts, write_folder

ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(scope="module")
def folder(spark):
    return hand_folder(spark)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_league_constants(spark, folder):
    (c,) = jobs.league_constants(spark, folder).collect()
    assert c["factor"] == pytest.approx(0.604223, abs=1e-6)
    assert c["vop"] == pytest.approx(1.045832, abs=1e-6)
    assert c["drbp"] == pytest.approx(0.716667, abs=1e-6)
    assert (c["pf"], c["fta"], c["ftm"]) == (90, 139, 97)


def test_team_record_unbeaten_and_winless(spark, folder):
    r = rows_by(jobs.team_record(spark, folder), "TeamID")
    assert r[(1101,)]["WinRatio"] == 1 and r[(1101,)]["GapAvg"] == pytest.approx(6)
    assert r[(1102,)]["WinRatio"] == pytest.approx(1 / 3) and r[(1102,)]["GapAvg"] == pytest.approx(2.666667, abs=1e-6)
    assert r[(1103,)]["WinRatio"] == 0 and r[(1103,)]["GapAvg"] == pytest.approx(-13)


def test_team_summary_equals_record(spark, folder):
    s = rows_by(jobs.team_summary(spark, folder), "TeamID")
    assert (s[(1101,)]["NumWins"], s[(1101,)]["NumLosses"]) == (3, 0)
    assert s[(1102,)]["AvgScoringMargin"] == pytest.approx(2.666667, abs=1e-6)


def test_team_metrics_infinite_and_weighted(spark, folder):
    m = rows_by(jobs.team_metrics(spark, folder), "TeamID")
    assert m[(1101,)]["ATORatio"] == math.inf
    assert m[(1102,)]["BlockFoul"] == pytest.approx(0.15)
    assert m[(1103,)]["BlockFoul"] == pytest.approx(0.0625)


def test_game_metrics_of_first_winner(spark, folder):
    g = rows_by(jobs.game_metrics(spark, folder), "DayNum", "TeamID")[(10, 1101)]
    expected = {
        "Possessions": 70, "PtsPerPoss": 1.142857, "TShootingPct": 0.556522, "EffectiveFGPct": 0.541667,
        "AssistRate": 0.6, "OReboundPct": 0.333333, "DReboundPct": 0.75, "ATORatio": 2, "TORate": 0.128571,
        "BArcPct": 0.25, "FTRate": 0.416667, "BlockFoul": 0.2, "StealFoul": 0.272727,
    }
    for k, v in expected.items():
        assert g[k] == pytest.approx(v, abs=1e-6), k
    assert g["PossessionVal"] == pytest.approx(70 * 1.045832, abs=1e-4)


def test_efficiency_rating_null_without_field_goals(spark):
    game = (2015, 5, 1101, 20, 1102, 10, "N", 0, 5, 40, 1, 10, 9, 12, 5, 20, 3, 8, 2, 1, 15,
            0, 30, 0, 10, 10, 14, 4, 18, 0, 12, 3, 1, 20)
    folder = hand_folder(spark, {"season_box": [tuple(["M", *game[:8], *game[8:], ts(5)])]})
    r = rows_by(jobs.team_efficiency_rating(spark, folder), "TeamID")
    assert r[(1102,)]["Rating"] is None
    assert r[(1101,)]["Rating"] is not None


def test_cleaning_keeps_latest_valid_version(spark):
    g = (2015, 10, 1101, 80, 1102, 70, "H", 0)
    wrong = (2015, 10, 1102, 80, 1101, 70, "A", 0)
    rows = [
        result_row(g, updated=ts(12)), result_row(g, updated=ts(12)),  # exact repeat
        result_row(wrong, updated=ts(10)),  # earlier wrong version, winner and loser swapped
        ("M", 2015, 11, 1101, 60, 1102, None, "H", 0, ts(11)),  # NULL score
        ("M", 2015, 12, 1101, 60, 1101, 50, "H", 0, ts(12)),  # same team
        ("M", 2015, 13, 1101, 60, 9999, 50, "H", 0, ts(13)),  # unknown team
        ("M", 2015, 14, 1101, 60, 1102, 60, "H", 0, ts(14)),  # not a win
        ("M", 2015, 15, 1101, 60, 3101, 50, "H", 0, ts(15)),  # team of another division
    ]
    folder = write_folder(spark, {"teams": teams_rows([1101, 1102]) + teams_rows([3101], "W"), "season_results": rows})
    clean = jobs.clean_season_results(spark, folder).collect()
    assert len(clean) == 1 and clean[0]["WTeamID"] == 1101 and clean[0]["UpdatedAt"] == ts(12).replace(tzinfo=None)
    reasons = sorted(r["Reason"] for r in jobs.quarantine_invalid_results(spark, folder).collect())
    assert reasons == ["null_field", "same_team", "score_order", "unknown_team", "unknown_team"]
    (c,) = jobs.corrected_games(spark, folder).collect()
    assert (c["Versions"], c["FirstWTeamID"], c["FinalWTeamID"]) == (2, 1102, 1101)


def test_late_results_whole_days(spark):
    import datetime as dt

    seasons = [(2015, "M", dt.datetime(2014, 11, 1), "a", "b", "c", "d")]
    day0 = dt.datetime(2014, 11, 1, tzinfo=ts(0).tzinfo)
    rows = [
        ("M", 2015, 10, 1101, 80, 1102, 70, "H", 0, day0 + dt.timedelta(days=13, hours=23)),  # 3 days late
        ("M", 2015, 20, 1101, 80, 1102, 70, "H", 0, day0 + dt.timedelta(days=22, hours=23)),  # 2 days late
    ]
    folder = write_folder(spark, {"teams": teams_rows([1101, 1102]), "season_results": rows, "seasons": seasons})
    (r,) = jobs.late_results(spark, folder).collect()
    assert (r["DayNum"], r["LateDays"], str(r["GameDate"])) == (10, 3, "2014-11-11")


def test_seed_normalization_and_failures(spark):
    seeds = [("M", 2015, " w01 ", 1101), ("M", 2015, "X11A", 1102), ("M", 2015, "z16b", 1103), ("M", 2015, "z16b", 1103)]
    folder = write_folder(spark, {"tourney_seeds": seeds})
    s = rows_by(jobs.clean_tourney_seeds(spark, folder), "TeamID")
    assert (s[(1101,)]["Seed"], s[(1101,)]["SeedLine"], s[(1101,)]["PlayIn"]) == ("W01", 1, None)
    assert (s[(1102,)]["Seed"], s[(1102,)]["SeedLine"], s[(1102,)]["PlayIn"]) == ("X11a", 11, "a")
    assert (s[(1103,)]["Seed"], s[(1103,)]["SeedLine"], s[(1103,)]["Region"]) == ("Z16b", 16, "Z")
    two = write_folder(spark, {"tourney_seeds": [("M", 2015, "W01", 1101), ("M", 2015, "X02", 1101)]})
    with pytest.raises(ERRORS, match="two different seeds"):
        jobs.clean_tourney_seeds(spark, two).collect()
    bad = write_folder(spark, {"tourney_seeds": [("M", 2015, "Q1", 1101)]})
    with pytest.raises(ERRORS, match="malformed seed"):
        jobs.clean_tourney_seeds(spark, bad).collect()


def test_conflicting_rankings_fail(spark):
    ranks = [("M", 2015, 133, "POM", 1101, 1), ("M", 2015, 133, "POM", 1101, 2), ("M", 2015, 133, "pom", 1101, 3)]
    folder = write_folder(spark, {"rankings": ranks})
    with pytest.raises(ERRORS, match="conflicting ranks"):
        jobs.clean_rankings(spark, folder).collect()
    keys = jobs.conflicting_lookup_keys(spark, folder).collect()
    assert [(k["Lookup"], k["SystemName"], k["DistinctValues"]) for k in keys] == [("rankings", "POM", 2)]


def test_latest_day_over_all_systems_and_exact_day_rank(spark):
    ranks = [("M", 2015, 128, "POM", 1101, 1), ("M", 2015, 133, "SAG", 1101, 2), ("M", 2015, 133, "SAG", 1102, 1)]
    seeds = [("M", 2015, "W01", 1101)]
    folder = hand_folder(spark, {"rankings": ranks, "tourney_seeds": seeds})
    p = rows_by(jobs.team_profile(spark, folder), "TeamID")
    assert p[(1101,)]["MaxWeek"] == 133 and p[(1101,)]["FinalRank"] is None and p[(1101,)]["SeedLine"] == 1
    assert p[(1103,)]["SeedLine"] is None


def test_forecast_certain_miss_costs_finite_loss(spark):
    tourney = [("M", 2016, 136, 1102, 70, 1101, 60, "N", 0, ts(1))]
    fc = [(1, "2016_1101_1102", 1.0), (1, "2016_1101_1102", 1.0), (2, "2016_1101_1102", None)]
    m = [("2016_1101_1102", 1, "M", 0.5)]
    folder = write_folder(spark, {"teams": teams_rows([1101, 1102]), "tourney_results": tourney, "forecasts": fc, "matchups": m})
    s = rows_by(jobs.score_forecasts(spark, folder), "EntryID")
    assert s[(1,)]["LogLoss"] == pytest.approx(34.5396, abs=1e-3) and s[(1,)]["Scored"] == 1
    assert s[(2,)]["LogLoss"] is None and (s[(2,)]["Scored"], s[(2,)]["Missing"]) == (0, 1)
    c = rows_by(jobs.clipped_forecast_loss(spark, folder), "EntryID")
    assert c[(1,)]["ClippedLogLoss"] == pytest.approx(3.912023, abs=1e-6)


def test_conflicting_forecasts_fail(spark):
    fc = [(1, "2016_1101_1102", 0.3), (1, "2016_1101_1102", 0.4)]
    folder = write_folder(spark, {"forecasts": fc})
    with pytest.raises(ERRORS, match="two different forecasts"):
        jobs.ensemble_forecasts(spark, folder).collect()


def test_histogram_equal_values_and_empty_bins(spark):
    fc = [(1, "2016_1_2", 0.5), (1, "2016_1_3", 0.5), (2, "2016_1_2", 0.0), (2, "2016_1_3", 1.0), (2, "2016_1_4", 0.35)]
    folder = write_folder(spark, {"forecasts": fc})
    h = rows_by(jobs.prediction_histogram(spark, folder), "EntryID", "Bin")
    assert len(h) == 20
    assert h[(1, 1)]["NumPreds"] == 2 and sum(h[(1, k)]["NumPreds"] for k in range(2, 11)) == 0
    assert (h[(2, 1)]["NumPreds"], h[(2, 4)]["NumPreds"], h[(2, 10)]["NumPreds"]) == (1, 1, 1)


def test_override_and_clip(spark):
    seeds = [("M", 2016, "W01", 1101), ("M", 2016, "W16", 1102)]
    fc = [(1, "2016_1101_1102", 0.7), (1, "2016_1102_1101", None), (1, "2016_1101_1103", 0.999)]
    folder = write_folder(spark, {"tourney_seeds": seeds, "forecasts": fc})
    o = sorted((r["ID"], r["Pred"]) for r in jobs.override_predictions(spark, folder).collect())
    assert o == [("2016_1101_1102", 1.0), ("2016_1101_1103", 0.999), ("2016_1102_1101", 0.0)]
    c = sorted((r["ID"], r["Pred"]) for r in jobs.clip_predictions(spark, folder).collect())
    assert c[1] == ("2016_1101_1103", 0.98) and c[0][1] == pytest.approx(0.7) and c[2][1] is None


def test_malformed_matchup_id_fails(spark):
    folder = write_folder(spark, {"matchups": [("2016_1101", 1, "M", 0.5)]})
    with pytest.raises(ERRORS, match="malformed matchup ID"):
        jobs.matchup_pairs(spark, folder).collect()


def test_all_matchups_of_64_teams(spark):
    seeds = [("W", 2020 + 1, f"{'WXYZ'[i % 4]}{1 + i // 4:02d}", 3000 + i) for i in range(64)]
    folder = write_folder(spark, {"tourney_seeds": seeds})
    assert jobs.all_matchups(spark, folder).count() == 2016


def test_tourney_consistency_problems(spark):
    seeds = [("M", 2016, "W01", 1101), ("M", 2016, "W02", 1102)]
    games = [
        ("M", 2016, 136, 1101, 70, 1102, 60, "N", 0, ts(1)),
        ("M", 2016, 138, 1101, 70, 1103, 60, "N", 0, ts(2)),
        ("M", 2016, 140, 1103, 70, 1102, 60, "N", 0, ts(3)),
    ]
    folder = write_folder(spark, {"teams": teams_rows([1101, 1102, 1103]), "tourney_seeds": seeds, "tourney_results": games})
    got = sorted((r["TeamID"], r["Problem"]) for r in jobs.tourney_consistency(spark, folder).collect())
    assert got == [(1102, "lost_twice"), (1102, "played_after_loss"), (1103, "played_after_loss"), (1103, "unseeded")]


def test_every_kind_of_conflict_between_scores_and_box_scores(spark):
    one, two, three, four = HAND_GAMES
    swapped = (two[0], two[1], two[4], two[3], two[2], two[5], *two[6:])
    # Game 1: other loser's score, and points that no longer add up; 2: other winner; 3: no box score; 4: no result.
    results = [result_row(one), result_row(swapped), result_row(three), result_row((2014, *three[1:]))]
    boxes = [box_row((*one[:5], 69, *one[6:])), box_row(two), box_row(four)]
    folder = hand_folder(spark, {"season_results": results, "season_box": boxes})
    got = {(r.DayNum, r.Problem) for r in jobs.box_score_conflicts(spark, folder).collect()}
    points = {(g[1], "points") for g in (two, four) if g[3] != 2 * g[8] + g[10] + g[12] or g[5] != 2 * g[21] + g[23] + g[25]}
    assert got == {(10, "score"), (10, "points"), (20, "winner"), (30, "no_box"), (40, "no_result")} | points
