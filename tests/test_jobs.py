"""Jobs that need whole folders, against pandas, DuckDB or plain loops."""

import math

import numpy as np
import pytest

from bracketry.operators import metrics, pairs, quadrants
from bracketry.plans import jobs
from tests.conftest import sf
from tests.oracle import assert_same, duck


def test_clean_box_scores(spark):
    folder = sf("odd")
    got = jobs.clean_season_box(spark, folder)
    columns = ", ".join(f'"{c}"' for c in got.columns)
    assert_same(got, duck(folder), metrics._box_sql(f"SELECT {columns} FROM clean_box"))


def test_scoring_frame_holds_differences_of_the_profile(spark):
    folder = sf("sf0.001")
    frame = jobs.build_scoring_frame(spark, folder, "M").toPandas()
    profile = jobs.team_profile(spark, folder).toPandas().query("Division == 'M'").set_index(["Season", "TeamID"])
    assert len(frame) > 0 and not frame["ID"].duplicated().any()
    columns = dict(pairs.PROFILE_DIFFS) | {f"d{m}": m for m in pairs.METRICS12}
    for feature, column in columns.items():
        one, two = (profile.loc[list(zip(frame["Season"], frame[t])), column].to_numpy(float) for t in ("t1_id", "t2_id"))
        assert np.allclose(frame[feature], one - two, equal_nan=True)
    gaps = {r.Feature: (r.NullRows, r.InfRows) for r in jobs.feature_gaps(spark, folder, "M").filter("Frame = 'score'").collect()}
    assert gaps == {f: (int(frame[f].isna().sum()), int(np.isinf(frame[f]).sum())) for f in pairs.model_features("M")}


def test_baseline_model_solves_the_penalized_likelihood(spark):
    folder = sf("sf0.001")
    got = {r.ID: r.Pred for r in jobs.baseline_prediction(spark, folder, "M").collect()}
    train, score, features = jobs._baseline_rows(jobs.Tables(spark, folder), "M", 1)
    train, score = train.toPandas(), score.toPandas()
    x, y = np.column_stack([np.ones(len(train)), train[features].to_numpy(float)]), train["Result"].to_numpy(float)
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * len(features))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.lstsq((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w, rcond=None)[0]
    want = 1 / (1 + np.exp(-(w[0] + score[features].to_numpy(float) @ w[1:])))
    assert got == pytest.approx(dict(zip(score["ID"], want)), abs=1e-5)


def test_submission_loss_is_that_of_its_predictions(spark):
    folder = sf("sf0.001")
    preds = {r.ID: r.Pred for r in jobs.predict_matchups(spark, folder, "M").collect()}
    losses = {}
    for g in jobs.clean_tourney_results(spark, folder).filter("Division = 'M'").collect():
        low, high = sorted((g.WTeamID, g.LTeamID))
        p = preds.get(f"{g.Season}_{low}_{high}")
        if p is not None:
            losses.setdefault(g.Season, []).append(-math.log(p if g.WTeamID == low else 1 - p))
    want = {s: (len(v), np.mean(v)) for s, v in losses.items()} | {None: (sum(map(len, losses.values())), np.mean(sum(losses.values(), [])))}
    got = {r.Season: (r.Games, r.LogLoss) for r in jobs.submission_log_loss(spark, folder, "M").collect()}
    assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s], abs=1e-6) for s in want)


def test_quadrants_depend_on_rank_and_place(spark):
    # Made-up games of team 1 against the teams ranked 30, 75, 76 and 200 of 360.
    ranks = spark.createDataFrame([("M", 2015, t, t) for t in range(2, 362)], "Division string, Season int, TeamID long, FinalRank int")
    rows = [(1, 30, "H"), (1, 75, "A"), (1, 76, "N"), (200, 1, None), (76, 1, "H"), (1, 999, "H")]
    games = spark.createDataFrame(
        [("M", 2015, i, w, 70, l, 60, loc) for i, (w, l, loc) in enumerate(rows)],
        "Division string, Season int, DayNum int, WTeamID long, WScore int, LTeamID long, LScore int, WLoc string",
    )
    got = {r.Quadrant: (r.Wins, r.Losses) for r in quadrants.quadrant_records(games, ranks).filter("TeamID = 1").collect()}
    assert got == {1: (2, 0), 2: (1, 1), 3: (0, 1), None: (1, 0)}
