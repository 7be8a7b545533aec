"""Models with further features (all rows are made up)."""

import numpy as np
import pandas as pd
import pytest

from bracketry.operators import extended, grouped_logistic, pairs
from bracketry.plans import jobs
from bracketry.sources.tables import Tables
from tests.builders import HAND_GAMES, hand_folder, result_row
from tests.conftest import sf


def games(division, seasons, seed, per_season=16):
    """Two rows per game; every feature changes sign between them."""
    rng = np.random.default_rng(seed)
    rows = []
    for season in seasons:
        for g in range(per_season):
            x = rng.normal(size=len(pairs.FEATURES) + 4)
            one, two = rng.choice(["a", "b", "c", None], 2)
            won = int(rng.random() < 1 / (1 + np.exp(-x[-5] - (one == "a") + (two == "a"))))
            for t1, t2, y, sign, c in ((2 * g, 2 * g + 1, won, 1, (one, two)), (2 * g + 1, 2 * g, 1 - won, -1, (two, one))):
                rows.append((division, season, t1, t2, y, *(sign * x), *c))
    return pd.DataFrame(rows, columns=["Division", "Season", "TeamID_1", "TeamID_2", "Result", *pairs.FEATURES, *extended.EXTENSION])


def test_extended_predictions_equal_separate_fits(spark):
    known = pd.concat([games("M", [2010, 2011], 1), games("W", [2012, 2013], 2)]).assign(Stage=1)
    score = pd.concat([games("M", [2014], 3), games("W", [2014], 4)]).assign(Stage=1)
    score["ID"] = [f"{i}" for i in range(len(score))]
    preds = extended.predict_extended(spark.createDataFrame(known), spark.createDataFrame(score)).toPandas().set_index("ID")["Pred"]
    assert len(preds) == len(score)
    for division in "MW":
        features = [*extended.all_features(division), "a", "b", "c"]
        own = [f[f["Division"] == division].copy() for f in (known, score)]
        for frame in own:
            for c in "abc":
                frame[c] = (frame["Conference_1"] == c).astype(float) - (frame["Conference_2"] == c).astype(float)
        model = grouped_logistic.fit_by_group(spark.createDataFrame(own[0][["Division", "Result", *features]]), ["Division"], features)
        want = model.predict(spark.createDataFrame(own[1][["Division", "ID", *features]])).toPandas().set_index("ID")["Pred"]
        assert preds[want.index].to_numpy() == pytest.approx(want.to_numpy(), abs=1e-6)


def test_missing_features_fail(spark):
    known = games("M", [2010, 2011], 1).assign(Stage=1)
    score = known.assign(ID="x", dgames=np.nan)
    with pytest.raises(Exception, match="dgames"):
        extended.predict_extended(spark.createDataFrame(known), spark.createDataFrame(score)).collect()


def test_later_seasons_do_not_change_a_backtest(spark):
    rows = pd.concat([games("M", range(2010, 2014), 5), games("W", range(2011, 2014), 6)])
    got = extended.season_backtest(spark.createDataFrame(rows)).collect()
    by_key = {tuple(r)[:3]: tuple(r)[3:] for r in got}
    assert {k[2] for k in by_key if k[0] == "W"} == {"reference", "symmetric", "depth", "conference", "extended"}
    assert len(by_key) == 3 * 6 + 2 * 5 and by_key["M", 2012, "quadrants"][:2] == (32, 16)
    later = rows["Season"] == 2013
    rows.loc[later, "Result"] = 1 - rows.loc[later, "Result"]
    again = {tuple(r)[:3]: tuple(r)[3:] for r in extended.season_backtest(spark.createDataFrame(rows)).collect()}
    assert all(again[k] == v for k, v in by_key.items() if k[1] < 2013)
    assert all(again[k] != v for k, v in by_key.items() if k[1] == 2013)


def test_the_best_model_of_the_past_predicts_the_present(spark):
    # A third division has a single season, so nothing to compare models on.
    known = pd.concat([games("M", range(2010, 2014), 5), games("W", range(2011, 2014), 6), games("X", [2013], 7)])
    score = pd.concat([games(d, [2014], seed) for seed, d in enumerate("MWX", 8)])
    score["ID"] = [f"{i}" for i in range(len(score))]
    past = spark.createDataFrame(known)
    got = extended.predict_by_best_model(past, spark.createDataFrame(score), 0.9).toPandas().set_index("ID")
    replayed = extended.season_backtest(past).toPandas()
    assert len(got) == len(score) and got["Pred"].between(0.1 - 1e-12, 0.9 + 1e-12).all()
    for division in "MWX":
        own = replayed[replayed["Division"] == division]
        losses = {m: round(np.average(g["LogLoss"], weights=g["Games"]), 6) for m, g in own.groupby("Model")}
        best = min(losses, key=lambda m: (losses[m], m)) if losses else "reference"
        rows, new = known[known["Division"] == division], score[score["Division"] == division]
        assert set(got.loc[new["ID"], "Model"]) == {best}
        conferences = ["a", "b", "c"]
        features, sides = extended.candidate_models(division, conferences)[best], []
        for frame in (rows, new):
            frame = frame.assign(**{c: (frame["Conference_1"] == c) * 1.0 - (frame["Conference_2"] == c) * 1.0 for c in conferences})
            sides.append(frame)
        if best != "symmetric":
            lost = sides[0]["Result"] == 0
            sides[0][pairs.DIFF12] = sides[0][pairs.DIFF12].where(~lost, -sides[0][pairs.DIFF12])
        model = extended.fit(sides[0][features].to_numpy(float), sides[0]["Result"].to_numpy(float))
        want = np.clip(extended.win_chance(model, sides[1][features].to_numpy(float)), 0.1, 0.9)
        assert got.loc[new["ID"], "Pred"].to_numpy() == pytest.approx(want, abs=1e-6)


def test_best_model_keeps_the_predictions_of_its_kind(spark):
    folder = sf("sf0.001")
    best = {r.ID: r for r in jobs.best_model_submission(spark, folder).collect()}
    assert best.keys() == {r.ID for r in Tables(spark, folder).matchups.filter("Stage = 2").collect()}
    for kind, job in {"reference": jobs.predict_every_division, "extended": jobs.predict_extended}.items():
        own = {r.ID: r.Pred for r in job(spark, folder).collect()}
        assert all(r.Pred == pytest.approx(min(max(own[i], 0.02), 0.98), abs=1e-6) for i, r in best.items() if r.Model == kind)


def test_extended_profile_of_hand_made_games(spark):
    ranks = [("M", 2015, 133, "POM", team, rank) for rank, team in enumerate([1102, 1103, *range(1, 11)], 1)]
    folder = hand_folder(spark, {
        "rankings": ranks, "tourney_seeds": [("M", 2015, f"W{t:02}", t) for t in range(1, 11)], "season_results": [result_row(g) for g in HAND_GAMES],
        "conferences": [("M", 2015, 1101, "C_one ")], "players": [("M", 2015, 1102, 5, 3, 20, 100)],
    })
    got = {r.TeamID: tuple(r)[3:] for r in jobs.extended_profile(spark, folder).collect() if r.TeamID > 1100}
    # Of 12 ranked teams, the first counts as 30th of 360 and the second as 60th. 1101 beat the first at home twice
    # and the second away; 1102 beat the second on neutral ground and lost to a team without a rank.
    assert got == {1101: (3, 0, "c_one", None, None), 1102: (0, 0, None, 3.0, 20.0), 1103: (0, 0, None, None, None)}
