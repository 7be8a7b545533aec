"""Models: the logistic fit against an independent solver, mirroring laws, splits and trees."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketry.functions.columns import log_loss_term, split_matchup_id
from bracketry.operators import forecasts, grouped_logistic, pairs
from bracketry.plans import jobs
from tests.conftest import sf

FOLDER = sf("sf0.01")


@pytest.fixture(scope="module")
def division(spark):
    return jobs.default_division(spark, FOLDER)


def _grouped_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group, n in (("A", 300), ("B", 40)):
        x = rng.normal(size=(n, 3))
        y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=n) > 0).astype(int)
        for i in range(n):
            # Group B does not use feature c, which is missing on some of its rows;
            # feature k is constant in both groups.
            c = None if group == "B" and i % 3 == 0 else float(x[i, 2])
            rows.append((group, int(y[i]), float(x[i, 0]), float(x[i, 1]), c, 5.0))
    return spark.createDataFrame(rows, "G string, Result int, a double, b double, c double, k double")


def test_grouped_newton_fit_reaches_stationary_point(spark):
    frame = _grouped_rows(spark)
    feats = ["a", "b", "c", "k"]
    used = {"A": feats, "B": ["a", "b", "k"]}
    fitted = grouped_logistic.fit_by_group(frame, ["G"], feats, {"c": "G = 'A'"})
    data = frame.toPandas()
    preds = {}
    for row in fitted.table.collect():
        part = data[data["G"] == row["G"]]
        cols = used[row["G"]]
        x = part[cols].to_numpy(dtype=float)
        sd = x.std(axis=0)
        sd[sd == 0] = 1.0
        z = np.hstack([np.ones((len(part), 1)), (x - x.mean(axis=0)) / sd])
        w = np.concatenate([[row['_w'][0]], [row['_w'][1 + feats.index(c)] for c in cols]])
        p = 1 / (1 + np.exp(-(z @ w)))
        grad = z.T @ (p - part["Result"].to_numpy()) + np.concatenate([[0.0], w[1:]])
        assert np.max(np.abs(grad)) < 1e-7, row['G']
        assert row['_w'][1 + feats.index("k")] == 0.0
        preds[row['G']] = p
    scored = fitted.predict(frame.withColumn("ID", F.monotonically_increasing_id().cast("string")), keep=("ID", "a"))
    got = scored.toPandas()
    for key, p in preds.items():
        assert np.allclose(np.sort(got[got["G"] == key]["Pred"].to_numpy()), np.sort(p), atol=1e-12)


def test_grouped_fit_fails_on_a_missing_used_feature(spark):
    frame = _grouped_rows(spark)
    with pytest.raises(Exception, match="feature c is NULL or not finite"):
        grouped_logistic.fit_by_group(frame, ["G"], ["a", "b", "c"])


def test_thousands_of_small_groups_are_fitted_at_once(spark):
    # Group g has its label turned on x with a strength that grows with g; all rows are made up.
    rows = spark.range(3000 * 12).selectExpr(
        "id % 3000 AS G", "cast(pmod(xxhash64(id, 1), 100) AS double) / 50 - 1 AS x",
        "CASE WHEN pmod(xxhash64(id, 2), 3) = 0 THEN 1 ELSE 0 END AS y",
    ).selectExpr("G", "x", "CASE WHEN x > 0 AND y = 0 THEN 1 ELSE y END AS Result")
    fitted = grouped_logistic.fit_by_group(rows, ["G"], ["x"])
    assert fitted.table.count() == 3000
    some = fitted.table.filter("G IN (0, 1234, 2999)").collect()
    data = rows.filter("G IN (0, 1234, 2999)").toPandas()
    for row in some:
        part = data[data["G"] == row["G"]]
        sd = part["x"].std(ddof=0)
        z = np.stack([np.ones(len(part)), (part["x"] - part["x"].mean()) / sd], axis=1)
        p = 1 / (1 + np.exp(-(z @ np.array(row["_w"]))))
        assert np.max(np.abs(z.T @ (p - part["Result"]) + np.array([0, row["_w"][1]]))) < 1e-6


def test_grouped_fit_fails_when_it_does_not_converge(spark):
    with pytest.raises(ValueError, match="did not converge in 1 passes"):
        grouped_logistic.fit_by_group(_grouped_rows(spark), ["G"], ["a", "b"], max_passes=1)


def test_grouped_predict_fails_on_a_group_without_model(spark):
    frame = _grouped_rows(spark)
    fitted = grouped_logistic.fit_by_group(frame.filter("G = 'A'"), ["G"], ["a", "b"])
    with pytest.raises(Exception, match="no model for G=B"):
        fitted.predict(frame.withColumn("ID", F.lit("x")).filter("G = 'B'")).collect()


def test_reference_mirroring_zeroes_box_score_weights(spark, division):
    terms = dict((r["Term"], r["Coefficient"]) for r in jobs.fit_logistic(spark, FOLDER, division).collect())
    for f in pairs.DIFF12:
        assert abs(terms[f]) < 1e-6, f
    assert abs(terms["intercept"]) < 1e-6
    assert abs(terms["dseed"]) > 1e-3


def test_mllib_fit_matches_grouped_newton_fit(spark, division):
    mllib = dict((r["ID"], r["Pred"]) for r in jobs.predict_matchups(spark, FOLDER, division).collect())
    grouped = {
        r["ID"]: r["Pred"]
        for r in jobs.predict_every_division(spark, FOLDER).filter((F.col("Division") == division) & (F.col("Stage") == 1)).collect()
    }
    assert mllib.keys() == grouped.keys()
    assert max(abs(mllib[k] - grouped[k]) for k in mllib) < 1e-5


def test_symmetric_training_rows_flip_every_feature(spark, division):
    frame = jobs.build_training_frame(spark, FOLDER, division, mirror="symmetric")
    rows = {(r["Season"], r["TeamID_1"], r["TeamID_2"]): r for r in frame.collect()}
    checked = 0
    for (season, a, b), r in rows.items():
        if r["Result"] == 1:
            other = rows[(season, b, a)]
            for f in pairs.FEATURES:
                if r[f] is not None and math.isfinite(r[f]):
                    assert other[f] == pytest.approx(-r[f])
            checked += 1
    assert checked > 0


def test_training_rows_twice_the_games_with_mean_label_half(spark, division):
    frame = jobs.build_training_frame(spark, FOLDER, division)
    stats = frame.agg(F.count(F.lit(1)).alias("n"), F.avg("Result").alias("m")).first()
    assert stats["n"] % 2 == 0 and stats["m"] == 0.5


def test_holdout_split_keeps_games_together(spark, division):
    split = jobs.holdout_split(spark, FOLDER, division).collect()
    by_game = {}
    for r in split:
        key = (r["Season"], min(r["TeamID_1"], r["TeamID_2"]), max(r["TeamID_1"], r["TeamID_2"]))
        by_game.setdefault(key, set()).add(r["Holdout"])
    assert all(len(v) == 1 for v in by_game.values())
    again = jobs.holdout_split(spark, FOLDER, division).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))


def test_standardize_uses_population_deviation(spark, division):
    table = {r["Feature"]: r for r in jobs.standardize_features(spark, FOLDER, division).collect()}
    frame = jobs.build_training_frame(spark, FOLDER, division).toPandas()
    for f, r in table.items():
        assert r["Mean"] == pytest.approx(frame[f].mean())
        sd = frame[f].std(ddof=0)
        assert r["Scale"] == pytest.approx(sd if sd > 0 else 1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_boosted_trees_beat_a_coin_on_played_matchups(spark, folder):
    d = jobs.default_division(spark, sf(folder), mens=True)
    preds = jobs.fit_boosted_trees(spark, sf(folder), d).select("ID", "Pred", *split_matchup_id("ID"))
    played = forecasts.outcomes(jobs.clean_tourney_results(spark, sf(folder)))
    loss = preds.join(played, ["Season", "t1_id", "t2_id"]).agg(F.avg(log_loss_term("y", "Pred"))).first()[0]
    assert loss < math.log(2)


def test_importances_are_shares(spark):
    shares = [r["Importance"] for r in jobs.feature_importances(spark, FOLDER).collect()]
    assert sum(shares) == pytest.approx(1.0) and min(shares) >= 0


def test_model_terms_give_the_predictions_laws(spark):
    rows = jobs.division_model_terms(spark, FOLDER).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault((r["Division"], r["Stage"]), {})[r["Term"]] = r["Coefficient"]
    for (division, _), terms in by_model.items():
        assert len(terms) == (17 if pairs.is_mens(division) else 16)
        assert terms["intercept"] == 0 and all(terms[f] == 0 for f in pairs.DIFF12)
        assert abs(terms["dseed"]) > 1e-3


def test_submission_csv_written_and_overwritten(spark, division, tmp_path):
    import csv
    import glob

    out = str(tmp_path / "submission")
    for _ in range(2):
        preds = jobs.predict_matchups(spark, FOLDER, division, out=out)
    files = glob.glob(out + "/part-*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["ID", "Pred"]
    assert len(rows) - 1 == preds.count()
    ids = {r["ID"] for r in jobs.matchup_pairs(spark, FOLDER).filter((F.col("Division") == division) & (F.col("Stage") == 1)).collect()}
    assert {r[0] for r in rows[1:]} == ids


def test_every_division_writes_one_submission_per_division_and_stage(spark, tmp_path):
    import csv
    import glob

    out = str(tmp_path / "all")
    preds = {r["ID"]: r for r in jobs.predict_every_division(spark, FOLDER, out=out).collect()}
    matchups = {r["ID"]: (r["Division"], r["Stage"]) for r in jobs.matchup_pairs(spark, FOLDER).collect()}
    assert preds.keys() == matchups.keys()
    assert all(0.0 < r["Pred"] < 1.0 for r in preds.values())
    folders = sorted(glob.glob(out + "/Division=*/Stage=*"))
    assert len(folders) == len(set(matchups.values()))
    written = {}
    for folder in folders:
        files = glob.glob(folder + "/part-*.csv")
        assert len(files) == 1
        with open(files[0]) as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["ID", "Pred"]
        division = folder.split("Division=")[1].split("/")[0]
        stage = int(folder.split("Stage=")[1])
        for id_, pred in rows[1:]:
            assert matchups[id_] == (division, stage)
            written[id_] = float(pred)
    assert written.keys() == preds.keys()


def test_fit_logistic_saves_the_model_with_its_scaler(spark, division, tmp_path):
    from pyspark.ml import PipelineModel

    path = str(tmp_path / "model")
    terms = {r["Term"]: r["Coefficient"] for r in jobs.fit_logistic(spark, FOLDER, division, model_path=path).collect()}
    model = PipelineModel.load(path)
    assert type(model.stages[0]).__name__ == "SQLTransformer"
    assert model.stages[-1].intercept == pytest.approx(terms["intercept"])
