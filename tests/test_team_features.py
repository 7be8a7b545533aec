"""Hand-worked cases: conferences, roster depth, seeds with white space, gaps, conflicts and blends."""

import pytest

from bracketry.operators import forecasts, pairs
from bracketry.plans import jobs
from tests.builders import hand_folder, write_folder

# Four games among 1101, 1102 and 1103: 1101 beats 1102 twice and 1103 once, 1102 beats 1103.
CONFERENCES = [("M", 2015, 1101, " C_Plains"), ("M", 2015, 1102, "c_plains"), ("M", 2015, 1102, "C_PLAINS "), ("M", 2015, 1103, None)]


def test_records_by_conference(spark):
    rows = jobs.team_conference_records(spark, hand_folder(spark, {"conferences": CONFERENCES})).collect()
    got = {(r.TeamID, r.Conference, r.OppConference): (r.NumWins, r.NumLosses, r.GapAvg) for r in rows}
    assert got == {
        (1101, "c_plains", "c_plains"): (2, 0, 6.0),
        (1101, "c_plains", None): (1, 0, 6.0),
        (1102, "c_plains", "c_plains"): (0, 2, -6.0),
        (1102, "c_plains", None): (1, 0, 20.0),
        (1103, None, "c_plains"): (0, 2, -13.0),
    }


def test_two_conferences_in_a_season_fail(spark):
    folder = hand_folder(spark, {"conferences": [*CONFERENCES, ("M", 2015, 1103, "c_coast")]})
    with pytest.raises(Exception, match="two different conferences"):
        jobs.team_conference_records(spark, folder).collect()


def test_roster_depth_is_weighted_by_minutes(spark):
    players = [("M", 2015, 1, 10, 1, 30, 300), ("M", 2015, 1, 11, 4, 10, 100), ("M", 2015, 1, 11, 4, 10, 100),
               ("M", 2015, 1, 12, None, 20, None), ("M", 2015, 2, 13, 2, 0, 0)]
    got = {r.TeamID: (r.ClassAvg, r.GamesAvg) for r in jobs.depth_features(spark, write_folder(spark, {"players": players})).collect()}
    assert got == {1: (1.75, 25.0), 2: (None, None)}


@pytest.mark.parametrize("seed", ["w01\t", "\nW01", " W01\n"])
def test_seeds_lose_any_white_space(spark, seed):
    folder = write_folder(spark, {"tourney_seeds": [("M", 2015, seed, 1), ("M", 2015, "W01", 1)]})
    row = jobs.clean_tourney_seeds(spark, folder).first()
    assert (row.Seed, row.SeedLine, row.PlayIn) == ("W01", 1, None)
    assert jobs.conflicting_lookup_keys(spark, folder).count() == 0


def test_difference_of_two_infinities_is_unknown(spark):
    sql = pairs._diff_sql("a", "b", "x")
    rows = spark.sql(f"SELECT {sql} AS d FROM VALUES (double('inf'), double('inf')), (double('inf'), 1D), (3D, 1D) AS t(a_x, b_x)")
    assert [r.d for r in rows.collect()] == [None, float("inf"), 2.0]


def test_conflicts_of_any_forecaster_fail(spark):
    folder = write_folder(spark, {
        "matchups": [("2016_1_2", 1, "M", 0.5)], "forecasts": [(1, "2016_1_2", 0.6), (2, "2016_1_2", 0.2), (2, "2016_1_2", 0.3)]
    })
    with pytest.raises(Exception, match="two different forecasts"):
        jobs.attach_forecasts(spark, folder, 1).collect()


def test_blend_stands_alone_without_forecasts(spark):
    model = spark.createDataFrame([("M", "2016_1_2", 0.8), ("M", "2016_1_3", 0.6)], "Division string, ID string, Model double")
    outside = spark.createDataFrame([("2016_1_2", 0.4)], "ID string, Forecast double")
    blended = forecasts.blend(model, outside, 0.5)
    assert {r.ID: round(r.Blend, 9) for r in blended.collect()} == {"2016_1_2": 0.6, "2016_1_3": 0.6}
    played = spark.createDataFrame([(2016, 1, 2, 1)], "Season int, t1_id long, t2_id long, y int")
    row = forecasts.compare_losses(blended, played).first()
    assert (row.Games, round(row.ModelLogLoss, 4), round(row.ForecastLogLoss, 4), round(row.BlendLogLoss, 4)) == (1, 0.2231, 0.9163, 0.5108)


def test_load_report_counts_each_kind_of_row(spark):
    folder = hand_folder(spark)
    got = {r.TableName: (r.RowsRead, r.RowsInvalid, r.RowsKept) for r in jobs.division_load_report(spark, folder).collect()}
    assert got == {"season_results": (4, 0, 4), "season_box": (4, 0, 4)}
