"""Streaming jobs: a stopped and restarted stream ends where the batch job does, without doubles."""

import tempfile

from pyspark.sql import functions as F

from bracketry.plans import jobs
from bracketry.sources.tables import Tables
from bracketry.streaming import results
from tests.conftest import sf

FOLDER = sf("sf0.001")


def _land(df, landing, parts):
    micros = F.unix_micros("UpdatedAt")
    bounds = df.select(F.percentile_approx(micros, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        yield df.filter(cond).coalesce(1), landing


def test_games_stream_restart_equals_batch(spark):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-stream-")
    pieces = list(_land(t.season_results, f"{base}/landing", 4))
    for df, landing in pieces[:2]:
        df.write.mode("append").parquet(landing)
    q = results.start_games_stream(results.read_deliveries(spark, f"{base}/landing"), t.teams, f"{base}/games", f"{base}/ckpt")
    q.awaitTermination()
    partial = results.read_games(spark, f"{base}/games").count()
    for df, landing in pieces[2:]:
        df.write.mode("append").parquet(landing)
    q = results.start_games_stream(results.read_deliveries(spark, f"{base}/landing"), t.teams, f"{base}/games", f"{base}/ckpt")
    q.awaitTermination()
    got = sorted(map(tuple, results.read_games(spark, f"{base}/games").collect()))
    want = sorted(map(tuple, jobs.clean_season_results(spark, FOLDER).collect()))
    assert 0 < partial < len(want)
    assert got == want


def test_rewriting_a_batch_does_not_double(spark):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-merge-")
    batch = t.season_results.limit(200)
    results.merge_results(batch, 0, t.teams, f"{base}/games", None)
    first = results.read_games(spark, f"{base}/games").count()
    results.merge_results(batch, 0, t.teams, f"{base}/games", None)
    assert results.read_games(spark, f"{base}/games").count() == first


def test_team_records_stream_equals_batch(spark):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-records-")
    for df, landing in _land(t.season_results, f"{base}/landing", 3):
        df.write.mode("append").parquet(landing)
    q = results.start_team_records_stream(results.read_deliveries(spark, f"{base}/landing"), t.teams, f"{base}/games", f"{base}/rec", f"{base}/ckpt")
    q.awaitTermination()
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in results.read_team_records(spark, f"{base}/rec").collect()}
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.team_record(spark, FOLDER).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k][0] - want[k][0]) < 1e-12 and abs(got[k][1] - want[k][1]) < 1e-9


def test_team_records_read_only_the_seasons_of_a_batch(spark):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-seasons-")
    results.merge_results(t.season_results, 0, t.teams, f"{base}/games", None)
    games = results.read_games(spark, f"{base}/games")
    wanted = games.select("Division", "Season").limit(1).localCheckpoint()
    few = results.read_games(spark, f"{base}/games", wanted)
    division, season = wanted.first()
    want = games.filter((F.col("Division") == division) & (F.col("Season") == season))
    assert 0 < few.count() < games.count()
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, want.collect()))


def test_leaderboard_stream_prepares_the_forecasts_once(spark, monkeypatch):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-board-")
    for df, landing in _land(t.tourney_results, f"{base}/landing", 3):
        df.write.mode("append").parquet(landing)
    calls, unique = [], results.forecasts.unique_forecasts
    monkeypatch.setattr(results.forecasts, "unique_forecasts", lambda f: calls.append(f) or unique(f))
    results.start_leaderboard_stream(
        results.read_deliveries(spark, f"{base}/landing"), t.teams, t.forecasts, t.matchups,
        f"{base}/games", f"{base}/board", f"{base}/ckpt",
    ).awaitTermination()
    assert len(calls) == 1
    got = {tuple(r[:3]): r for r in results.read_leaderboard(spark, f"{base}/board").collect()}
    want = {tuple(r[:3]): r for r in jobs.forecast_leaderboard(spark, FOLDER).collect()}
    assert got.keys() == want.keys() and want
    for k, r in want.items():
        assert got[k].Scored == r.Scored and abs(got[k].LogLoss - r.LogLoss) < 1e-12


def test_compaction_keeps_the_current_state(spark):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-compact-")
    pieces = list(_land(t.season_results, f"{base}/landing", 3))
    for i, (df, _) in enumerate(pieces[:2]):
        results.merge_results(df, i, t.teams, f"{base}/games", None)
    before = sorted(map(tuple, results.read_games(spark, f"{base}/games").collect()))
    assert results.compact_games(spark, f"{base}/games") == 1
    assert sorted(map(tuple, results.read_games(spark, f"{base}/games").collect())) == before
    results.merge_results(pieces[2][0], 2, t.teams, f"{base}/games", None)
    got = sorted(map(tuple, results.read_games(spark, f"{base}/games").collect()))
    assert got == sorted(map(tuple, jobs.clean_season_results(spark, FOLDER).collect()))


def test_initial_load_stopped_between_its_writes_loses_nothing(spark, monkeypatch):
    t = Tables(spark, FOLDER)
    base = tempfile.mkdtemp(prefix="bracketry-upsert-")
    t.season_results.limit(0).write.parquet(f"{base}/landing")
    write, calls = results.changelog.write_base, []

    def stop_at_second(df, table, *rest):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(df, table, *rest)

    def load():
        deliveries = results.read_deliveries(spark, f"{base}/landing")
        results.upsert_games(
            spark, t.season_results, deliveries, t.teams, f"{base}/games", f"{base}/ckpt", rejects=f"{base}/rejects"
        ).awaitTermination()

    monkeypatch.setattr(results.changelog, "write_base", stop_at_second)
    try:
        load()
    except RuntimeError:
        pass
    monkeypatch.setattr(results.changelog, "write_base", write)
    load()
    games = jobs.clean_season_results(spark, FOLDER).count()
    invalid = jobs.quarantine_invalid_results(spark, FOLDER).filter("Source = 'season_results'").count()
    assert results.read_games(spark, f"{base}/games").count() == games
    assert results.changelog.read_all(spark, f"{base}/rejects", results.REJECTS_SCHEMA).count() == invalid > 0
