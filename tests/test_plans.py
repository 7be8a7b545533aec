"""Plan shape: no Python evaluation or cartesian products, one exchange for a team record."""

from bracketry.operators import cleaning, metrics, records
from bracketry.plans import jobs
from bracketry.sources.tables import Tables
from tests.conftest import sf

FOLDER = sf("sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _record(spark):
    t = Tables(spark, FOLDER)
    return records.team_record(cleaning.clean_results(t.season_results, t.teams))


def test_records_plan_has_no_python_and_no_cartesian(spark):
    t = Tables(spark, FOLDER)
    frames = [
        _record(spark),
        metrics.team_metrics(cleaning.clean_results(t.season_box, t.teams)),
        jobs._profile(t),
        jobs.score_forecasts(spark, FOLDER),
    ]
    for frame in frames:
        plan = _plan(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_team_record_aggregates_once_after_cleaning(spark):
    plan = _record(spark)._jdf.queryExecution().sparkPlan().toString()
    # one exchange for the latest-version pick, one for the record
    assert plan.count("Exchange hashpartitioning") <= 2


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.ranking_lookup(spark, FOLDER))
    assert "PushedFilters: [IsNotNull(Division), IsNotNull(Season)" in plan or "EqualTo(SystemName,POM)" in plan
    assert "ReadSchema" in plan
