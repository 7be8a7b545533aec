"""How often large tables are grouped and shuffled (all rows are made up)."""

import pytest

from bracketry.operators import rankings
from bracketry.plans import jobs
from bracketry.sources.tables import Tables
from tests.builders import hand_folder


@pytest.fixture(scope="module")
def tables(spark):
    ranks = [("M", 2015, day, system, team, team - 1100) for day in (9, 16) for system in ("POM", "SAG") for team in (1101, 1102, 1103)]
    return Tables(spark, hand_folder(spark, {"rankings": ranks, "tourney_seeds": [("M", 2015, "W01", 1101)]}))


def ways(df, column: str = "OrdinalRank") -> list[list[str]]:
    """The operators that the rows of each scan of ``column`` pass on their way up to the result, first to last."""
    tree = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in tree]
    found = []
    for at, line in enumerate(tree):
        if column in line and "FileScan" in line:
            way, level = [], depth[at]
            for above in range(at - 1, -1, -1):
                if depth[above] < level:
                    level = depth[above]
                    way.append(tree[above].lstrip(" :+-"))
            found.append(way)
    return found


def exchanges(way: list[str]) -> int:
    return sum(step.startswith("Exchange") for step in way)


def shuffled_before_grouped(way: list[str]) -> bool:
    return next(step for step in way if step.startswith("Exchange") or "Aggregate" in step).startswith("Exchange")


def test_clean_ranks_are_not_grouped_where_they_are_read(tables):
    (way,) = ways(rankings.clean_rankings(tables.rankings))
    assert shuffled_before_grouped(way) and exchanges(way) == 1


def test_conflicting_ranks_are_found_after_one_shuffle(tables):
    (way,) = ways(rankings.conflicting_lookup_keys(tables.tourney_seeds, tables.rankings))
    assert shuffled_before_grouped(way) and exchanges(way) == 1


def test_final_ranks_are_shuffled_once(spark, tables):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, *_ = ways(rankings.final_ranks(rankings.clean_rankings(tables.rankings)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert exchanges(kept) == 1


def test_both_teams_ranks_are_looked_up_in_one_shuffle(tables):
    clean, games = rankings.clean_rankings(tables.rankings), tables.season_results
    found = ways(rankings.ranks_in_force(clean, games))
    # One scan finds the days on which lists came out, the other reads the ranks themselves.
    assert len(found) == 2 and min(map(exchanges, found)) == 1


def test_ranks_in_force_of_lists_with_gaps(spark, tables):
    ranks = tables.rankings.filter("NOT (RankingDayNum = 16 AND SystemName = 'SAG' AND TeamID = 1101)")
    nobody = ranks.filter("RankingDayNum = 16").selectExpr(
        "Division", "Season", "RankingDayNum", "SystemName", "CAST(NULL AS BIGINT) AS TeamID", "1 AS OrdinalRank"
    )
    rows = rankings.ranks_in_force(rankings.clean_rankings(ranks.unionByName(nobody)), tables.season_results).collect()
    got = {(r.DayNum, r.WTeamID, r.LTeamID, r.SystemName): (r.RankingDayNum, r.WRank, r.LRank) for r in rows}
    assert len(rows) == len(got) == 8
    assert got[10, 1101, 1102, "SAG"] == (9, 1, 2) and got[20, 1101, 1103, "SAG"] == (16, None, 3)
    assert got[20, 1101, 1103, "POM"] == (16, 1, 3)


def test_games_are_not_sorted_where_they_are_read(spark, tables):
    records = jobs.team_conference_records(spark, tables.root)
    assert all(map(shuffled_before_grouped, ways(records, "WScore")))
