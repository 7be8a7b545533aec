"""Rating-system rankings: cleaning, coverage, consensus and final pre-tournament ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless, key_text, stripped

LIST_KEY = ["Division", "Season", "RankingDayNum", "SystemName"]
RANK_KEY = [*LIST_KEY, "TeamID"]

# Last day a final pre-tournament ranking may be published.
FINAL_RANKING_DAY = 133

# The rating system whose final rank is a model feature.
DEFAULT_SYSTEM = "POM"


def dealt_by_list(rankings: DataFrame) -> DataFrame:
    """The ranks with every list, what a system published on a day, in one task.

    Nearly every rank occurs once, and files hold millions of them in little
    space. Grouping ranks where they are read would shrink nothing and keep all
    those of a file in one task's memory. A list is no longer than its
    division, and what is grouped or joined by lists later needs no new shuffle.
    """
    tasks = int(rankings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rankings.repartition(tasks, *LIST_KEY)


def clean_rankings(rankings: DataFrame) -> DataFrame:
    """One OrdinalRank per season, day, system and team; fails on a key with two ranks."""
    grouped = dealt_by_list(rankings).groupBy(*RANK_KEY).agg(F.min("OrdinalRank").alias("OrdinalRank"), F.max("OrdinalRank").alias("_hi"))
    checked = fail_unless(
        grouped,
        F.col("OrdinalRank") == F.col("_hi"),
        F.concat(F.lit("conflicting ranks for "), key_text(*RANK_KEY)),
    )
    return checked.select(*RANK_KEY, "OrdinalRank")


def latest_ranking_day(rankings: DataFrame) -> DataFrame:
    """MaxWeek: the last day any system published, per division and season."""
    return rankings.groupBy("Division", "Season").agg(F.max("RankingDayNum").alias("MaxWeek"))


def ranked_seasons(rankings: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seasons that can be modelled: with rankings (men's divisions) or seeds (women's)."""
    men = rankings.filter(F.col("Division").startswith("M")).select("Division", "Season")
    women = seeds.filter(F.col("Division").startswith("W")).select("Division", "Season")
    return men.unionByName(women).distinct()


def ranking_lookup(clean: DataFrame, division: str, season: int, day: int, system: str, team: int) -> DataFrame:
    """The rank one system gave one team on one day: zero or one row."""
    return clean.filter(
        (F.col("Division") == division)
        & (F.col("Season") == season)
        & (F.col("RankingDayNum") == day)
        & (F.col("SystemName") == system)
        & (F.col("TeamID") == team)
    )


def ranking_consensus(clean: DataFrame) -> DataFrame:
    """Number of systems and mean, least and greatest rank per team and publication day."""
    return clean.groupBy("Division", "Season", "RankingDayNum", "TeamID").agg(
        F.count(F.lit(1)).alias("Systems"),
        F.avg("OrdinalRank").alias("MeanRank"),
        F.min("OrdinalRank").alias("MinRank"),
        F.max("OrdinalRank").alias("MaxRank"),
    )


def ranking_system_coverage(clean: DataFrame) -> DataFrame:
    """Days, first and last day, rows and most teams per day of each system and season.

    A system published on the season's MaxWeek exactly when its last day is
    the greatest last day of all systems that season, so MaxWeek comes from
    the per-system rows with a window, without another pass over the ranks.
    """
    per_day = clean.groupBy("Division", "Season", "SystemName", "RankingDayNum").agg(F.count(F.lit(1)).alias("_teams"))
    per_system = per_day.groupBy("Division", "Season", "SystemName").agg(
        F.count(F.lit(1)).alias("Days"),
        F.min("RankingDayNum").alias("FirstDay"),
        F.max("RankingDayNum").alias("LastDay"),
        F.sum("_teams").alias("RowCount"),
        F.max("_teams").alias("MaxTeams"),
    )
    max_week = F.max("LastDay").over(Window.partitionBy("Division", "Season"))
    return per_system.withColumn("OnMaxWeek", F.col("LastDay") == max_week)


def final_ranks(clean: DataFrame, last_day: int = FINAL_RANKING_DAY) -> DataFrame:
    """Each system's ranks on its last publication day up to ``last_day``."""
    before = clean.filter(F.col("RankingDayNum") <= last_day)
    final_day = before.groupBy("Division", "Season", "SystemName").agg(F.max("RankingDayNum").alias("RankingDayNum"))
    return before.join(final_day, LIST_KEY, "left_semi")


def ranks_in_force(clean: DataFrame, games: DataFrame) -> DataFrame:
    """Both teams' ranks at every game in each system's latest list up to the day of the game.

    A list is laid out over the days on which it is in force, so games find it
    by their day alone, and both teams' ranks are then looked up in the list at
    once. A team missing from the list has no rank, even if an earlier list had
    it; before a system's first list there is no row.
    """
    season = ["Division", "Season"]
    ends = games.groupBy(*season).agg(F.max("DayNum").alias("_end"))
    lists = clean.select(*LIST_KEY).distinct().join(ends, season)
    following = F.lead("RankingDayNum").over(Window.partitionBy(*season, "SystemName").orderBy("RankingDayNum"))
    until = lists.withColumn("_until", F.least(F.coalesce(following - 1, "_end"), "_end")).filter("RankingDayNum <= _until")
    in_force = until.select(*season, "SystemName", "RankingDayNum", F.explode(F.sequence("RankingDayNum", "_until")).alias("DayNum"))
    rows = games.select(*season, "DayNum", "WTeamID", "LTeamID").join(in_force, [*season, "DayNum"])
    known = F.when(F.col("TeamID").isNotNull(), F.struct("TeamID", "OrdinalRank"))
    ranks = clean.groupBy(*LIST_KEY).agg(F.map_from_entries(F.collect_list(known)).alias("_ranks"))
    return rows.join(ranks, LIST_KEY, "left").select(
        *season, "DayNum", "WTeamID", "LTeamID", "SystemName", "RankingDayNum",
        *[F.try_element_at("_ranks", F.col(f"{side}TeamID")).alias(f"{side}Rank") for side in ("W", "L")],
    )


def system_tourney_accuracy(clean: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """How often each system's final pre-tournament ranks picked tournament winners."""
    ranks = final_ranks(clean).select("Division", "Season", "SystemName", "TeamID", "OrdinalRank")
    w = ranks.select("Division", "Season", "SystemName", F.col("TeamID").alias("WTeamID"), F.col("OrdinalRank").alias("_wr"))
    l = ranks.select("Division", "Season", "SystemName", F.col("TeamID").alias("LTeamID"), F.col("OrdinalRank").alias("_lr"))
    games = tourney_games.select("Division", "Season", "WTeamID", "LTeamID")
    counted = games.join(w, ["Division", "Season", "WTeamID"], "inner").join(
        l, ["Division", "Season", "SystemName", "LTeamID"], "inner"
    )
    return (
        counted.groupBy("SystemName", "Season")
        .agg(F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("_wr") < F.col("_lr"), F.lit(1))).alias("Correct"))
        .withColumn("Accuracy", F.col("Correct") / F.col("Games"))
    )


def conflicting_lookup_keys(seeds: DataFrame, rankings: DataFrame) -> DataFrame:
    """Keys of the seed and rank lookups that hold two or more different values."""
    seed_value = F.upper(stripped("Seed"))
    s = (
        seeds.groupBy("Division", "Season", "TeamID")
        .agg(F.count_distinct(seed_value).alias("DistinctValues"))
        .filter(F.col("DistinctValues") >= 2)
        .select(
            F.lit("seeds").alias("Lookup"), "Division", "Season", "TeamID",
            F.lit(None).cast("int").alias("RankingDayNum"), F.lit(None).cast("string").alias("SystemName"),
            "DistinctValues",
        )
    )
    r = (
        dealt_by_list(rankings).groupBy(*RANK_KEY)
        .agg(F.count_distinct("OrdinalRank").alias("DistinctValues"))
        .filter(F.col("DistinctValues") >= 2)
        .select(F.lit("rankings").alias("Lookup"), "Division", "Season", "TeamID", "RankingDayNum", "SystemName", "DistinctValues")
    )
    return s.unionByName(r)




# Oracle SQL (DuckDB) over the raw tables for the ranking queries.
CLEAN_RANKINGS_SQL = """
SELECT DISTINCT Division, Season, RankingDayNum, SystemName, TeamID, OrdinalRank FROM rankings
"""

LATEST_RANKING_DAY_SQL = """
SELECT Division, Season, max(RankingDayNum) AS MaxWeek FROM rankings GROUP BY Division, Season
"""

RANKED_SEASONS_SQL = """
SELECT DISTINCT Division, Season FROM rankings WHERE Division LIKE 'M%'
UNION
SELECT DISTINCT Division, Season FROM tourney_seeds WHERE Division LIKE 'W%'
"""

RANKING_CONSENSUS_SQL = f"""
SELECT Division, Season, RankingDayNum, TeamID, count(*) AS Systems, avg(OrdinalRank) AS MeanRank,
       min(OrdinalRank) AS MinRank, max(OrdinalRank) AS MaxRank
FROM ({CLEAN_RANKINGS_SQL}) r GROUP BY ALL
"""

RANKING_SYSTEM_COVERAGE_SQL = f"""
WITH r AS ({CLEAN_RANKINGS_SQL}),
days AS (SELECT Division, Season, SystemName, RankingDayNum, count(*) AS teams FROM r GROUP BY ALL),
mw AS ({LATEST_RANKING_DAY_SQL})
SELECT d.Division, d.Season, d.SystemName, count(*) AS Days, min(RankingDayNum) AS FirstDay,
       max(RankingDayNum) AS LastDay, sum(teams) AS RowCount, max(teams) AS MaxTeams,
       bool_or(RankingDayNum = mw.MaxWeek) AS OnMaxWeek
FROM days d JOIN mw ON d.Division = mw.Division AND d.Season = mw.Season
GROUP BY d.Division, d.Season, d.SystemName
"""

RANKING_LOOKUP_SQL = f"""
SELECT * FROM ({CLEAN_RANKINGS_SQL}) r
WHERE Division = 'M' AND Season = 2016 AND RankingDayNum = 133 AND SystemName = 'POM' AND TeamID = 1139
"""


def _system_accuracy_sql() -> str:
    from bracketry.operators.cleaning import CLEAN_TOURNEY_RESULTS_SQL

    return f"""
WITH r AS ({CLEAN_RANKINGS_SQL}),
fd AS (SELECT Division, Season, SystemName, max(RankingDayNum) AS d FROM r WHERE RankingDayNum <= 133 GROUP BY ALL),
fr AS (SELECT r.* FROM r JOIN fd ON r.Division = fd.Division AND r.Season = fd.Season
         AND r.SystemName = fd.SystemName AND r.RankingDayNum = fd.d),
g AS ({CLEAN_TOURNEY_RESULTS_SQL})
SELECT w.SystemName, g.Season, count(*) AS Games, count(*) FILTER (WHERE w.OrdinalRank < l.OrdinalRank) AS Correct,
       CAST(count(*) FILTER (WHERE w.OrdinalRank < l.OrdinalRank) AS DOUBLE) / count(*) AS Accuracy
FROM g JOIN fr w ON w.Division = g.Division AND w.Season = g.Season AND w.TeamID = g.WTeamID
       JOIN fr l ON l.Division = g.Division AND l.Season = g.Season AND l.TeamID = g.LTeamID
                AND l.SystemName = w.SystemName
GROUP BY w.SystemName, g.Season
"""


SYSTEM_TOURNEY_ACCURACY_SQL = _system_accuracy_sql()

CONFLICTING_LOOKUP_KEYS_SQL = """
SELECT 'seeds' AS Lookup, Division, Season, TeamID, CAST(NULL AS INTEGER) AS RankingDayNum,
       CAST(NULL AS VARCHAR) AS SystemName, count(DISTINCT upper(trim(Seed))) AS DistinctValues
FROM tourney_seeds GROUP BY Division, Season, TeamID HAVING count(DISTINCT upper(trim(Seed))) >= 2
UNION ALL
SELECT 'rankings', Division, Season, TeamID, RankingDayNum, SystemName, count(DISTINCT OrdinalRank)
FROM rankings GROUP BY Division, Season, TeamID, RankingDayNum, SystemName HAVING count(DISTINCT OrdinalRank) >= 2
"""
