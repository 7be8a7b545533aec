"""Team records from clean games.

Every game is unpivoted once into two team rows (``team_game_log``) with a
generator in the same scan, and each record is one grouped aggregation over
those rows: one shuffle on (Division, Season, TeamID) with map-side partial
aggregation, however many measures are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_SEASON = ["Division", "Season", "TeamID"]

# Location of the losing side given the winner's location: home and away swap.
LOSER_LOCATION = {"H": "A", "A": "H", "N": "N"}


LOSER_LOC_SQL = "CASE WLoc " + " ".join(f"WHEN '{w}' THEN '{l}'" for w, l in LOSER_LOCATION.items()) + " END"

TEAM_GAME_LOG_EXPR = (
    "inline(array("
    "named_struct('TeamID', WTeamID, 'OppTeamID', LTeamID, 'Won', true, 'Score', WScore, 'OppScore', LScore, 'Loc', WLoc), "
    f"named_struct('TeamID', LTeamID, 'OppTeamID', WTeamID, 'Won', false, 'Score', LScore, 'OppScore', WScore, 'Loc', {LOSER_LOC_SQL})"
    "))"
)


def team_game_log(games: DataFrame) -> DataFrame:
    """Two rows per game, one from each team's side."""
    return games.selectExpr("Division", "Season", "DayNum", TEAM_GAME_LOG_EXPR)


def team_record(games: DataFrame) -> DataFrame:
    """WinRatio and GapAvg (mean own-minus-opponent score) per team-season."""
    return (
        team_game_log(games)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.expr("count_if(Won) / count(1) AS WinRatio"),
            F.expr("avg(CAST(Score - OppScore AS DOUBLE)) AS GapAvg"),
        )
    )


def team_summary(box_games: DataFrame) -> DataFrame:
    """Wins, losses, win percentage and average margin per team-season."""
    return (
        team_game_log(box_games)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.expr("count_if(Won) AS NumWins"),
            F.expr("count_if(NOT Won) AS NumLosses"),
            F.expr("count_if(Won) / count(1) AS WinPercentage"),
            F.expr("avg(CAST(Score - OppScore AS DOUBLE)) AS AvgScoringMargin"),
        )
    )


def win_loss_margins(games: DataFrame) -> DataFrame:
    """Mean winning margin and mean losing margin (both positive), 0 when there are none."""
    return (
        team_game_log(games)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.expr("count_if(Won) AS NumWins"),
            F.expr("count_if(NOT Won) AS NumLosses"),
            F.expr("coalesce(avg(CASE WHEN Won THEN CAST(Score - OppScore AS DOUBLE) END), 0D) AS GapWins"),
            F.expr("coalesce(avg(CASE WHEN NOT Won THEN CAST(OppScore - Score AS DOUBLE) END), 0D) AS GapLosses"),
        )
    )


def team_universe(games: DataFrame) -> DataFrame:
    """Distinct teams that played in each season, as winner or loser."""
    return team_game_log(games).select(*TEAM_SEASON).distinct()


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a top-n, so each task keeps only n rows."""
    return df.orderBy(*keys).limit(n)


# Oracle for team_record in two-sided form: wins and losses aggregated
# separately and outer-joined, independent of the single-pass plan above.
TEAM_RECORD_TWO_SIDED_SQL = """
WITH w AS (
  SELECT Division, Season, WTeamID AS TeamID, count(*) AS n, sum(WScore - LScore) AS gap
  FROM clean_games GROUP BY ALL
), l AS (
  SELECT Division, Season, LTeamID AS TeamID, count(*) AS n, sum(WScore - LScore) AS gap
  FROM clean_games GROUP BY ALL
)
SELECT coalesce(w.Division, l.Division) AS Division,
       coalesce(w.Season, l.Season) AS Season,
       coalesce(w.TeamID, l.TeamID) AS TeamID,
       coalesce(w.n, 0) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS WinRatio,
       (coalesce(w.gap, 0) - coalesce(l.gap, 0)) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS GapAvg
FROM w FULL OUTER JOIN l
  ON w.Division = l.Division AND w.Season = l.Season AND w.TeamID = l.TeamID
"""


def _clean_games_sql() -> str:
    from bracketry.operators.cleaning import CLEAN_SEASON_RESULTS_SQL

    return CLEAN_SEASON_RESULTS_SQL


def _with_clean_games(body: str) -> str:
    from bracketry.operators.cleaning import sql_with

    return sql_with({"clean_games": _clean_games_sql()}, body)


# Oracle SQL (DuckDB) over the raw tables for the record queries.
TEAM_RECORD_SQL = _with_clean_games(TEAM_RECORD_TWO_SIDED_SQL)

TEAM_GAME_LOG_SQL = _with_clean_games("""
SELECT Division, Season, DayNum, WTeamID AS TeamID, LTeamID AS OppTeamID, true AS Won,
       WScore AS Score, LScore AS OppScore, WLoc AS Loc FROM clean_games
UNION ALL
SELECT Division, Season, DayNum, LTeamID, WTeamID, false, LScore, WScore,
       CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END FROM clean_games
""")

WIN_LOSS_MARGINS_SQL = _with_clean_games("""
WITH w AS (SELECT Division, Season, WTeamID AS TeamID, count(*) AS n, avg(WScore - LScore) AS gap
           FROM clean_games GROUP BY ALL),
     l AS (SELECT Division, Season, LTeamID AS TeamID, count(*) AS n, avg(WScore - LScore) AS gap
           FROM clean_games GROUP BY ALL)
SELECT coalesce(w.Division, l.Division) AS Division, coalesce(w.Season, l.Season) AS Season,
       coalesce(w.TeamID, l.TeamID) AS TeamID, coalesce(w.n, 0) AS NumWins, coalesce(l.n, 0) AS NumLosses,
       coalesce(w.gap, 0.0) AS GapWins, coalesce(l.gap, 0.0) AS GapLosses
FROM w FULL OUTER JOIN l ON w.Division = l.Division AND w.Season = l.Season AND w.TeamID = l.TeamID
""")

TEAM_UNIVERSE_SQL = _with_clean_games("""
SELECT Division, Season, WTeamID AS TeamID FROM clean_games
UNION
SELECT Division, Season, LTeamID FROM clean_games
""")

PREVIEW_TEAM_RECORDS_SQL = TEAM_RECORD_SQL + "\nORDER BY Division, Season, TeamID LIMIT 5"
