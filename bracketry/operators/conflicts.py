"""Games on which the separately delivered scores and box scores disagree.

A model takes records from the scores and efficiency from the box scores, so a
game that differs between them feeds it two stories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.operators.cleaning import GAME_KEY, RESULT_COLUMNS, clean_results_sql, latest_by_game, sql_with, validate_results
from bracketry.sources.schemas import BOX_STATS

# Each problem and when a game has it, by its current version in the results (r) and in the box scores (b).
# A comparison with a missing version or stat is NULL and reports nothing.
PROBLEMS = {
    "no_box": "b IS NULL",
    "no_result": "r IS NULL",
    "winner": "r.WTeamID != b.WTeamID",
    "score": "r.WTeamID = b.WTeamID AND (r.WScore != b.WScore OR r.LScore != b.LScore)",
    "points": "b.WScore != 2 * b.WFGM + b.WFGM3 + b.WFTM OR b.LScore != 2 * b.LFGM + b.LFGM3 + b.LFTM",
}


def box_score_conflicts(results: DataFrame, box: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game and problem, over the seasons that have box scores; no row if both deliveries agree.

    Both tables are grouped by game to find the current versions, and joined
    as they lie after that, without another shuffle.
    """
    valid_results, valid_box = (validate_results(df, teams).filter("Reason IS NULL") for df in (results, box))
    covered = valid_box.select("Division", "Season").distinct()
    scores = latest_by_game(valid_results.join(covered, ["Division", "Season"], "left_semi"), results.columns, "r")
    both = scores.join(latest_by_game(valid_box, box.columns, "b"), GAME_KEY, "full")
    found = F.array_compact(F.array(*[F.when(F.expr(test), name) for name, test in PROBLEMS.items()]))
    return both.select(*GAME_KEY, F.explode(found).alias("Problem"))


# Reference SQL (DuckDB) for the same rows.
BOX_SCORE_CONFLICTS_SQL = sql_with(
    {
        "games": clean_results_sql("season_results", RESULT_COLUMNS),
        "boxes": clean_results_sql("season_box", RESULT_COLUMNS + [f"{side}{s}" for side in "WL" for s in BOX_STATS]),
        "r": "SELECT *, least(WTeamID, LTeamID) AS TeamLo, greatest(WTeamID, LTeamID) AS TeamHi FROM games",
        "b": "SELECT *, least(WTeamID, LTeamID) AS TeamLo, greatest(WTeamID, LTeamID) AS TeamHi FROM boxes",
        "met": """
SELECT r.Division, r.Season, r.DayNum, r.TeamLo, r.TeamHi, r.WTeamID = b.WTeamID AS agreed,
       r.WScore = b.WScore AND r.LScore = b.LScore AS equal
FROM r JOIN b USING (Division, Season, DayNum, TeamLo, TeamHi)
""",
    },
    """
SELECT Division, Season, DayNum, TeamLo, TeamHi, 'no_box' AS Problem FROM r
  ANTI JOIN b USING (Division, Season, DayNum, TeamLo, TeamHi)
  WHERE (Division, Season) IN (SELECT (Division, Season) FROM b)
UNION ALL
SELECT Division, Season, DayNum, TeamLo, TeamHi, 'no_result' FROM b ANTI JOIN r USING (Division, Season, DayNum, TeamLo, TeamHi)
UNION ALL
SELECT Division, Season, DayNum, TeamLo, TeamHi, CASE WHEN agreed THEN 'score' ELSE 'winner' END FROM met WHERE NOT (agreed AND equal)
UNION ALL
SELECT Division, Season, DayNum, TeamLo, TeamHi, 'points' FROM b
WHERE coalesce(WScore <> 2 * WFGM + WFGM3 + WFTM, false) OR coalesce(LScore <> 2 * LFGM + LFGM3 + LFTM, false)
""",
)
