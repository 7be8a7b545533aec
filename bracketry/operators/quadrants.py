"""Quadrant records: wins and losses by opponent quality and game location.

A win over a strong opponent on the road is worth more than one at home
against a weak team. Opponents are graded by their final rank from the
chosen rating system, and the quadrant cutoffs depend on where the game was
played. The cutoffs are the customary ones for a field of 360 ranked teams,
scaled to the number of teams the system ranked that season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.operators.records import TEAM_SEASON, team_game_log

# Upper rank limits of quadrants 1, 2 and 3 for a field of REFERENCE_FIELD
# teams, by game location from the team's side (H home, N neutral, A away).
QUADRANT_LIMITS = {"H": (30, 75, 160), "N": (50, 100, 200), "A": (75, 135, 240)}
REFERENCE_FIELD = 360


def quadrant_records(games: DataFrame, final_rank: DataFrame) -> DataFrame:
    """Wins and losses per team-season and quadrant; Quadrant is NULL for unranked opponents.

    ``final_rank`` holds (Division, Season, TeamID, FinalRank). A game with
    unknown location counts as neutral.
    """
    field = final_rank.groupBy("Division", "Season").agg(F.count(F.lit(1)).alias("_field"))
    opp = final_rank.select("Division", "Season", F.col("TeamID").alias("OppTeamID"), F.col("FinalRank").alias("_opp_rank"))
    log = team_game_log(games).join(opp, ["Division", "Season", "OppTeamID"], "left").join(field, ["Division", "Season"], "left")
    share = F.col("_opp_rank") * F.lit(float(REFERENCE_FIELD)) / F.col("_field")
    loc = F.when(F.col("Loc").isin("H", "A"), F.col("Loc")).otherwise("N")
    quadrant = None
    for place, limits in QUADRANT_LIMITS.items():
        at = loc == place
        for q, limit in enumerate(limits, start=1):
            cond = at & (share <= limit)
            quadrant = F.when(cond, F.lit(q)) if quadrant is None else quadrant.when(cond, F.lit(q))
    quadrant = F.when(F.col("_opp_rank").isNull(), F.lit(None).cast("int")).otherwise(quadrant.otherwise(F.lit(4)))
    return log.groupBy(*TEAM_SEASON, quadrant.alias("Quadrant")).agg(
        F.count(F.when(F.col("Won"), F.lit(1))).alias("Wins"),
        F.count(F.when(~F.col("Won"), F.lit(1))).alias("Losses"),
    )
