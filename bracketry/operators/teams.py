"""What is known of a team beyond its games: its conference and the depth of its roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless, key_text, stripped
from bracketry.operators.records import TEAM_SEASON, team_game_log


def team_conferences(conferences: DataFrame) -> DataFrame:
    """One conference per team-season, in small letters; NULL for an independent team.

    Fails on a team with two different conferences in a season.
    """
    name = F.lower(stripped("ConfAbbrev"))
    # An empty text stands for no conference, so that it differs from every name.
    known = conferences.select(*TEAM_SEASON, F.coalesce(name, F.lit("")).alias("Conference"))
    grouped = known.groupBy(*TEAM_SEASON).agg(F.min("Conference").alias("Conference"), F.max("Conference").alias("_hi"))
    checked = fail_unless(
        grouped,
        F.col("Conference") == F.col("_hi"),
        F.concat(F.lit("two different conferences for "), key_text(*TEAM_SEASON)),
    )
    return checked.select(*TEAM_SEASON, F.expr("nullif(Conference, '')").alias("Conference"))


def conference_records(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Wins, losses and mean margin of every team-season against each conference, its own included."""
    own = team_conferences(conferences)
    opponents = own.select("Division", "Season", F.col("TeamID").alias("OppTeamID"), F.col("Conference").alias("OppConference"))
    sides = team_game_log(games).join(opponents, ["Division", "Season", "OppTeamID"], "left")
    record = sides.groupBy(*TEAM_SEASON, "OppConference").agg(
        F.expr("count_if(Won)").alias("NumWins"),
        F.expr("count_if(NOT Won)").alias("NumLosses"),
        F.expr("avg(CAST(Score - OppScore AS DOUBLE))").alias("GapAvg"),
    )
    return record.join(own, TEAM_SEASON, "left").select(
        *TEAM_SEASON, "Conference", "OppConference", "NumWins", "NumLosses", "GapAvg"
    )


def roster_depth(players: DataFrame) -> DataFrame:
    """Class year and games played of each team-season's players, weighted by their minutes.

    A mean is NULL when no player with both values played a minute.
    """

    def weighted(value: str) -> F.Column:
        both = F.when(F.col(value).isNotNull(), F.col("Minutes"))
        total = F.sum(both.cast("double"))
        return F.when(total != 0, F.sum((F.col(value) * F.col("Minutes")).cast("double")) / total)

    return players.distinct().groupBy(*TEAM_SEASON).agg(
        weighted("ClassYear").alias("ClassAvg"), weighted("Games").alias("GamesAvg")
    )
