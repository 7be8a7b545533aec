"""Chances of every seeded team to win through the rounds of its bracket.

Any two teams of a tournament can meet in one round only, which their seeds
tell. So the predictions of all pairs, each with its round, are the whole
bracket, and a round's chances follow from those of the round before: a team
wins if it got there and beats whoever else did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless, key_text, split_matchup_id
from bracketry.operators.records import TEAM_SEASON
from bracketry.session import scratch_path
from bracketry.sources.sinks import write_table

SEASON = ["Division", "Season"]


def bracket_paths(clean_seeds: DataFrame) -> DataFrame:
    """``path`` of every seeded team: the places it plays for, from the play-in game (round 0) to the title.

    Fails on a season whose four regions are not filled from line 1 to the
    same last line, a power of two.
    """
    regions = clean_seeds.groupBy(*SEASON, "Region").agg(
        F.max("SeedLine").alias("last"), F.count_distinct("SeedLine").alias("lines")
    )
    sizes = regions.groupBy(*SEASON).agg(
        F.count("*").alias("regions"), F.max("last").alias("places"), F.min("lines").alias("filled")
    )
    sizes = fail_unless(
        sizes,
        (F.col("regions") == 4) & (F.col("filled") == F.col("places")) & (F.bit_count("places") == 1),
        F.concat(F.lit("the bracket has an empty place: "), key_text(*SEASON)),
    )
    # In a region of n places, s meets n + 1 - s; the winner takes the smaller number among n / 2.
    places = F.expr("""
        transform(
            aggregate(
                if(places = 1, array(), sequence(1, cast(log2(places) AS int))), array(SeedLine),
                (path, i) -> array_append(path, least(path[i - 1], shiftright(places, i - 1) + 1 - path[i - 1]))
            ), place -> concat(Region, place)
        )""")
    half = F.when(F.col("Region").isin("W", "X"), "WX").otherwise("YZ")
    return clean_seeds.join(sizes, SEASON).select(*TEAM_SEASON, F.concat(places, F.array(half, F.lit("title"))).alias("path"))


def meetings(predictions: DataFrame, paths: DataFrame) -> DataFrame:
    """Every pair of teams from both sides, with the round in which they can meet and the team's chance to win then."""
    split = predictions.select("Division", "Pred", *split_matchup_id("ID"))
    sides = split.select("Division", "Season", F.inline(F.array(
        F.struct(F.col("t1_id").alias("TeamID"), F.col("t2_id").alias("OppTeamID"), F.col("Pred").alias("Chance")),
        F.struct(F.col("t2_id").alias("TeamID"), F.col("t1_id").alias("OppTeamID"), (1 - F.col("Pred")).alias("Chance")),
    )))
    opponents = paths.select(*SEASON, F.col("TeamID").alias("OppTeamID"), F.col("path").alias("opp_path"))
    same = F.array_position(F.zip_with("path", "opp_path", lambda a, b: a == b), True)
    return sides.join(paths, TEAM_SEASON).join(opponents, [*SEASON, "OppTeamID"]).select(
        *TEAM_SEASON, "OppTeamID", "Chance", (same - 1).cast("int").alias("Round")
    )


def tournament_odds(predictions: DataFrame, clean_seeds: DataFrame) -> DataFrame:
    """Chance of every seeded team to reach and win its game of each round.

    Round 0 are the play-in games and lists only teams that play in one.
    ``predictions`` (Division, ID, Pred) covers all pairs of seeded teams of
    its seasons; games are taken as independent.
    """
    spark = predictions.sparkSession
    seasons = predictions.select("Division", split_matchup_id("ID")[0]).distinct()
    paths = write_table(bracket_paths(clean_seeds.join(seasons, SEASON, "left_semi")), scratch_path(spark, "bracket-paths"))
    met = write_table(meetings(predictions, paths), scratch_path(spark, "bracket-meetings"))
    rounds = paths.agg(F.max(F.size("path"))).first()[0] or 0
    there = paths.select(*TEAM_SEASON, F.lit(1.0).alias("Reached"))
    odds = spark.createDataFrame([], "Division string, Season int, TeamID long, Round int, WinProb double")
    for number in range(rounds):
        others = there.select(*SEASON, F.col("TeamID").alias("OppTeamID"), F.col("Reached").alias("OppReached"))
        won = met.filter(F.col("Round") == number).join(others, [*SEASON, "OppTeamID"]).groupBy(*TEAM_SEASON).agg(
            F.sum(F.col("Chance") * F.col("OppReached")).alias("Wins")
        )
        # A team without a play-in game goes on as it is.
        after = there.join(won, TEAM_SEASON, "left").select(
            *TEAM_SEASON, (F.col("Reached") * F.coalesce("Wins", F.lit(1.0))).alias("Reached"), F.col("Wins").isNotNull().alias("played")
        )
        there = write_table(after, scratch_path(spark, "bracket-round"))
        odds = odds.unionByName(there.filter("played").select(
            *TEAM_SEASON, F.lit(number).alias("Round"), F.col("Reached").alias("WinProb")
        ))
    return odds
