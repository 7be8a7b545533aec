"""Declared schemas of the input tables.

Each table is read with its schema rather than an inferred one, so a column
that changes type upstream fails the read instead of silently changing the
arithmetic downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Box-score stats recorded for each side of a game, in delivery order:
# field goals made/attempted, threes made/attempted, free throws made/attempted,
# offensive and defensive rebounds, assists, turnovers, steals, blocks, fouls.
BOX_STATS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]

RESULT_FIELDS = [
    StructField("Division", StringType()),
    StructField("Season", IntegerType()),
    StructField("DayNum", IntegerType()),
    StructField("WTeamID", LongType()),
    StructField("WScore", IntegerType()),
    StructField("LTeamID", LongType()),
    StructField("LScore", IntegerType()),
    StructField("WLoc", StringType()),
    StructField("NumOT", IntegerType()),
]

TEAMS = StructType(
    [
        StructField("TeamID", LongType()),
        StructField("Division", StringType()),
        StructField("TeamName", StringType()),
        StructField("FirstD1Season", IntegerType()),
        StructField("LastD1Season", IntegerType()),
    ]
)

SEASONS = StructType(
    [
        StructField("Season", IntegerType()),
        StructField("Division", StringType()),
        StructField("DayZero", TimestampNTZType()),
        StructField("RegionW", StringType()),
        StructField("RegionX", StringType()),
        StructField("RegionY", StringType()),
        StructField("RegionZ", StringType()),
    ]
)

SEASON_RESULTS = StructType(RESULT_FIELDS + [StructField("UpdatedAt", TimestampType())])

SEASON_BOX = StructType(
    RESULT_FIELDS
    + [StructField(side + stat, IntegerType()) for side in ("W", "L") for stat in BOX_STATS]
    + [StructField("UpdatedAt", TimestampType())]
)

TOURNEY_RESULTS = SEASON_RESULTS

TOURNEY_SEEDS = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("Seed", StringType()),
        StructField("TeamID", LongType()),
    ]
)

RANKINGS = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("RankingDayNum", IntegerType()),
        StructField("SystemName", StringType()),
        StructField("TeamID", LongType()),
        StructField("OrdinalRank", IntegerType()),
    ]
)

MATCHUPS = StructType(
    [
        StructField("ID", StringType()),
        StructField("Stage", IntegerType()),
        StructField("Division", StringType()),
        StructField("Pred", DoubleType()),
    ]
)

FORECASTS = StructType(
    [
        StructField("EntryID", LongType()),
        StructField("ID", StringType()),
        StructField("Pred", DoubleType()),
    ]
)

CONFERENCES = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("TeamID", LongType()),
        StructField("ConfAbbrev", StringType()),
    ]
)

PLAYERS = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("TeamID", LongType()),
        StructField("PlayerID", LongType()),
        StructField("ClassYear", IntegerType()),
        StructField("Games", IntegerType()),
        StructField("Minutes", IntegerType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "teams": TEAMS,
    "seasons": SEASONS,
    "season_results": SEASON_RESULTS,
    "season_box": SEASON_BOX,
    "tourney_results": TOURNEY_RESULTS,
    "tourney_seeds": TOURNEY_SEEDS,
    "rankings": RANKINGS,
    "matchups": MATCHUPS,
    "forecasts": FORECASTS,
    "conferences": CONFERENCES,
    "players": PLAYERS,
}

