"""Streaming maintenance of the clean games table, team records and the forecaster leaderboard.

Deliveries of result rows land as Parquet files in a folder; the jobs here
read that folder as a stream, in file arrival order, with no watermark: a
row is never dropped for being late, and a correction replaces its game's
earlier version whenever it comes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from bracketry.operators import cleaning, forecasts, records
from bracketry.operators.records import TEAM_SEASON
from bracketry.session import scratch_path
from bracketry.sources.schemas import SEASON_RESULTS
from bracketry.sources.sinks import write_table
from bracketry.streaming import changelog

# Change logs are folded into a new base after this many batches, so that a
# batch never reads more than a base and a few changes.
COMPACT_EVERY = 20

# Order that decides which valid version of a game is current: the latest
# UpdatedAt, then the greatest remaining values (a deterministic tie-break).
VERSION_ORDER = ["UpdatedAt", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"]
GAMES_LOG_SCHEMA = StructType(
    list(SEASON_RESULTS.fields) + [StructField("TeamLo", LongType()), StructField("TeamHi", LongType())]
)
REJECTS_SCHEMA = StructType(list(SEASON_RESULTS.fields) + [StructField("Reason", StringType())])
RECORD_SCHEMA = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("TeamID", LongType()),
        StructField("WinRatio", DoubleType()),
        StructField("GapAvg", DoubleType()),
    ]
)


def read_deliveries(spark: SparkSession, landing: str, schema: StructType = SEASON_RESULTS, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def merge_results(batch: DataFrame, batch_id: int, teams: DataFrame, table: str, rejects: str | None) -> DataFrame:
    """Merge one batch of delivered rows into a games change-log; returns the batch's changed games.

    Valid rows are reduced to the latest version per game within the batch
    and written as the batch's changes; invalid rows go to ``rejects``.
    """
    checked = cleaning.validate_results(batch.select(*cleaning.RESULT_COLUMNS), teams).persist()
    try:
        valid = checked.filter(F.col("Reason").isNull()).drop("Reason")
        changes = cleaning.with_game_key(cleaning.latest_versions(valid, cleaning.RESULT_COLUMNS))
        changelog.write_batch(changes, table, batch_id)
        if rejects:
            changelog.write_batch(checked.filter(F.col("Reason").isNotNull()), rejects, batch_id)
    finally:
        checked.unpersist()
    return changelog.read_batch(batch.sparkSession, table, batch_id, GAMES_LOG_SCHEMA)


def read_games(spark: SparkSession, table: str, seasons: DataFrame | None = None) -> DataFrame:
    """Current clean games of a change-log table: the latest valid version of every game.

    ``seasons`` names those wanted, by Season or by Division and Season. They
    are few, so every task that reads the log gets them all and passes over
    other games before any are shuffled.
    """
    rows = changelog.read_all(spark, table, GAMES_LOG_SCHEMA)
    if seasons is not None:
        rows = rows.join(F.broadcast(seasons.distinct()), seasons.columns, "left_semi")
    return changelog.current(rows, cleaning.GAME_KEY, VERSION_ORDER).select(*cleaning.RESULT_COLUMNS)


def compact_games(spark: SparkSession, table: str) -> int | None:
    """Fold every written batch of a games change-log into a new base snapshot."""
    return changelog.compact(spark, table, GAMES_LOG_SCHEMA, cleaning.GAME_KEY, VERSION_ORDER)


def start_games_stream(
    deliveries: DataFrame,
    teams: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a clean games change-log current from a stream of delivered rows.

    ``after_batch(changed_games, batch_id)`` runs after each batch is merged,
    for tables derived from the games.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = merge_results(batch, batch_id, teams, table, rejects)
        if after_batch is not None:
            after_batch(changed, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_games(batch.sparkSession, table)

    writer = deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def upsert_games(
    spark: SparkSession,
    initial: DataFrame,
    deliveries: DataFrame,
    teams: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
) -> StreamingQuery:
    """Build the clean games table from ``initial`` rows, then merge later deliveries by game key.

    The base of the games is written last and marks the initial load as
    complete: a job stopped before it repeats the load, and one restarted
    after it goes on from its checkpoint.
    """
    if not changelog.has_base(spark, table):
        checked = cleaning.validate_results(initial.select(*cleaning.RESULT_COLUMNS), teams)
        if rejects:
            changelog.write_base(checked.filter(F.col("Reason").isNotNull()), rejects)
        games = cleaning.latest_versions(checked.filter(F.col("Reason").isNull()), cleaning.RESULT_COLUMNS)
        changelog.write_base(cleaning.with_game_key(games), table)
    return start_games_stream(deliveries, teams, table, checkpoint, rejects)


# ---------------------------------------------------------------- team records

def start_team_records_stream(
    deliveries: DataFrame, teams: DataFrame, games_table: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a team-record change-log current: each batch writes the records it changed.

    A batch's games name the team-seasons it touched; their records are
    computed anew from the current games, so a correction replaces its game.
    """

    def refresh(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        touched = changed.select(
            "Division", "Season", F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID")
        ).distinct()
        games = read_games(spark, games_table, changed.select("Division", "Season"))
        record = records.team_record(games).join(touched, TEAM_SEASON, "left_semi")
        changelog.write_batch(record.select(*[f.name for f in RECORD_SCHEMA.fields]), table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            changelog.compact(spark, table, RECORD_SCHEMA, TEAM_SEASON, [changelog.BATCH_COLUMN])

    return start_games_stream(deliveries, teams, games_table, checkpoint, after_batch=refresh, available_now=available_now)


def read_team_records(spark: SparkSession, table: str) -> DataFrame:
    """Current team records: the latest written record of every team-season."""
    rows = changelog.read_all(spark, table, RECORD_SCHEMA)
    return changelog.current(rows, TEAM_SEASON, [changelog.BATCH_COLUMN])


# ---------------------------------------------------------------- forecast leaderboard

LEADERBOARD_SCHEMA = StructType(
    [
        StructField("Division", StringType()),
        StructField("Season", IntegerType()),
        StructField("EntryID", LongType()),
        StructField("Scored", LongType()),
        StructField("LogLoss", DoubleType()),
        StructField("Place", IntegerType()),
    ]
)
LEADERBOARD_KEY = ["Division", "Season", "EntryID"]


def start_leaderboard_stream(
    deliveries: DataFrame,
    teams: DataFrame,
    outside: DataFrame,
    matchups: DataFrame,
    games_table: str,
    board_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the forecaster leaderboard current as tournament results stream in.

    After each batch of games is merged, the leaderboard of every season that
    batch touched is recomputed from the current games and written as that
    batch's changes. The forecasts do not change meanwhile, so they are
    prepared once, in a folder per season.
    """

    @cache
    def known() -> DataFrame:
        prepared = forecasts.forecasts_by_division(outside, matchups)
        return write_table(prepared, scratch_path(outside.sparkSession, "known-forecasts"), ["Season"])

    def refresh(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        seasons = [r.Season for r in changed.select("Season").distinct().collect()]
        games = read_games(spark, games_table, changed.select("Season"))
        forecast = known().filter(F.col("Season").isin(seasons))
        board = forecasts.ranked_by_loss(forecasts.with_loss(forecast, forecasts.outcomes(games)))
        changelog.write_batch(board.select(*[f.name for f in LEADERBOARD_SCHEMA.fields]), board_table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            changelog.compact(spark, board_table, LEADERBOARD_SCHEMA, LEADERBOARD_KEY, [changelog.BATCH_COLUMN])

    return start_games_stream(deliveries, teams, games_table, checkpoint, after_batch=refresh, available_now=available_now)


def read_leaderboard(spark: SparkSession, table: str) -> DataFrame:
    rows = changelog.read_all(spark, table, LEADERBOARD_SCHEMA)
    return changelog.current(rows, LEADERBOARD_KEY, [changelog.BATCH_COLUMN])
