"""Validation and deduplication of delivered game results.

Results arrive with exact repeats, late rows, earlier wrong versions of a
game and invalid rows. A game is identified by division, season, day and its
two teams in either order; the current version of a game is its valid row
with the latest ``UpdatedAt``.

The current version is picked with one grouped ``max`` over a struct that
leads with ``UpdatedAt``. That aggregation combines map-side, so a game
delivered many times (or a third of all rows being copies of one row) never
piles up in one task, and there is exactly one shuffle, on the game key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME_KEY = ["Division", "Season", "DayNum", "TeamLo", "TeamHi"]
RESULT_COLUMNS = ["Division", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT", "UpdatedAt"]
REQUIRED = ["Season", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore"]

# Reasons a delivered result row is set aside, in the order they are tested.
REASONS = ["null_field", "score_order", "same_team", "unknown_team"]


def with_game_key(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "least(WTeamID, LTeamID) AS TeamLo", "greatest(WTeamID, LTeamID) AS TeamHi")


REASON_SQL = (
    "CASE WHEN " + " OR ".join(f"{c} IS NULL" for c in REQUIRED) + " THEN 'null_field' "
    "WHEN WScore <= LScore THEN 'score_order' "
    "WHEN WTeamID = LTeamID THEN 'same_team' "
    "WHEN _w_known IS NULL OR _l_known IS NULL THEN 'unknown_team' END"
)


def validate_results(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``Reason``: why a row is invalid, or NULL for a valid row.

    Both teams must have a teams row of the row's division. The teams table
    (unique per TeamID) joins twice as a lookup; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    winners = teams.selectExpr("Division AS _wd", "TeamID AS _wt", "true AS _w_known")
    losers = teams.selectExpr("Division AS _ld", "TeamID AS _lt", "true AS _l_known")
    joined = results.join(winners, F.expr("Division = _wd AND WTeamID = _wt"), "left").join(
        losers, F.expr("Division = _ld AND LTeamID = _lt"), "left"
    )
    return joined.selectExpr(*[f"`{c}`" for c in results.columns], f"{REASON_SQL} AS Reason")


def dealt_by_game(valid: DataFrame) -> DataFrame:
    """The rows with their game key, all those of a game in one task.

    Picking a version sorts a task's rows. Where they are read, those are as
    many as a file holds; dealt out, they are an even share of all rows.
    """
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_game_key(valid).repartition(tasks, *GAME_KEY)


def latest_versions(valid: DataFrame, columns: list[str], deal: bool = False) -> DataFrame:
    """One row per game: the valid row with the greatest UpdatedAt.

    Ties on UpdatedAt go to the greatest row by the remaining columns, so the
    pick is deterministic. The result keeps ``columns`` unchanged. ``deal``
    bounds the memory of tasks that read large files, for tables in which no
    game is delivered very often.
    """
    latest = latest_by_game(valid, columns, "_v", deal)
    return latest.selectExpr(*[f"`{c}`" if c in GAME_KEY else f"_v.`{c}` AS `{c}`" for c in columns])


def latest_by_game(valid: DataFrame, columns: list[str], name: str, deal: bool = False) -> DataFrame:
    """The game key, and a struct ``name`` of the other ``columns`` in the version that ``latest_versions`` picks."""
    others = [c for c in columns if c not in GAME_KEY and c != "UpdatedAt"]
    version = ", ".join(f"`{c}`" for c in ["UpdatedAt", *others])
    keyed = dealt_by_game(valid) if deal else with_game_key(valid)
    return keyed.groupBy(*GAME_KEY).agg(F.expr(f"max(struct({version})) AS {name}"))


def clean_results(results: DataFrame, teams: DataFrame, columns: list[str] | None = None, deal: bool = False) -> DataFrame:
    """Current version of every game among the valid rows of a results table; see ``latest_versions`` for ``deal``."""
    columns = columns or results.columns
    valid = validate_results(results, teams).filter(F.col("Reason").isNull())
    return latest_versions(valid, columns, deal)


def quarantine(results: DataFrame, teams: DataFrame, source: str) -> DataFrame:
    """Every invalid row of one results table, repeats kept, with its reason."""
    return rejected(validate_results(results, teams), source)


def rejected(checked: DataFrame, source: str) -> DataFrame:
    """The invalid rows among validated ones, with the name of their table."""
    return checked.filter(F.col("Reason").isNotNull()).select(
        F.lit(source).alias("Source"),
        "Division", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "UpdatedAt", "Reason",
    )


def load_counts(checked: DataFrame) -> DataFrame:
    """Rows read, invalid rows and games kept per division of validated rows, in one pass."""
    invalid = F.count("Reason")
    games = with_game_key(checked).groupBy(*GAME_KEY).agg(F.count(F.lit(1)).alias("n"), invalid.alias("invalid"))
    return games.groupBy("Division").agg(
        F.sum("n").alias("RowsRead"), F.sum("invalid").alias("RowsInvalid"),
        F.count(F.when(F.col("n") > F.col("invalid"), F.lit(1))).alias("RowsKept"),
    )


def quarantine_all(named_results: dict[str, DataFrame], teams: DataFrame) -> DataFrame:
    out = None
    for source, df in named_results.items():
        q = quarantine(df, teams, source)
        out = q if out is None else out.unionByName(q)
    return out


def corrected_games(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Games delivered in two or more distinct valid versions, with first and final scores."""
    valid = validate_results(results, teams).filter(F.col("Reason").isNull()).drop("Reason")
    distinct_rows = with_game_key(valid.dropDuplicates())
    version = F.struct("UpdatedAt", "WTeamID", "WScore", "LScore")
    per_game = distinct_rows.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("Versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_final"),
    )
    return per_game.filter(F.col("Versions") >= 2).select(
        "Division", "Season", "DayNum", "TeamLo", "TeamHi", "Versions",
        F.col("_first.WTeamID").alias("FirstWTeamID"),
        F.col("_first.WScore").alias("FirstWScore"),
        F.col("_first.LScore").alias("FirstLScore"),
        F.col("_final.WTeamID").alias("FinalWTeamID"),
        F.col("_final.WScore").alias("FinalWScore"),
        F.col("_final.LScore").alias("FinalLScore"),
        F.col("_first.UpdatedAt").alias("FirstAt"),
        F.col("_final.UpdatedAt").alias("FinalAt"),
    )


def late_results(games: DataFrame, seasons: DataFrame, min_days: int = 3) -> DataFrame:
    """Clean games whose current version came at least ``min_days`` whole days after the game.

    The game's date is its season's DayZero, taken as UTC midnight, plus
    DayNum days. Games of a season without a seasons row are left out.
    """
    day_zero = seasons.select("Division", "Season", F.to_date("DayZero").alias("_day0")).dropDuplicates(
        ["Division", "Season"]
    )
    micros_per_day = 86_400 * 1_000_000
    out = games.join(day_zero, ["Division", "Season"], "inner").withColumn(
        "GameDate", F.date_add("_day0", F.col("DayNum"))
    )
    game_micros = F.unix_date("GameDate").cast("bigint") * F.lit(micros_per_day)
    late = F.floor((F.unix_micros("UpdatedAt") - game_micros) / F.lit(micros_per_day)).cast("int")
    return (
        out.withColumn("LateDays", late)
        .filter(F.col("LateDays") >= min_days)
        .select("Division", "Season", "DayNum", "WTeamID", "LTeamID", "GameDate", "UpdatedAt", "LateDays")
    )


def sql_with(ctes: dict[str, str], body: str) -> str:
    """Compose SQL: named common table expressions, then a body that may have its own."""
    head = ",\n".join(f"{name} AS (\n{text}\n)" for name, text in ctes.items())
    return f"WITH {head}\nSELECT * FROM (\n{body}\n) AS q"


def clean_results_sql(table: str, columns: list[str]) -> str:
    """Oracle SQL (DuckDB) for the current valid version of every game of ``table``."""
    others = [c for c in columns if c not in ("Division", "Season", "DayNum", "UpdatedAt")]
    order = ", ".join(["UpdatedAt DESC NULLS LAST"] + [f'"{c}" DESC NULLS LAST' for c in others])
    cols = ", ".join(f'r."{c}"' for c in columns)
    return f"""
SELECT {", ".join(f'"{c}"' for c in columns)} FROM (
  SELECT {cols}, row_number() OVER (
    PARTITION BY r.Division, r.Season, r.DayNum, least(r.WTeamID, r.LTeamID), greatest(r.WTeamID, r.LTeamID)
    ORDER BY {order}) AS rn
  FROM {table} r
  WHERE r.Season IS NOT NULL AND r.DayNum IS NOT NULL AND r.WTeamID IS NOT NULL AND r.LTeamID IS NOT NULL
    AND r.WScore IS NOT NULL AND r.LScore IS NOT NULL AND r.WScore > r.LScore AND r.WTeamID <> r.LTeamID
    AND EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.WTeamID)
    AND EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.LTeamID)
) WHERE rn = 1
"""


def quarantine_sql(table: str) -> str:
    """Oracle SQL (DuckDB) for the invalid rows of one results table."""
    return f"""
SELECT '{table}' AS Source, Division, Season, DayNum, WTeamID, WScore, LTeamID, LScore, UpdatedAt, Reason FROM (
  SELECT r.*, CASE
    WHEN r.Season IS NULL OR r.DayNum IS NULL OR r.WTeamID IS NULL OR r.LTeamID IS NULL
         OR r.WScore IS NULL OR r.LScore IS NULL THEN 'null_field'
    WHEN r.WScore <= r.LScore THEN 'score_order'
    WHEN r.WTeamID = r.LTeamID THEN 'same_team'
    WHEN NOT EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.WTeamID)
      OR NOT EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.LTeamID)
      THEN 'unknown_team'
  END AS Reason
  FROM {table} r
) WHERE Reason IS NOT NULL
"""


# Oracle SQL (DuckDB) for the clean tables and the quarantine.
CLEAN_SEASON_RESULTS_SQL = clean_results_sql("season_results", RESULT_COLUMNS)
CLEAN_TOURNEY_RESULTS_SQL = clean_results_sql("tourney_results", RESULT_COLUMNS)
QUARANTINE_SQL = "\nUNION ALL\n".join(
    quarantine_sql(t) for t in ("season_results", "season_box", "tourney_results")
)

CORRECTED_GAMES_SQL = sql_with(
    {
        "valid": f"""
SELECT DISTINCT r.* FROM season_results r
WHERE r.Season IS NOT NULL AND r.DayNum IS NOT NULL AND r.WTeamID IS NOT NULL AND r.LTeamID IS NOT NULL
  AND r.WScore IS NOT NULL AND r.LScore IS NOT NULL AND r.WScore > r.LScore AND r.WTeamID <> r.LTeamID
  AND EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.WTeamID)
  AND EXISTS (SELECT 1 FROM teams t WHERE t.Division = r.Division AND t.TeamID = r.LTeamID)
"""
    },
    """
SELECT Division, Season, DayNum, least(WTeamID, LTeamID) AS TeamLo, greatest(WTeamID, LTeamID) AS TeamHi,
       count(*) AS Versions,
       arg_min(WTeamID, UpdatedAt) AS FirstWTeamID, arg_min(WScore, UpdatedAt) AS FirstWScore,
       arg_min(LScore, UpdatedAt) AS FirstLScore,
       arg_max(WTeamID, UpdatedAt) AS FinalWTeamID, arg_max(WScore, UpdatedAt) AS FinalWScore,
       arg_max(LScore, UpdatedAt) AS FinalLScore,
       min(UpdatedAt) AS FirstAt, max(UpdatedAt) AS FinalAt
FROM valid GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
""",
)

LATE_RESULTS_SQL = sql_with(
    {"clean_games": CLEAN_SEASON_RESULTS_SQL},
    """
SELECT g.Division, g.Season, g.DayNum, g.WTeamID, g.LTeamID,
       CAST(CAST(s.DayZero AS DATE) + g.DayNum AS DATE) AS GameDate, g.UpdatedAt,
       CAST(floor((epoch_us(g.UpdatedAt) - (CAST(CAST(s.DayZero AS DATE) - DATE '1970-01-01' AS BIGINT) + g.DayNum)
             * 86400000000) / 86400000000) AS INTEGER) AS LateDays
FROM clean_games g JOIN (SELECT DISTINCT Division, Season, DayZero FROM seasons) s
  ON g.Division = s.Division AND g.Season = s.Season
WHERE floor((epoch_us(g.UpdatedAt) - (CAST(CAST(s.DayZero AS DATE) - DATE '1970-01-01' AS BIGINT) + g.DayNum)
             * 86400000000) / 86400000000) >= 3
""",
)
