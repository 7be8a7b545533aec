"""Tournament seeds and what they say about tournament games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import SEED_PATTERN, fail_unless, key_text, matchup_id, normalized_seed, seed_line
from bracketry.operators.records import TEAM_SEASON, team_game_log

# Problems a team's tournament results can show, as reported.
CONSISTENCY_PROBLEMS = ["unseeded", "lost_twice", "played_after_loss"]


def clean_tourney_seeds(seeds: DataFrame) -> DataFrame:
    """One normalized seed per team-season with its region, seed line and play-in letter.

    Fails, naming the key, on a team with two different normalized seeds in
    a season or on a seed that does not match the pattern.
    """
    grouped = (
        seeds.withColumn("Seed", normalized_seed("Seed"))
        .groupBy(*TEAM_SEASON)
        .agg(F.min("Seed").alias("Seed"), F.max("Seed").alias("_hi"))
    )
    checked = fail_unless(
        grouped,
        F.col("Seed") == F.col("_hi"),
        F.concat(F.lit("two different seeds for "), key_text(*TEAM_SEASON)),
    )
    checked = fail_unless(
        checked,
        F.col("Seed").rlike(SEED_PATTERN),
        F.concat(F.lit("malformed seed '"), F.col("Seed"), F.lit("' for "), key_text(*TEAM_SEASON)),
    )
    play_in = F.substring("Seed", 4, 1)
    return checked.select(
        *TEAM_SEASON,
        "Seed",
        F.substring("Seed", 1, 1).alias("Region"),
        seed_line("Seed").alias("SeedLine"),
        F.when(play_in != "", play_in).alias("PlayIn"),
    )


def tourney_wins(clean_seeds: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Tournament games played and won by every seeded team-season (0 and 0 without games)."""
    played = (
        team_game_log(tourney_games)
        .groupBy(*TEAM_SEASON)
        .agg(F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("Won"), F.lit(1))).alias("Wins"))
    )
    return clean_seeds.join(played, TEAM_SEASON, "left").select(
        *TEAM_SEASON,
        "Seed",
        "SeedLine",
        F.coalesce("Games", F.lit(0)).cast("bigint").alias("Games"),
        F.coalesce("Wins", F.lit(0)).cast("bigint").alias("Wins"),
    )


def seeded_games(tourney_games: DataFrame, clean_seeds: DataFrame) -> DataFrame:
    """Tournament games with both teams' seed lines; games with an unseeded team drop out."""
    w = clean_seeds.select("Division", "Season", F.col("TeamID").alias("WTeamID"), F.col("SeedLine").alias("WSeedLine"))
    l = clean_seeds.select("Division", "Season", F.col("TeamID").alias("LTeamID"), F.col("SeedLine").alias("LSeedLine"))
    return tourney_games.join(w, ["Division", "Season", "WTeamID"], "inner").join(l, ["Division", "Season", "LTeamID"], "inner")


def seed_matchup_history(tourney_games: DataFrame, clean_seeds: DataFrame) -> DataFrame:
    """Win rate of the better seed line for each pairing of different seed lines, by gender."""
    g = seeded_games(tourney_games, clean_seeds).filter(F.col("WSeedLine") != F.col("LSeedLine"))
    return (
        g.groupBy(
            F.substring("Division", 1, 1).alias("Gender"),
            F.least("WSeedLine", "LSeedLine").alias("StrongLine"),
            F.greatest("WSeedLine", "LSeedLine").alias("WeakLine"),
        )
        .agg(
            F.count(F.lit(1)).alias("Games"),
            F.count(F.when(F.col("WSeedLine") < F.col("LSeedLine"), F.lit(1))).alias("StrongWins"),
        )
        .withColumn("StrongWinRate", F.col("StrongWins") / F.col("Games"))
    )


def upset_games(tourney_games: DataFrame, clean_seeds: DataFrame, gap: int = 5) -> DataFrame:
    """Tournament games whose winner's seed line exceeds the loser's by at least ``gap``."""
    g = seeded_games(tourney_games, clean_seeds)
    return g.filter(F.col("WSeedLine") - F.col("LSeedLine") >= gap).select(
        "Division", "Season", "DayNum", "WTeamID", "WSeedLine", "LTeamID", "LSeedLine",
        (F.col("WScore") - F.col("LScore")).alias("Margin"),
    )


def tourney_consistency(tourney_games: DataFrame, clean_seeds: DataFrame) -> DataFrame:
    """Teams whose tournament results break single elimination among seeded teams.

    'unseeded': played without a seed; 'lost_twice': more than one loss;
    'played_after_loss': a game on a later day than its (first) loss.
    """
    per_team = (
        team_game_log(tourney_games)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count(F.when(~F.col("Won"), F.lit(1))).alias("_losses"),
            F.min(F.when(~F.col("Won"), F.col("DayNum"))).alias("_first_loss"),
            F.max("DayNum").alias("_last_game"),
        )
    )
    seeded = clean_seeds.select(*TEAM_SEASON, F.lit(True).alias("_seeded"))
    t = per_team.join(seeded, TEAM_SEASON, "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_seeded").isNull(), F.lit("unseeded")),
            F.when(F.col("_losses") > 1, F.lit("lost_twice")),
            F.when(F.col("_last_game") > F.col("_first_loss"), F.lit("played_after_loss")),
        )
    )
    return t.select(*TEAM_SEASON, F.explode(problems).alias("Problem"))


def all_matchups(clean_seeds: DataFrame) -> DataFrame:
    """Every pair of seeded teams of a season, as prediction IDs.

    The output is the pairs themselves: n(n-1)/2 rows for n seeded teams, and
    a bracket bounds n (68 at most in the largest format).
    """
    a = clean_seeds.select("Division", "Season", F.col("TeamID").alias("t1_id"))
    b = clean_seeds.select("Division", "Season", F.col("TeamID").alias("t2_id"))
    pairs = a.join(b, ["Division", "Season"], "inner").filter(F.col("t1_id") < F.col("t2_id"))
    return pairs.select("Division", "Season", matchup_id("Season", "t1_id", "t2_id").alias("ID"), "t1_id", "t2_id")


def _norm_seed_sql(col: str) -> str:
    return f"upper(substr(trim({col}), 1, 3)) || lower(substr(trim({col}), 4))"


# Oracle SQL (DuckDB) over the raw tables for the seed queries.
CLEAN_TOURNEY_SEEDS_SQL = f"""
SELECT Division, Season, TeamID, Seed, substr(Seed, 1, 1) AS Region,
       CAST(substr(Seed, 2, 2) AS INTEGER) AS SeedLine, nullif(substr(Seed, 4, 1), '') AS PlayIn
FROM (SELECT DISTINCT Division, Season, TeamID, {_norm_seed_sql("Seed")} AS Seed FROM tourney_seeds)
"""


def _with_seeds_and_games(body: str) -> str:
    from bracketry.operators.cleaning import CLEAN_TOURNEY_RESULTS_SQL, sql_with

    return sql_with({"seeds": CLEAN_TOURNEY_SEEDS_SQL, "games": CLEAN_TOURNEY_RESULTS_SQL}, body)


TOURNEY_WINS_SQL = _with_seeds_and_games("""
SELECT s.Division, s.Season, s.TeamID, s.Seed, s.SeedLine,
       (SELECT count(*) FROM games g WHERE g.Division = s.Division AND g.Season = s.Season
          AND (g.WTeamID = s.TeamID OR g.LTeamID = s.TeamID)) AS Games,
       (SELECT count(*) FROM games g WHERE g.Division = s.Division AND g.Season = s.Season
          AND g.WTeamID = s.TeamID) AS Wins
FROM seeds s
""")

_SEEDED_GAMES = """
SELECT g.*, w.SeedLine AS WSeedLine, l.SeedLine AS LSeedLine FROM games g
JOIN seeds w ON w.Division = g.Division AND w.Season = g.Season AND w.TeamID = g.WTeamID
JOIN seeds l ON l.Division = g.Division AND l.Season = g.Season AND l.TeamID = g.LTeamID
"""

SEED_MATCHUP_HISTORY_SQL = _with_seeds_and_games(f"""
SELECT substr(Division, 1, 1) AS Gender, least(WSeedLine, LSeedLine) AS StrongLine,
       greatest(WSeedLine, LSeedLine) AS WeakLine, count(*) AS Games,
       count(*) FILTER (WHERE WSeedLine < LSeedLine) AS StrongWins,
       CAST(count(*) FILTER (WHERE WSeedLine < LSeedLine) AS DOUBLE) / count(*) AS StrongWinRate
FROM ({_SEEDED_GAMES}) sg WHERE WSeedLine <> LSeedLine GROUP BY 1, 2, 3
""")

UPSET_GAMES_SQL = _with_seeds_and_games(f"""
SELECT Division, Season, DayNum, WTeamID, WSeedLine, LTeamID, LSeedLine, WScore - LScore AS Margin
FROM ({_SEEDED_GAMES}) sg WHERE WSeedLine - LSeedLine >= 5
""")

ALL_MATCHUPS_SQL = f"""
SELECT a.Division, a.Season, a.Season || '_' || a.TeamID || '_' || b.TeamID AS ID, a.TeamID AS t1_id, b.TeamID AS t2_id
FROM ({CLEAN_TOURNEY_SEEDS_SQL}) a JOIN ({CLEAN_TOURNEY_SEEDS_SQL}) b
  ON a.Division = b.Division AND a.Season = b.Season AND a.TeamID < b.TeamID
"""

TOURNEY_CONSISTENCY_SQL = _with_seeds_and_games("""
WITH log AS (
  SELECT Division, Season, DayNum, WTeamID AS TeamID, true AS Won FROM games
  UNION ALL SELECT Division, Season, DayNum, LTeamID, false FROM games
), per AS (
  SELECT Division, Season, TeamID, count(*) FILTER (WHERE NOT Won) AS losses,
         min(DayNum) FILTER (WHERE NOT Won) AS first_loss, max(DayNum) AS last_game
  FROM log GROUP BY ALL
)
SELECT p.Division, p.Season, p.TeamID, 'unseeded' AS Problem FROM per p
  WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.Division = p.Division AND s.Season = p.Season AND s.TeamID = p.TeamID)
UNION ALL SELECT Division, Season, TeamID, 'lost_twice' FROM per WHERE losses > 1
UNION ALL SELECT Division, Season, TeamID, 'played_after_loss' FROM per WHERE last_game > first_loss
""")
