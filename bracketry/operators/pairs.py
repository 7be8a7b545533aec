"""Pairs of teams: mirrored tournament games, matchup IDs, and their feature frames.

Training and scoring share one shape: a list of (Division, Season, team 1,
team 2) joined to the team profile twice. The training frame joins the
profile once per game (winner and loser) and emits both mirrored rows from
that single joined row, so its joins see half the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless_all, split_matchup_id
from bracketry.operators.metrics import METRICS13

# The twelve box-score measures that become pair differences (all but TShootingPct).
METRICS12 = [m for m in METRICS13 if m != "TShootingPct"]
DIFF12 = ["d" + m for m in METRICS12]

# Differences of profile columns shared by both modes: (feature, profile column).
PROFILE_DIFFS = [("dseed", "SeedLine"), ("dWavg", "WinRatio"), ("dmargin", "GapAvg"), ("dkpom", "FinalRank")]
FEATURES = DIFF12 + [f for f, _ in PROFILE_DIFFS]

# Training seasons: strictly after this season, per gender letter of the division.
FIRST_SEASON_AFTER = {"M": 2002, "W": 2010}
# Phase 1 trains strictly before this season; phase 2 on every season.
PHASE1_BEFORE = 2016

# Features that only some divisions' models use, as a condition on the division.
USED_WHEN = {"dkpom": "startswith(upper(Division), 'M')"}

MIRROR_MODES = ("reference", "symmetric")


def is_mens(division: str) -> bool:
    return division.upper().startswith("M")


def model_features(division: str) -> list[str]:
    """Model features of a division: dkpom only for men's divisions."""
    return FEATURES if is_mens(division) else [f for f in FEATURES if f != "dkpom"]


def mirror_games(games: DataFrame) -> DataFrame:
    """Two labelled rows per game: (winner, loser, 1) and (loser, winner, 0)."""
    one = F.struct(F.col("WTeamID").alias("TeamID_1"), F.col("LTeamID").alias("TeamID_2"), F.lit(1).alias("Result"))
    zero = F.struct(F.col("LTeamID").alias("TeamID_1"), F.col("WTeamID").alias("TeamID_2"), F.lit(0).alias("Result"))
    return games.select("Division", "Season", F.inline(F.array(one, zero)))


def matchup_pairs(matchups: DataFrame) -> DataFrame:
    """Season and both team IDs of every matchup ID."""
    return matchups.select("ID", "Stage", "Division", *split_matchup_id("ID"))


def training_season_filter(phase: int) -> F.Column:
    floor = F.when(F.col("Division").startswith("M"), F.lit(FIRST_SEASON_AFTER["M"])).otherwise(
        F.lit(FIRST_SEASON_AFTER["W"])
    )
    keep = F.col("Season") > floor
    if phase == 1:
        keep = keep & (F.col("Season") < PHASE1_BEFORE)
    return keep


def _side(profile: DataFrame, tag: str, team_col: str) -> DataFrame:
    cols = [f"`{c}` AS {tag}_{c}" for c in profile.columns if c not in ("Division", "Season", "TeamID")]
    return profile.selectExpr("Division", "Season", f"TeamID AS {team_col}", *cols)


def _require_profile(df: DataFrame, tags: tuple[str, str], teams: tuple[str, str]) -> DataFrame:
    """Fail on a team without a seed, or a men's season without a last ranking day."""
    where = "' in ', Division, ' ', CAST(Season AS STRING)"
    checks = [
        (f"{tag}_SeedLine IS NOT NULL", f"concat('no seed for team ', CAST({team} AS STRING), {where})")
        for tag, team in zip(tags, teams)
    ]
    checks.append(
        (f"NOT startswith(Division, 'M') OR {tags[0]}_MaxWeek IS NOT NULL",
         f"concat('no rankings for men''s season', {where})")
    )
    return fail_unless_all(df, checks)


def _diff_sql(a: str, b: str, col: str) -> str:
    """Difference of two profile values; unknown (NULL) between two infinities of one sign."""
    return f"nanvl(CAST({a}_{col} AS DOUBLE) - CAST({b}_{col} AS DOUBLE), CAST(NULL AS DOUBLE))"


def training_frame(tourney_games: DataFrame, profile: DataFrame, phase: int, mirror: str = "reference") -> DataFrame:
    """Two labelled feature rows per tournament game of the training seasons, for every division.

    ``mirror='reference'`` keeps the twelve box-score differences as winner
    minus loser in both rows of a game; ``'symmetric'`` flips them with the
    teams like every other feature.
    """
    if mirror not in MIRROR_MODES:
        raise ValueError(f"mirror must be one of {MIRROR_MODES}")
    games = tourney_games.filter(training_season_filter(phase)).select("Division", "Season", "WTeamID", "LTeamID")
    joined = games.join(_side(profile, "w", "WTeamID"), ["Division", "Season", "WTeamID"], "left").join(
        _side(profile, "l", "LTeamID"), ["Division", "Season", "LTeamID"], "left"
    )
    joined = _require_profile(joined, ("w", "l"), ("WTeamID", "LTeamID"))
    wl = {f"d{m}": _diff_sql("w", "l", m) for m in METRICS12}
    wl.update({f: _diff_sql("w", "l", c) for f, c in PROFILE_DIFFS})
    joined = joined.selectExpr("Division", "Season", "WTeamID", "LTeamID", *[f"{v} AS _{k}" for k, v in wl.items()])

    def row(t1: str, t2: str, result: int) -> str:
        fields = [f"'TeamID_1', {t1}", f"'TeamID_2', {t2}", f"'Result', {result}"]
        for f in FEATURES:
            flip = result == 0 and (f not in DIFF12 or mirror == "symmetric")
            fields.append(f"'{f}', {'-' if flip else ''}_{f}")
        return "named_struct(" + ", ".join(fields) + ")"

    return joined.selectExpr(
        "Division", "Season", f"inline(array({row('WTeamID', 'LTeamID', 1)}, {row('LTeamID', 'WTeamID', 0)}))"
    )


def scoring_frame(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Team 1 minus team 2 features for every matchup pair (ID, Division, Season, t1_id, t2_id)."""
    joined = pairs.join(_side(profile, "a", "t1_id"), ["Division", "Season", "t1_id"], "left").join(
        _side(profile, "b", "t2_id"), ["Division", "Season", "t2_id"], "left"
    )
    joined = _require_profile(joined, ("a", "b"), ("t1_id", "t2_id"))
    feats = {f"d{m}": _diff_sql("a", "b", m) for m in METRICS12}
    feats.update({f: _diff_sql("a", "b", c) for f, c in PROFILE_DIFFS})
    extra = [f"`{c}`" for c in pairs.columns if c not in ("ID", "Division", "Season", "t1_id", "t2_id")]
    return joined.selectExpr(
        "ID", "Division", "Season", "t1_id", "t2_id", *[f"{v} AS {k}" for k, v in feats.items()], *extra
    )


def baseline_columns(pairs: DataFrame, profile: DataFrame, t1: str, t2: str) -> DataFrame:
    """Season, both final ranks and both seed lines of each pair: the unscaled baseline features."""
    a = profile.select("Division", "Season", F.col("TeamID").alias(t1), F.col("FinalRank").alias("t1_kpom"), F.col("SeedLine").alias("t1_seed"), F.col("MaxWeek").alias("_mw"))
    b = profile.select("Division", "Season", F.col("TeamID").alias(t2), F.col("FinalRank").alias("t2_kpom"), F.col("SeedLine").alias("t2_seed"))
    joined = pairs.join(a, ["Division", "Season", t1], "left").join(b, ["Division", "Season", t2], "left")
    return joined.drop("_mw")


BASELINE5 = ["Season", "t1_kpom", "t2_kpom", "t1_seed", "t2_seed"]


def baseline_features(division: str) -> list[str]:
    """Baseline features: women's divisions leave out the two ranks."""
    return BASELINE5 if is_mens(division) else ["Season", "t1_seed", "t2_seed"]


def feature_gaps(frame: DataFrame, features: list[str], name: str) -> DataFrame:
    """NULL and infinite counts per feature of one frame, in one pass."""
    aggs = []
    for f in features:
        aggs.append(F.count(F.when(F.col(f).isNull(), F.lit(1))).alias("n_" + f))
        aggs.append(F.count(F.when(F.abs(F.col(f)) == float("inf"), F.lit(1))).alias("i_" + f))
    counted = frame.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(f).alias("Feature"), F.col("n_" + f).alias("NullRows"), F.col("i_" + f).alias("InfRows"))
                for f in features
            ]
        )
    )
    return counted.select(F.lit(name).alias("Frame"), stacked)


def _mirror_sql() -> str:
    from bracketry.operators.cleaning import CLEAN_TOURNEY_RESULTS_SQL, sql_with

    return sql_with(
        {"games": CLEAN_TOURNEY_RESULTS_SQL},
        """
SELECT Division, Season, WTeamID AS TeamID_1, LTeamID AS TeamID_2, 1 AS Result FROM games
UNION ALL
SELECT Division, Season, LTeamID, WTeamID, 0 FROM games
""",
    )


# Oracle SQL (DuckDB) over the raw tables for the pair queries.
MIRROR_GAMES_SQL = _mirror_sql()

MATCHUP_PAIRS_SQL = """
SELECT ID, Stage, Division, CAST(split_part(ID, '_', 1) AS INTEGER) AS Season,
       CAST(split_part(ID, '_', 2) AS BIGINT) AS t1_id, CAST(split_part(ID, '_', 3) AS BIGINT) AS t2_id
FROM matchups
"""
