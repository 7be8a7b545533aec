"""Outside forecasts: outcomes, log loss, leaderboards, clipping, overrides and ensembles.

A forecast is a probability that the first team of a matchup ID
``Season_TeamA_TeamB`` wins. Outcomes come from the clean tournament games;
an ID without a played game is not scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.functions.columns import clip_probability, fail_unless, key_text, log_loss_term, split_matchup_id

# Default confidence limit of a clipped forecast.
DEFAULT_LIMIT = 0.98
# Default hand-set rule: seed line 1 against seed line 16 gets probability 1.
DEFAULT_RULES = ((1, 16, 1.0),)
HISTOGRAM_BINS = 10
CALIBRATION_BANDS = 10


def unique_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (EntryID, ID): exact repeats count once, NULL Preds give way to a value.

    Fails, naming the key, when one key carries two different non-NULL Preds.
    """
    grouped = forecasts.groupBy("EntryID", "ID").agg(F.min("Pred").alias("Pred"), F.max("Pred").alias("_hi"))
    checked = fail_unless(
        grouped,
        F.col("Pred").isNull() | (F.col("Pred") == F.col("_hi")),
        F.concat(F.lit("two different forecasts for "), key_text("EntryID", "ID")),
    )
    return checked.select("EntryID", "ID", "Pred")


def outcomes(tourney_games: DataFrame) -> DataFrame:
    """y per (Season, t1_id, t2_id) in both orders: 1 when t1 won, 0 when t2 won.

    Should a pair meet twice in one tournament, the later game decides.
    """
    both = tourney_games.select(
        "Season",
        "DayNum",
        F.inline(
            F.array(
                F.struct(F.col("WTeamID").alias("t1_id"), F.col("LTeamID").alias("t2_id"), F.lit(1).alias("y")),
                F.struct(F.col("LTeamID").alias("t1_id"), F.col("WTeamID").alias("t2_id"), F.lit(0).alias("y")),
            )
        ),
    )
    return both.groupBy("Season", "t1_id", "t2_id").agg(F.max_by("y", "DayNum").alias("y"))


def played(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Unique forecasts of played IDs with their outcome y and loss (NULL where Pred is NULL)."""
    return with_loss(forecasts.select("EntryID", "ID", "Pred", *split_matchup_id("ID")), results)


def with_loss(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Forecasts with the parts of their ID, of played IDs only, with outcome y and loss."""
    return forecasts.join(results, ["Season", "t1_id", "t2_id"], "inner").withColumn(
        "loss", F.when(F.col("Pred").isNotNull(), log_loss_term("y", "Pred"))
    )


def score_forecasts(forecasts: DataFrame, results: DataFrame, matchups: DataFrame) -> DataFrame:
    """Scored IDs, missing played IDs and mean log loss of every forecaster."""
    fc = unique_forecasts(forecasts)
    scored = played(fc, results)
    ids = matchups.select("ID", "Division")
    per_entry = scored.groupBy("EntryID").agg(
        F.count("Pred").alias("Scored"), F.avg("loss").alias("LogLoss")
    )
    # Played IDs of each division, and the divisions each entry forecast.
    played_ids = ids.select("ID", "Division", *split_matchup_id("ID")).join(results, ["Season", "t1_id", "t2_id"], "left_semi")
    per_division = played_ids.groupBy("Division").agg(F.count(F.lit(1)).alias("_played"))
    entry_divisions = fc.join(ids, "ID", "inner").select("EntryID", "Division").distinct()
    expected = entry_divisions.join(per_division, "Division", "left").groupBy("EntryID").agg(
        F.sum(F.coalesce("_played", F.lit(0))).alias("_expected")
    )
    covered = (
        scored.filter(F.col("Pred").isNotNull())
        .join(ids, "ID", "inner")
        .groupBy("EntryID")
        .agg(F.count(F.lit(1)).alias("_covered"))
    )
    entries = fc.select("EntryID").distinct()
    return (
        entries.join(per_entry, "EntryID", "left")
        .join(expected, "EntryID", "left")
        .join(covered, "EntryID", "left")
        .select(
            "EntryID",
            F.coalesce("Scored", F.lit(0)).cast("bigint").alias("Scored"),
            (F.coalesce("_expected", F.lit(0)) - F.coalesce("_covered", F.lit(0))).cast("bigint").alias("Missing"),
            "LogLoss",
        )
    )


def forecast_leaderboard(forecasts: DataFrame, results: DataFrame, matchups: DataFrame) -> DataFrame:
    """Log loss and place of every forecaster per division and season."""
    scored = played(unique_forecasts(forecasts), results).filter(F.col("Pred").isNotNull())
    return ranked_by_loss(scored.join(matchups.select("ID", "Division"), "ID", "inner"))


def forecasts_by_division(forecasts: DataFrame, matchups: DataFrame) -> DataFrame:
    """Unique forecasts that have a Pred, with their division and the parts of their ID: the leaderboard's input before any game."""
    known = unique_forecasts(forecasts).filter(F.col("Pred").isNotNull()).select("EntryID", "ID", "Pred", *split_matchup_id("ID"))
    return known.join(matchups.select("ID", "Division"), "ID", "inner").drop("ID")


def ranked_by_loss(scored: DataFrame) -> DataFrame:
    """Mean loss and place of every forecaster per division and season of scored forecasts."""
    per_entry = scored.groupBy("Division", "Season", "EntryID").agg(
        F.count(F.lit(1)).alias("Scored"), F.avg("loss").alias("LogLoss")
    )
    place = F.rank().over(Window.partitionBy("Division", "Season").orderBy("LogLoss"))
    return per_entry.withColumn("Place", place.cast("int"))


def clipped_forecast_loss(forecasts: DataFrame, results: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Each forecaster's log loss without and with a confidence limit."""
    scored = played(unique_forecasts(forecasts), results).filter(F.col("Pred").isNotNull())
    return scored.groupBy("EntryID").agg(
        F.avg("loss").alias("LogLoss"),
        F.avg(log_loss_term("y", clip_probability("Pred", limit))).alias("ClippedLogLoss"),
    )


def clip_predictions(forecasts: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Every forecast row bounded to [1 - limit, limit]; NULL stays NULL."""
    return forecasts.select("EntryID", "ID", clip_probability("Pred", limit).alias("Pred"))


def override_predictions(
    forecasts: DataFrame, clean_seeds: DataFrame, rules: Sequence[tuple[int, int, float]] = DEFAULT_RULES
) -> DataFrame:
    """Set Pred by hand for chosen seed-line pairings; every forecast row kept.

    A rule (strong, weak, value) applies when one team of the ID holds the
    strong line and the other the weak line: Pred becomes value when the first
    team holds the strong line, else 1 - value. The first matching rule wins.
    """
    lines = clean_seeds.select("Season", "TeamID", "SeedLine")
    a = lines.select("Season", F.col("TeamID").alias("t1_id"), F.col("SeedLine").alias("_a"))
    b = lines.select("Season", F.col("TeamID").alias("t2_id"), F.col("SeedLine").alias("_b"))
    f = forecasts.select("EntryID", "ID", "Pred", *split_matchup_id("ID"))
    joined = f.join(a, ["Season", "t1_id"], "left").join(b, ["Season", "t2_id"], "left")
    pred = None
    for strong, weak, value in rules:
        first = (F.col("_a") == strong) & (F.col("_b") == weak)
        second = (F.col("_a") == weak) & (F.col("_b") == strong)
        pred = (F.when(first, F.lit(float(value))) if pred is None else pred.when(first, F.lit(float(value))))
        pred = pred.when(second, F.lit(1.0 - float(value)))
    out = pred.otherwise(F.col("Pred")) if pred is not None else F.col("Pred")
    return joined.select("EntryID", "ID", out.alias("Pred"))


def prediction_histogram(forecasts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of each forecaster's predictions in equal-width bins from its least to greatest value.

    The last bin also holds the greatest value; when all values are equal
    they are all in bin 1. Empty bins are listed with a count of 0.
    """
    fc = unique_forecasts(forecasts).filter(F.col("Pred").isNotNull())
    bounds = fc.groupBy("EntryID").agg(F.min("Pred").alias("_lo"), F.max("Pred").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = fc.join(bounds, "EntryID", "inner").withColumn(
        "Bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("Pred") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int")
        ),
    )
    counts = binned.groupBy("EntryID", "Bin").agg(F.count(F.lit(1)).alias("_n"))
    grid = bounds.select("EntryID", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("Bin"))
    return grid.join(counts, ["EntryID", "Bin"], "left").select(
        "EntryID",
        "Bin",
        (F.col("_lo") + (F.col("Bin") - 1) * width).alias("Lo"),
        (F.col("_lo") + F.col("Bin") * width).alias("Hi"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("NumPreds"),
    )


def forecast_calibration(forecasts: DataFrame, results: DataFrame, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Forecast mean against observed win rate per probability band of every forecaster."""
    scored = played(unique_forecasts(forecasts), results).filter(F.col("Pred").isNotNull())
    band = F.least(F.floor(F.col("Pred") * bands) + 1, F.lit(bands)).cast("int")
    return scored.groupBy("EntryID", band.alias("Band")).agg(
        F.count(F.lit(1)).alias("Games"), F.avg("Pred").alias("MeanPred"), F.avg(F.col("y").cast("double")).alias("WinRate")
    )


def ensemble_forecasts(forecasts: DataFrame) -> DataFrame:
    """Mean of the non-NULL forecasts of each ID and how many entries gave one."""
    fc = unique_forecasts(forecasts).filter(F.col("Pred").isNotNull())
    return fc.groupBy("ID").agg(F.count(F.lit(1)).alias("Entries"), F.avg("Pred").alias("Pred"))


def blend(model: DataFrame, outside: DataFrame, weight: float) -> DataFrame:
    """Add ``Forecast`` and ``Blend`` to rows with ``ID`` and ``Model``: the weighted mean, or the model alone."""
    mixed = weight * F.col("Model") + (1 - weight) * F.col("Forecast")
    return model.join(outside, "ID", "left").withColumn("Blend", F.coalesce(mixed, "Model"))


def compare_losses(blended: DataFrame, played: DataFrame) -> DataFrame:
    """Mean log loss of ``Model``, ``Forecast`` and ``Blend`` over the played games of each division and season."""
    scored = blended.select("Division", "Model", "Forecast", "Blend", *split_matchup_id("ID")).join(
        played.select("Season", "t1_id", "t2_id", "y"), ["Season", "t1_id", "t2_id"]
    )
    return scored.groupBy("Division", "Season").agg(
        F.count(F.lit(1)).alias("Games"),
        F.avg(log_loss_term("y", "Model")).alias("ModelLogLoss"),
        F.avg(F.when(F.col("Forecast").isNotNull(), log_loss_term("y", "Forecast"))).alias("ForecastLogLoss"),
        F.avg(log_loss_term("y", "Blend")).alias("BlendLogLoss"),
    )


def attach_forecasts(matchups: DataFrame, forecasts: DataFrame, entry: int | F.Column) -> DataFrame:
    """The matchups list with one entry's forecasts; unforecast matchups get NULL.

    Fails if any entry has two different forecasts for one ID: the choice of
    the entry is an aggregate, so it cannot be moved before that check.
    """
    own = F.max(F.when(F.col("EntryID") == entry, F.col("Pred")))
    chosen = unique_forecasts(forecasts).groupBy("ID").agg(own.alias("_p"))
    return matchups.join(chosen, "ID", "left").select("ID", "Stage", "Division", F.col("_p").alias("Pred"))


def _forecast_sql(body: str) -> str:
    from bracketry.operators.cleaning import CLEAN_TOURNEY_RESULTS_SQL, sql_with

    return sql_with(
        {
            "fc": "SELECT EntryID, ID, max(Pred) AS Pred FROM forecasts GROUP BY EntryID, ID",
            "games": CLEAN_TOURNEY_RESULTS_SQL,
            "res": """
SELECT Season, t1_id, t2_id, arg_max(y, DayNum) AS y FROM (
  SELECT Season, DayNum, WTeamID AS t1_id, LTeamID AS t2_id, 1 AS y FROM games
  UNION ALL SELECT Season, DayNum, LTeamID, WTeamID, 0 FROM games) GROUP BY ALL
""",
            "played": """
SELECT f.EntryID, f.ID, f.Pred, r.y,
  CASE WHEN f.Pred IS NOT NULL THEN -(r.y * ln(least(greatest(f.Pred, 1e-15), 1 - 1e-15))
     + (1 - r.y) * ln(1 - least(greatest(f.Pred, 1e-15), 1 - 1e-15))) END AS loss,
  CAST(split_part(f.ID, '_', 1) AS INTEGER) AS Season
FROM fc f JOIN res r ON r.Season = CAST(split_part(f.ID, '_', 1) AS INTEGER)
  AND r.t1_id = CAST(split_part(f.ID, '_', 2) AS BIGINT) AND r.t2_id = CAST(split_part(f.ID, '_', 3) AS BIGINT)
""",
        },
        body,
    )


# Oracle SQL (DuckDB) over the raw tables for the forecast queries.
SCORE_FORECASTS_SQL = _forecast_sql("""
WITH per AS (SELECT EntryID, count(Pred) AS Scored, avg(loss) AS LogLoss FROM played GROUP BY EntryID),
pid AS (SELECT m.ID, m.Division FROM matchups m WHERE EXISTS (SELECT 1 FROM res r WHERE r.Season = CAST(split_part(m.ID, '_', 1) AS INTEGER)
          AND r.t1_id = CAST(split_part(m.ID, '_', 2) AS BIGINT) AND r.t2_id = CAST(split_part(m.ID, '_', 3) AS BIGINT))),
ediv AS (SELECT DISTINCT f.EntryID, m.Division FROM fc f JOIN matchups m ON m.ID = f.ID),
expected AS (SELECT e.EntryID, count(*) AS n FROM ediv e JOIN pid ON pid.Division = e.Division GROUP BY e.EntryID),
covered AS (SELECT p.EntryID, count(*) AS n FROM played p JOIN matchups m ON m.ID = p.ID
            WHERE p.Pred IS NOT NULL GROUP BY p.EntryID)
SELECT e.EntryID, coalesce(per.Scored, 0) AS Scored,
       coalesce(expected.n, 0) - coalesce(covered.n, 0) AS Missing, per.LogLoss
FROM (SELECT DISTINCT EntryID FROM fc) e LEFT JOIN per USING (EntryID)
  LEFT JOIN expected USING (EntryID) LEFT JOIN covered USING (EntryID)
""")

FORECAST_LEADERBOARD_SQL = _forecast_sql("""
WITH per AS (
  SELECT m.Division, p.Season, p.EntryID, count(*) AS Scored, avg(p.loss) AS LogLoss
  FROM played p JOIN matchups m ON m.ID = p.ID WHERE p.Pred IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY Division, Season ORDER BY LogLoss) AS INTEGER) AS Place FROM per
""")

CLIPPED_FORECAST_LOSS_SQL = _forecast_sql("""
SELECT EntryID, avg(loss) AS LogLoss,
  avg(-(y * ln(least(greatest(least(greatest(Pred, 0.02), 0.98), 1e-15), 1 - 1e-15))
     + (1 - y) * ln(1 - least(greatest(least(greatest(Pred, 0.02), 0.98), 1e-15), 1 - 1e-15)))) AS ClippedLogLoss
FROM played WHERE Pred IS NOT NULL GROUP BY EntryID
""")

FORECAST_CALIBRATION_SQL = _forecast_sql("""
SELECT EntryID, CAST(least(floor(Pred * 10) + 1, 10) AS INTEGER) AS Band, count(*) AS Games,
       avg(Pred) AS MeanPred, avg(CAST(y AS DOUBLE)) AS WinRate
FROM played WHERE Pred IS NOT NULL GROUP BY 1, 2
""")

CLIP_PREDICTIONS_SQL = """
SELECT EntryID, ID, CASE WHEN Pred IS NULL THEN NULL ELSE least(greatest(Pred, 1 - 0.98), 0.98) END AS Pred
FROM forecasts
"""

ENSEMBLE_FORECASTS_SQL = """
SELECT ID, count(*) AS Entries, avg(Pred) AS Pred
FROM (SELECT EntryID, ID, max(Pred) AS Pred FROM forecasts GROUP BY EntryID, ID)
WHERE Pred IS NOT NULL GROUP BY ID
"""

ATTACH_FORECASTS_SQL = """
SELECT m.ID, m.Stage, m.Division, f.Pred
FROM matchups m LEFT JOIN (
  SELECT ID, max(Pred) AS Pred FROM forecasts
  WHERE EntryID = (SELECT min(EntryID) FROM forecasts) GROUP BY ID) f ON f.ID = m.ID
"""

PREDICTION_HISTOGRAM_SQL = """
WITH fc AS (SELECT EntryID, ID, max(Pred) AS Pred FROM forecasts GROUP BY EntryID, ID HAVING max(Pred) IS NOT NULL),
b AS (SELECT EntryID, min(Pred) AS lo, max(Pred) AS hi FROM fc GROUP BY EntryID),
binned AS (SELECT f.EntryID, CASE WHEN b.hi = b.lo THEN 1
             ELSE CAST(least(floor((f.Pred - b.lo) / ((b.hi - b.lo) / 10.0)) + 1, 10) AS INTEGER) END AS Bin
           FROM fc f JOIN b USING (EntryID))
SELECT b.EntryID, k.Bin, b.lo + (k.Bin - 1) * ((b.hi - b.lo) / 10.0) AS Lo, b.lo + k.Bin * ((b.hi - b.lo) / 10.0) AS Hi,
       (SELECT count(*) FROM binned x WHERE x.EntryID = b.EntryID AND x.Bin = k.Bin) AS NumPreds
FROM b CROSS JOIN (SELECT CAST(range AS INTEGER) AS Bin FROM range(1, 11)) k
"""


def _override_sql() -> str:
    from bracketry.operators.seeds import CLEAN_TOURNEY_SEEDS_SQL

    return f"""
WITH s AS ({CLEAN_TOURNEY_SEEDS_SQL})
SELECT f.EntryID, f.ID,
  CASE WHEN a.SeedLine = 1 AND b.SeedLine = 16 THEN 1.0
       WHEN a.SeedLine = 16 AND b.SeedLine = 1 THEN 0.0 ELSE f.Pred END AS Pred
FROM forecasts f
LEFT JOIN s a ON a.Season = CAST(split_part(f.ID, '_', 1) AS INTEGER) AND a.TeamID = CAST(split_part(f.ID, '_', 2) AS BIGINT)
LEFT JOIN s b ON b.Season = CAST(split_part(f.ID, '_', 1) AS INTEGER) AND b.TeamID = CAST(split_part(f.ID, '_', 3) AS BIGINT)
"""


OVERRIDE_PREDICTIONS_SQL = _override_sql()
