"""Jobs over a folder of input tables.

Every job takes a session and the folder holding the input tables, plus its
own parameters with defaults, and returns the result as a lazy DataFrame.
Jobs that keep a table write it as Parquet and return a DataFrame reading
the written table back: to ``out`` when given, else to a fresh run folder
under the session's output root (``bracketry.session.output_root``). Models
and submissions are kept the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators import (
    brackets, cleaning, conflicts, extended, forecast_skill, forecasts, grouped_logistic, metrics, models, pairs, quadrants, rankings, ratings, records,
    seeds, teams,
)
from bracketry.operators import profile as profiles
from bracketry.functions.columns import log_loss_term, split_matchup_id
from bracketry.session import checkpoint_root, output_root, run_folder, scratch_path
from bracketry.sources.sinks import write_submission, write_submissions, write_table
from bracketry.sources.tables import Tables


def _keep(
    df: DataFrame, out: str | None, name: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()
) -> DataFrame:
    return write_table(df, out or run_folder(df.sparkSession, name), partition_by, sort_by)


def _clean_and_set_aside(
    results: DataFrame, teams: DataFrame, source: str, out: str | None, rejects: str | None
) -> DataFrame:
    """Write the clean games and the invalid rows of one results table, read and validated once.

    Folders go by season, whose number does not grow with the divisions.
    """
    spark = results.sparkSession
    checked = write_table(cleaning.validate_results(results, teams), scratch_path(spark, f"{source}-checked"))
    write_table(cleaning.rejected(checked, source), rejects or run_folder(spark, f"{source}_rejects"))
    games = cleaning.latest_versions(checked.filter("Reason IS NULL"), results.columns)
    return _keep(games, out, f"clean_{source}", ("Season",), ("Division",))


# ---------------------------------------------------------------- cleaning

def clean_season_results(spark: SparkSession, root: str, out: str | None = None, rejects: str | None = None) -> DataFrame:
    """Current valid version of every regular-season game (the clean games table)."""
    t = Tables(spark, root)
    return _clean_and_set_aside(t.season_results, t.teams, "season_results", out, rejects)


def clean_season_box(spark: SparkSession, root: str, out: str | None = None, rejects: str | None = None) -> DataFrame:
    """Current valid version of every box-score game (the clean box-score table)."""
    t = Tables(spark, root)
    return _clean_and_set_aside(t.season_box, t.teams, "season_box", out, rejects)


def clean_tourney_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current valid version of every tournament game, the source of training labels."""
    t = Tables(spark, root)
    return _keep(cleaning.clean_results(t.tourney_results, t.teams), out, "clean_tourney_results")


def quarantine_invalid_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every invalid delivered result row with its source table and reason."""
    t = Tables(spark, root)
    q = cleaning.quarantine_all(
        {"season_results": t.season_results, "season_box": t.season_box, "tourney_results": t.tourney_results},
        t.teams,
    )
    return _keep(q, out, "quarantine_invalid_results")


def corrected_games(spark: SparkSession, root: str) -> DataFrame:
    """Games delivered in more than one valid version, with first and final scores."""
    t = Tables(spark, root)
    return cleaning.corrected_games(t.season_results, t.teams)


def box_score_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Games on which the delivered scores and box scores disagree, one row per game and problem."""
    t = Tables(spark, root)
    return conflicts.box_score_conflicts(t.season_results, t.season_box, t.teams)


def late_results(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Clean games whose current version was delivered at least ``min_days`` after play."""
    t = Tables(spark, root)
    return cleaning.late_results(cleaning.clean_results(t.season_results, t.teams), t.seasons, min_days)


# ---------------------------------------------------------------- records

def _clean_games(t: Tables) -> DataFrame:
    return cleaning.clean_results(t.season_results, t.teams)


def _clean_box(t: Tables) -> DataFrame:
    return cleaning.clean_results(t.season_box, t.teams)


def team_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per clean game, one from each team's side."""
    return records.team_game_log(_clean_games(Tables(spark, root)))


def team_record(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Win ratio and average margin per team-season from regular-season games."""
    return _keep(records.team_record(_clean_games(Tables(spark, root))), out, "team_record")


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses, win percentage and average margin per team-season from box-score games."""
    return records.team_summary(_clean_box(Tables(spark, root)))


def win_loss_margins(spark: SparkSession, root: str) -> DataFrame:
    """Average winning and losing margins per team-season."""
    return records.win_loss_margins(_clean_games(Tables(spark, root)))


def team_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every team that played in each season."""
    return records.team_universe(_clean_games(Tables(spark, root)))


def preview_team_records(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first team records in key order, for a quick look."""
    return records.preview(records.team_record(_clean_games(Tables(spark, root))), list(records.TEAM_SEASON), n)


# ---------------------------------------------------------------- box scores

def league_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of every box-score stat per division."""
    return metrics.league_totals(_clean_box(Tables(spark, root)))


def league_constants(spark: SparkSession, root: str) -> DataFrame:
    """Scale factor, value of a possession, defensive rebound share and foul totals per season."""
    return metrics.league_constants(league_totals(spark, root))


def game_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen efficiency measures for each side of every box-score game."""
    box = _clean_box(Tables(spark, root))
    return metrics.game_metrics(box, metrics.league_constants(metrics.league_totals(box)))


def team_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Season value of the thirteen measures per team."""
    return _keep(metrics.team_metrics(_clean_box(Tables(spark, root))), out, "team_metrics")


def team_efficiency_rating(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency rating of each team in each box-score game."""
    box = _clean_box(Tables(spark, root))
    return metrics.efficiency_rating(box, metrics.league_constants(metrics.league_totals(box)))


# ---------------------------------------------------------------- seeds

def _clean_seeds(t: Tables) -> DataFrame:
    return seeds.clean_tourney_seeds(t.tourney_seeds)


def _clean_tourney(t: Tables) -> DataFrame:
    return cleaning.clean_results(t.tourney_results, t.teams)


def clean_tourney_seeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalized seed, region, seed line and play-in letter per team-season."""
    return _keep(_clean_seeds(Tables(spark, root)), out, "clean_tourney_seeds")


def tourney_wins(spark: SparkSession, root: str) -> DataFrame:
    """Tournament games played and won by each seeded team-season."""
    t = Tables(spark, root)
    return seeds.tourney_wins(_clean_seeds(t), _clean_tourney(t))


def seed_matchup_history(spark: SparkSession, root: str) -> DataFrame:
    """Historical win rate of the better seed line per pairing of seed lines."""
    t = Tables(spark, root)
    return seeds.seed_matchup_history(_clean_tourney(t), _clean_seeds(t))


def upset_games(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Tournament games won by a seed line at least ``gap`` lines weaker."""
    t = Tables(spark, root)
    return seeds.upset_games(_clean_tourney(t), _clean_seeds(t), gap)


def tourney_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Teams whose tournament results break single elimination among seeded teams."""
    t = Tables(spark, root)
    return seeds.tourney_consistency(_clean_tourney(t), _clean_seeds(t))


def all_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Every pairing of seeded teams per season as prediction IDs."""
    return seeds.all_matchups(_clean_seeds(Tables(spark, root)))


# ---------------------------------------------------------------- rankings

def _clean_rankings(t: Tables) -> DataFrame:
    return rankings.clean_rankings(t.rankings)


def clean_rankings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One ordinal rank per season, day, system and team."""
    return _keep(_clean_rankings(Tables(spark, root)), out, "clean_rankings", ("Season",), ("Division", "SystemName"))


def latest_ranking_day(spark: SparkSession, root: str) -> DataFrame:
    """Last ranking day of each season over all systems."""
    return rankings.latest_ranking_day(Tables(spark, root).rankings)


def ranked_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons that can be modelled."""
    t = Tables(spark, root)
    return rankings.ranked_seasons(t.rankings, t.tourney_seeds)


def ranking_lookup(
    spark: SparkSession, root: str, division: str = "M", season: int = 2016, day: int = 133,
    system: str = "POM", team: int = 1139,
) -> DataFrame:
    """The rank one system gave one team on one day (by default the final 2016 POM rank of team 1139)."""
    return rankings.ranking_lookup(_clean_rankings(Tables(spark, root)), division, season, day, system, team)


def ranking_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Consensus of all systems per team and publication day."""
    return rankings.ranking_consensus(_clean_rankings(Tables(spark, root)))


def ranking_system_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each system per season and whether it published on the last day."""
    return rankings.ranking_system_coverage(_clean_rankings(Tables(spark, root)))


def system_tourney_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often each system's final ranks picked tournament winners."""
    t = Tables(spark, root)
    return rankings.system_tourney_accuracy(_clean_rankings(t), _clean_tourney(t))


def conflicting_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Seed and rank lookup keys holding more than one value."""
    t = Tables(spark, root)
    return rankings.conflicting_lookup_keys(t.tourney_seeds, t.rankings)


# ---------------------------------------------------------------- profile and pairs

def _profile(t: Tables, division: str | None = None) -> DataFrame:
    def only(df: DataFrame) -> DataFrame:
        return df if division is None else df.filter(df["Division"] == division)

    games = cleaning.clean_results(only(t.season_results), t.teams)
    box = cleaning.clean_results(only(t.season_box), t.teams)
    ranks = rankings.clean_rankings(only(t.rankings))
    max_week = rankings.latest_ranking_day(only(t.rankings))
    return profiles.team_profile(
        records.team_record(games),
        metrics.team_metrics(box),
        seeds.clean_tourney_seeds(only(t.tourney_seeds)),
        max_week,
        profiles.final_system_rank(ranks, max_week),
    )


def team_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record, measures, seed line and final rank per team-season."""
    return _keep(_profile(Tables(spark, root)), out, "team_profile", ("Season",), ("Division",))


def mirror_games(spark: SparkSession, root: str) -> DataFrame:
    """Two labelled rows per tournament game."""
    return pairs.mirror_games(_clean_tourney(Tables(spark, root)))


def matchup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Season and both team IDs of every matchup."""
    return pairs.matchup_pairs(Tables(spark, root).matchups)


def default_division(spark: SparkSession, root: str, mens: bool = False) -> str:
    """The first division (in name order) of the matchups, or the first men's one."""
    m = Tables(spark, root).matchups.select("Division")
    if mens:
        m = m.filter(F.col("Division").startswith("M"))
    row = m.agg(F.min("Division").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no division in matchups")
    return row["d"]


TRAINING_COLUMNS = ["Season", "TeamID_1", "TeamID_2", "Result", *pairs.FEATURES]
SCORING_COLUMNS = ["ID", "Season", "t1_id", "t2_id", *pairs.FEATURES]


def _training(t: Tables, division: str, phase: int, mirror: str, profile: DataFrame | None = None) -> DataFrame:
    games = _clean_tourney(t).filter(F.col("Division") == division)
    return pairs.training_frame(games, profile or _profile(t, division), phase, mirror)


def _scoring(t: Tables, division: str, phase: int, profile: DataFrame | None = None) -> DataFrame:
    m = t.matchups.filter((F.col("Division") == division) & (F.col("Stage") == phase))
    return pairs.scoring_frame(pairs.matchup_pairs(m), profile or _profile(t, division))


def build_training_frame(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, mirror: str = "reference",
    out: str | None = None,
) -> DataFrame:
    """Labelled team 1 versus team 2 feature rows for the training seasons of one division."""
    d = division or default_division(spark, root)
    return _keep(_training(Tables(spark, root), d, phase, mirror).select(*TRAINING_COLUMNS), out, f"training_frame_{d}_phase{phase}")


def build_scoring_frame(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, out: str | None = None
) -> DataFrame:
    """Team 1 minus team 2 feature rows for every matchup of one division and stage."""
    d = division or default_division(spark, root)
    return _keep(_scoring(Tables(spark, root), d, phase).select(*SCORING_COLUMNS), out, f"scoring_frame_{d}_phase{phase}")


def feature_gaps(spark: SparkSession, root: str, division: str | None = None, phase: int = 1) -> DataFrame:
    """NULL and infinite value counts per feature of both frames."""
    d = division or default_division(spark, root)
    t = Tables(spark, root)
    feats = pairs.model_features(d)
    return pairs.feature_gaps(_training(t, d, phase, "reference"), feats, "train").unionByName(
        pairs.feature_gaps(_scoring(t, d, phase), feats, "score")
    )


# ---------------------------------------------------------------- models

def _frozen(df: DataFrame) -> DataFrame:
    """Materialize a frame that a model reads many times, cutting its lineage.

    ``checkpoint`` writes to the session's checkpoint folder, which survives
    the loss of an executor, unlike a cached copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def standardize_features(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, mirror: str = "reference"
) -> DataFrame:
    """Mean and scale of each model feature over the training frame."""
    d = division or default_division(spark, root)
    return models.standardize_table(_training(Tables(spark, root), d, phase, mirror), pairs.model_features(d))


def _fit(
    t: Tables, d: str, phase: int, mirror: str, model_path: str | None = None, profile: DataFrame | None = None
):
    train = _frozen(_training(t, d, phase, mirror, profile))
    feats = pairs.model_features(d)
    model, scaler = models.fit_logistic(train, feats)
    if model_path:
        model.write().overwrite().save(model_path)
    return model, feats


def fit_logistic(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, mirror: str = "reference",
    model_path: str | None = None,
) -> DataFrame:
    """Coefficients of the logistic win-probability model.

    The fitted pipeline, scaler included, is saved to ``model_path``, or to a
    fresh run folder under the output root.
    """
    d = division or default_division(spark, root)
    model_path = model_path or run_folder(spark, f"logistic_model_{d}_phase{phase}")
    model, feats = _fit(Tables(spark, root), d, phase, mirror, model_path)
    return spark.createDataFrame(models.logistic_terms(model, feats), "Term string, Coefficient double")


def submission_folder(spark: SparkSession, division: str, phase: int) -> str:
    """Where a division's submission of one phase is kept when no path is given."""
    return f"{output_root(spark)}/submissions/{division}/phase{phase}"


def _predict(t: Tables, d: str, phase: int, mirror: str) -> DataFrame:
    """Predictions of one division and phase, computed once; the fit and the scoring share one profile."""
    profile = _frozen(_profile(t, d))
    model, feats = _fit(t, d, phase, mirror, profile=profile)
    frame = models.require_finite(_scoring(t, d, phase, profile), feats, "scoring frame")
    return write_table(models.predict_probability(model, frame), scratch_path(t.spark, f"predictions-{d}-{phase}"))


def predict_matchups(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, mirror: str = "reference",
    out: str | None = None,
) -> DataFrame:
    """Win probability of the first team of every matchup of one division and stage.

    The submission is written as one ``ID,Pred`` CSV to ``out``, or to
    ``submissions/<division>/phase<phase>`` under the output root, replacing
    an earlier submission of the same name.
    """
    d = division or default_division(spark, root)
    preds = _predict(Tables(spark, root), d, phase, mirror)
    write_submission(preds, out or submission_folder(spark, d, phase))
    return preds


def _all_division_rows(t: Tables, mirror: str) -> tuple[DataFrame, DataFrame]:
    """Training and scoring rows of every division and stage, keyed by (Division, Stage).

    The profile is materialized once and read by both branches. Training rows
    are built once over all training seasons; a row before the phase-1 cutoff
    serves both stages, so it is emitted for stage 1 and stage 2 by one
    generator instead of a second pass over the games.
    """
    prof = _frozen(_profile(t))
    stages = t.matchups.select("Division", "Stage").distinct()
    train = pairs.training_frame(_clean_tourney(t), prof, 2, mirror).selectExpr(
        "*", f"explode(CASE WHEN Season < {pairs.PHASE1_BEFORE} THEN array(1, 2) ELSE array(2) END) AS Stage"
    )
    train = train.join(stages, ["Division", "Stage"], "left_semi").select("Division", "Stage", "Result", *pairs.FEATURES)
    score = pairs.scoring_frame(pairs.matchup_pairs(t.matchups), prof).select("Division", "Stage", "ID", *pairs.FEATURES)
    return train, score


def predict_every_division(
    spark: SparkSession, root: str, mirror: str = "reference", out: str | None = None
) -> DataFrame:
    """Predictions for every division and stage of the matchups, each division fitted on its own games.

    All models are fitted together: each Newton pass is one aggregation over
    the training rows of every (Division, Stage), and scoring is one join of
    the matchups to the fitted weights. One ``ID,Pred`` CSV per division and
    stage is written under ``out``, or under ``submissions/all`` in the output
    root, replacing earlier ones.
    """
    train, score = _all_division_rows(Tables(spark, root), mirror)
    preds = _frozen(_fit_every_division(train).predict(score))
    write_submissions(preds, out or f"{output_root(spark)}/submissions/all")
    return preds.select("Division", "Stage", "ID", "Pred")


def _fit_every_division(train: DataFrame) -> grouped_logistic.GroupedLogistic:
    return grouped_logistic.fit_by_group(_frozen(train), ["Division", "Stage"], pairs.FEATURES, pairs.USED_WHEN)


def division_model_terms(spark: SparkSession, root: str, mirror: str = "reference") -> DataFrame:
    """Coefficient of every standardized feature in each division and stage's model, to compare what drives predictions.

    The models are those of ``predict_every_division``; magnitudes below 1e-6 count as 0.
    """
    train, _ = _all_division_rows(Tables(spark, root), mirror)
    size = F.col("Coefficient")
    return _fit_every_division(train).terms().select(
        "Division", "Stage", "Term", F.when(F.abs(size) < 1e-6, 0.0).otherwise(size).alias("Coefficient")
    )


def ensemble_prediction(
    spark: SparkSession, root: str, mirror: str = "reference", weight: float = 0.5, out: str | None = None
) -> DataFrame:
    """Log loss of the model, of the outside forecasters' mean and of their blend, per division and season.

    The blend gives the model ``weight``, or stands for the model alone where
    nobody forecast a matchup. It is written as one ``ID,Pred`` submission per
    division under ``out``, or under ``submissions/blend`` in the output root.
    """
    t = Tables(spark, root)
    train, score = _all_division_rows(t, mirror)
    model = _fit_every_division(train.filter("Stage = 1")).predict(score.filter("Stage = 1"))
    outside = forecasts.ensemble_forecasts(t.forecasts).select("ID", F.col("Pred").alias("Forecast"))
    blended = _frozen(forecasts.blend(model.withColumnRenamed("Pred", "Model"), outside, weight))
    write_submissions(
        blended.withColumnRenamed("Blend", "Pred"), out or f"{output_root(spark)}/submissions/blend", ("Division",)
    )
    return forecasts.compare_losses(blended, _results(t))


def submission_log_loss(
    spark: SparkSession, root: str, division: str | None = None, mirror: str = "reference"
) -> DataFrame:
    """Log loss of the model's phase-1 predictions on played games, per season and overall."""
    d = division or default_division(spark, root)
    t = Tables(spark, root)
    preds = _predict(t, d, 1, mirror).select("ID", "Pred", *split_matchup_id("ID"))
    scored = preds.join(forecasts.outcomes(_clean_tourney(t)), ["Season", "t1_id", "t2_id"], "inner")
    return scored.rollup("Season").agg(
        F.count(F.lit(1)).alias("Games"), F.avg(log_loss_term("y", "Pred")).alias("LogLoss")
    )


def holdout_split(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, fraction: float = 0.25
) -> DataFrame:
    """Repeatable fit/hold-out split of training rows, both rows of a game together."""
    d = division or default_division(spark, root)
    train = _training(Tables(spark, root), d, phase, "reference")
    return train.select("Season", "TeamID_1", "TeamID_2", "Result", models.holdout_flag(fraction).alias("Holdout"))


def _baseline_rows(t: Tables, d: str, phase: int) -> tuple[DataFrame, DataFrame, list[str]]:
    prof = _profile(t, d)
    games = _clean_tourney(t).filter((F.col("Division") == d) & pairs.training_season_filter(phase))
    train = pairs.baseline_columns(pairs.mirror_games(games), prof, "TeamID_1", "TeamID_2")
    m = t.matchups.filter((F.col("Division") == d) & (F.col("Stage") == phase))
    score = pairs.baseline_columns(pairs.matchup_pairs(m), prof, "t1_id", "t2_id")
    feats = pairs.baseline_features(d)
    return train, score, feats


def baseline_prediction(spark: SparkSession, root: str, division: str | None = None, phase: int = 1) -> DataFrame:
    """Logistic model on season, final ranks and seed lines only, unscaled."""
    d = division or default_division(spark, root)
    train, score, feats = _baseline_rows(Tables(spark, root), d, phase)
    train = _frozen(train.select(F.lit(d).alias("Division"), "Result", *feats))
    fitted = grouped_logistic.fit_by_group(train, ["Division"], feats, scale=False)
    return fitted.predict(score.withColumn("Division", F.lit(d))).select("ID", "Pred")


def _tree_rows(train: DataFrame, feats: list[str]) -> DataFrame:
    """Training rows of the boosted trees in one partition.

    One division's tournament games are bounded by its bracket, and growing a
    tree takes a Spark job per level, whose cost is that of its tasks.
    """
    return _frozen(models.require_finite(train, feats, "training rows").repartition(1))


def _men(spark: SparkSession, root: str, division: str | None) -> str:
    return division or default_division(spark, root, mens=True)


def fit_boosted_trees(
    spark: SparkSession, root: str, division: str | None = None, phase: int = 1, depth: int = 5, trees: int = 100,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Gradient-boosted trees on the baseline features; win probability of every matchup."""
    d = _men(spark, root, division)
    train, score, feats = _baseline_rows(Tables(spark, root), d, phase)
    model = models.fit_gbt(_tree_rows(train, feats), feats, depth, trees, learning_rate)
    return models.predict_probability(model, models.require_finite(score, feats, "scoring rows"))


def feature_importances(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    """Importance of each baseline feature in the fitted boosted-tree model."""
    d = _men(spark, root, division)
    train, _, feats = _baseline_rows(Tables(spark, root), d, 1)
    model = models.fit_gbt(_tree_rows(train, feats), feats)
    values = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(feats, map(float, values))), "Feature string, Importance double")


CANDIDATE_SCHEMA = (
    "Candidate int, MinChildWeight double, Gamma double, Subsample double, ColSample double, MaxDepth int, "
    "LearningRate double, Trees int, MeanLogLoss double, Best boolean"
)


def _tune(train: DataFrame, feats: list[str], seed: int, model_path: str | None = None):
    candidates = models.draw_candidates(8, seed)
    losses, best = models.tune_gbt(train, feats, candidates)
    best_i = min(range(len(losses)), key=lambda i: (losses[i], i))
    if model_path:
        best.write().overwrite().save(model_path)
    rows = [
        (
            i + 1, float(c["min_child_weight"]), float(c["gamma"]), float(c["subsample"]), float(c["colsample"]),
            int(c["max_depth"]), float(c["learning_rate"]), int(c["trees"]), losses[i], i == best_i,
        )
        for i, c in enumerate(candidates)
    ]
    return rows, best


def tune_boosted_trees(
    spark: SparkSession, root: str, division: str | None = None, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """Random search over boosted-tree settings scored by five-fold cross-validated log loss."""
    d = _men(spark, root, division)
    train, _, feats = _baseline_rows(Tables(spark, root), d, 1)
    rows, _ = _tune(_tree_rows(train, feats), feats, seed, model_path)
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def evaluate_holdout(
    spark: SparkSession, root: str, division: str | None = None, fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Hold out a share of games, tune and refit on the rest, report hold-out log loss."""
    d = _men(spark, root, division)
    train, _, feats = _baseline_rows(Tables(spark, root), d, 1)
    split = _tree_rows(train, feats).withColumn("_holdout", models.holdout_flag(fraction))
    _, best = _tune(split.filter(~F.col("_holdout")), feats, seed)
    return models.holdout_log_loss(best, split.filter(F.col("_holdout")))


# ---------------------------------------------------------------- forecasts

def _results(t: Tables) -> DataFrame:
    return forecasts.outcomes(_clean_tourney(t))


def score_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Log loss of every outside forecaster on played tournament games."""
    t = Tables(spark, root)
    return forecasts.score_forecasts(t.forecasts, _results(t), t.matchups)


def forecast_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Forecasters ranked by log loss per division and season."""
    t = Tables(spark, root)
    return forecasts.forecast_leaderboard(t.forecasts, _results(t), t.matchups)


def clip_predictions(spark: SparkSession, root: str, limit: float = forecasts.DEFAULT_LIMIT) -> DataFrame:
    """Every forecast bounded to the confidence limit."""
    return forecasts.clip_predictions(Tables(spark, root).forecasts, limit)


def clipped_forecast_loss(spark: SparkSession, root: str, limit: float = forecasts.DEFAULT_LIMIT) -> DataFrame:
    """Each forecaster's log loss with and without the confidence limit."""
    t = Tables(spark, root)
    return forecasts.clipped_forecast_loss(t.forecasts, _results(t), limit)


def override_predictions(spark: SparkSession, root: str, rules=forecasts.DEFAULT_RULES) -> DataFrame:
    """Forecasts with hand-set values for chosen seed-line pairings."""
    t = Tables(spark, root)
    return forecasts.override_predictions(t.forecasts, _clean_seeds(t), rules)


def prediction_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Each forecaster's predictions counted in ten equal-width bins."""
    return forecasts.prediction_histogram(Tables(spark, root).forecasts)


def forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Forecast probability against observed win rate per band."""
    t = Tables(spark, root)
    return forecasts.forecast_calibration(t.forecasts, _results(t))


def ensemble_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Mean forecast of all forecasters per matchup."""
    return forecasts.ensemble_forecasts(Tables(spark, root).forecasts)


def attach_forecasts(spark: SparkSession, root: str, entry: int | None = None) -> DataFrame:
    """The matchups list filled with one forecaster's probabilities (by default the lowest EntryID)."""
    t = Tables(spark, root)
    chosen = entry if entry is not None else t.forecasts.select(F.min("EntryID")).scalar()
    return forecasts.attach_forecasts(t.matchups, t.forecasts, chosen)


# ---------------------------------------------------------------- load report

def division_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, set aside and kept per division and table."""
    t = Tables(spark, root)

    def counts(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.groupBy("Division").agg(F.count(F.lit(1)).alias(col)).withColumn("TableName", F.lit(name))

    out = None
    for name, raw in {
        "season_results": t.season_results, "season_box": t.season_box, "tourney_results": t.tourney_results
    }.items():
        part = cleaning.load_counts(cleaning.validate_results(raw, t.teams)).withColumn("TableName", F.lit(name))
        out = part if out is None else out.unionByName(part)
    for name, (raw, kept) in {
        "tourney_seeds": (t.tourney_seeds, _clean_seeds(t)),
        "rankings": (t.rankings, _clean_rankings(t)),
        "matchups": (t.matchups, t.matchups),
    }.items():
        part = counts(raw, name, "RowsRead").join(counts(kept, name, "RowsKept"), ["Division", "TableName"], "left")
        out = out.unionByName(part.withColumn("RowsInvalid", F.lit(0).cast("bigint")))
    return out.select("Division", "TableName", "RowsRead", "RowsInvalid", F.coalesce("RowsKept", F.lit(0)).cast("bigint").alias("RowsKept"))


def quadrant_records(spark: SparkSession, root: str, system: str = rankings.DEFAULT_SYSTEM) -> DataFrame:
    """Wins and losses per team-season by opponent-quality quadrant (opponent's final rank)."""
    t = Tables(spark, root)
    ranks = _clean_rankings(t)
    final = profiles.final_system_rank(ranks, rankings.latest_ranking_day(t.rankings), system)
    return quadrants.quadrant_records(_clean_games(t), final)


def team_conference_records(spark: SparkSession, root: str) -> DataFrame:
    """Each team-season's record against every conference, to compare schedules of different strength."""
    t = Tables(spark, root)
    return teams.conference_records(cleaning.clean_results(t.season_results, t.teams, deal=True), t.conferences)


def depth_features(spark: SparkSession, root: str) -> DataFrame:
    """Roster depth of each team-season: class year and games per player, weighted by playing time."""
    return teams.roster_depth(Tables(spark, root).players)


# ---------------------------------------------------------------- ratings and odds

def adjusted_efficiency(spark: SparkSession, root: str, k: float = 1.0) -> DataFrame:
    """Points per possession each team-season scores and allows, adjusted for its opponents."""
    return ratings.adjusted_efficiency(_clean_box(Tables(spark, root)), k)


def win_network_ratings(spark: SparkSession, root: str, damping: float = ratings.DAMPING) -> DataFrame:
    """Rating of each team-season by whom it beat, wins over strong teams counting more."""
    return ratings.win_network(_clean_games(Tables(spark, root)), damping)


def elo_ratings(spark: SparkSession, root: str, start: float = ratings.ELO_START, k: float = ratings.ELO_K) -> DataFrame:
    """Ratings carried from game to game, with the forecast they gave for every game."""
    t = Tables(spark, root)
    return ratings.elo_ratings(_clean_games(t), _clean_tourney(t), start, k)


def ranks_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' ranks in each rating system on the day of every regular-season game."""
    t = Tables(spark, root)
    return rankings.ranks_in_force(_clean_rankings(t), _clean_games(t))


def tournament_odds(spark: SparkSession, root: str, mirror: str = "reference") -> DataFrame:
    """Chance of every seeded team to win through each round of its bracket, by the predictions of all divisions."""
    return brackets.tournament_odds(predict_every_division(spark, root, mirror), _clean_seeds(Tables(spark, root)))


def leaderboard_confidence(spark: SparkSession, root: str, draws: int = forecast_skill.DRAWS) -> DataFrame:
    """The forecasters' leaderboard with an interval for each log loss and the chance of truly being first."""
    t = Tables(spark, root)
    return forecast_skill.leaderboard_confidence(t.forecasts, _results(t), t.matchups, draws)


def recalibrated_forecasts(spark: SparkSession, root: str, limit: float = forecasts.DEFAULT_LIMIT) -> DataFrame:
    """The forecasters' mean per matchup, corrected by how such forecasts came true in earlier tournaments."""
    t = Tables(spark, root)
    return forecast_skill.recalibrated_forecasts(t.forecasts, _results(t), t.matchups, limit)


# ---------------------------------------------------------------- extended models

def _extended_profile(t: Tables, profile: DataFrame) -> DataFrame:
    return extended.extended_profile(profile, _clean_games(t), t.conferences, t.players)


def extended_profile(spark: SparkSession, root: str) -> DataFrame:
    """Quadrant 1 wins, quadrant 4 losses, conference and roster depth of every team-season."""
    t = Tables(spark, root)
    return _extended_profile(t, _frozen(_profile(t)))


def predict_extended(spark: SparkSession, root: str, mirror: str = "reference", out: str | None = None) -> DataFrame:
    """Predictions of every division and stage by models that also know quadrants, roster depth and conferences.

    One ``ID,Pred`` CSV per division and stage is written under ``out``, or
    under ``submissions/extended`` in the output root, replacing earlier ones.
    """
    t = Tables(spark, root)
    profile = _frozen(_profile(t))
    more = _frozen(_extended_profile(t, profile))
    stages = t.matchups.select("Division", "Stage").distinct()
    train = pairs.training_frame(_clean_tourney(t), profile, 2, mirror).selectExpr(
        "*", f"explode(CASE WHEN Season < {pairs.PHASE1_BEFORE} THEN array(1, 2) ELSE array(2) END) AS Stage"
    ).join(stages, ["Division", "Stage"], "left_semi")
    score = pairs.scoring_frame(pairs.matchup_pairs(t.matchups), profile)
    columns = ["Division", "Stage", *pairs.FEATURES, *extended.EXTENSION]
    preds = _frozen(extended.predict_extended(
        extended.with_extension(train, more, "TeamID_1", "TeamID_2").select("Result", *columns),
        extended.with_extension(score, more, "t1_id", "t2_id").select("ID", *columns),
    ))
    write_submissions(preds, out or f"{output_root(spark)}/submissions/extended")
    return preds


def _past_games(t: Tables, profile: DataFrame, more: DataFrame) -> DataFrame:
    """Two rows per tournament game with every feature, each changing sign between them."""
    games = pairs.training_frame(_clean_tourney(t), profile, 2, "symmetric")
    return extended.with_extension(games, more, "TeamID_1", "TeamID_2")


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Log loss of every past tournament by models trained on earlier ones only, per kind of model."""
    t = Tables(spark, root)
    profile = _frozen(_profile(t))
    return extended.season_backtest(_past_games(t, profile, _extended_profile(t, profile)))


def best_model_submission(
    spark: SparkSession, root: str, limit: float = forecasts.DEFAULT_LIMIT, out: str | None = None
) -> DataFrame:
    """Predictions of the current season by the kind of model that did best on each division's past tournaments.

    One ``ID,Pred`` CSV per division is written under ``out``, or under
    ``submissions/best`` in the output root, replacing earlier ones.
    """
    t = Tables(spark, root)
    profile = _frozen(_profile(t))
    more = _frozen(_extended_profile(t, profile))
    current = pairs.scoring_frame(pairs.matchup_pairs(t.matchups.filter("Stage = 2")), profile)
    current = extended.with_extension(current, more, "t1_id", "t2_id")
    preds = _frozen(extended.predict_by_best_model(_past_games(t, profile, more), current, limit))
    write_submissions(preds, out or f"{output_root(spark)}/submissions/best", ["Division"])
    return preds
