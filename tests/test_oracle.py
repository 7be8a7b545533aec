"""Every query with a SQL statement of what it returns matches DuckDB on the odd-row tables and sf0.01."""

import pytest

from bracketry.operators import cleaning, conflicts, forecasts, metrics, pairs, rankings, records, seeds
from bracketry.plans import jobs
from tests.conftest import sf
from tests.oracle import assert_same, duck

CASES = {
    "clean_season_results": (jobs.clean_season_results, cleaning.CLEAN_SEASON_RESULTS_SQL),
    "clean_tourney_results": (jobs.clean_tourney_results, cleaning.CLEAN_TOURNEY_RESULTS_SQL),
    "quarantine_invalid_results": (jobs.quarantine_invalid_results, cleaning.QUARANTINE_SQL),
    "corrected_games": (jobs.corrected_games, cleaning.CORRECTED_GAMES_SQL),
    "box_score_conflicts": (jobs.box_score_conflicts, conflicts.BOX_SCORE_CONFLICTS_SQL),
    "late_results": (jobs.late_results, cleaning.LATE_RESULTS_SQL),
    "team_record": (jobs.team_record, records.TEAM_RECORD_SQL),
    "team_game_log": (jobs.team_game_log, records.TEAM_GAME_LOG_SQL),
    "win_loss_margins": (jobs.win_loss_margins, records.WIN_LOSS_MARGINS_SQL),
    "team_universe": (jobs.team_universe, records.TEAM_UNIVERSE_SQL),
    "preview_team_records": (jobs.preview_team_records, records.PREVIEW_TEAM_RECORDS_SQL),
    "team_summary": (jobs.team_summary, metrics.TEAM_SUMMARY_SQL),
    "league_totals": (jobs.league_totals, metrics.LEAGUE_TOTALS_SQL),
    "league_constants": (jobs.league_constants, metrics.LEAGUE_CONSTANTS_SQL),
    "game_metrics": (jobs.game_metrics, metrics.GAME_METRICS_SQL),
    "team_metrics": (jobs.team_metrics, metrics.TEAM_METRICS_SQL),
    "clean_tourney_seeds": (jobs.clean_tourney_seeds, seeds.CLEAN_TOURNEY_SEEDS_SQL),
    "tourney_wins": (jobs.tourney_wins, seeds.TOURNEY_WINS_SQL),
    "seed_matchup_history": (jobs.seed_matchup_history, seeds.SEED_MATCHUP_HISTORY_SQL),
    "upset_games": (jobs.upset_games, seeds.UPSET_GAMES_SQL),
    "all_matchups": (jobs.all_matchups, seeds.ALL_MATCHUPS_SQL),
    "tourney_consistency": (jobs.tourney_consistency, seeds.TOURNEY_CONSISTENCY_SQL),
    "clean_rankings": (jobs.clean_rankings, rankings.CLEAN_RANKINGS_SQL),
    "latest_ranking_day": (jobs.latest_ranking_day, rankings.LATEST_RANKING_DAY_SQL),
    "ranked_seasons": (jobs.ranked_seasons, rankings.RANKED_SEASONS_SQL),
    "ranking_consensus": (jobs.ranking_consensus, rankings.RANKING_CONSENSUS_SQL),
    "ranking_system_coverage": (jobs.ranking_system_coverage, rankings.RANKING_SYSTEM_COVERAGE_SQL),
    "system_tourney_accuracy": (jobs.system_tourney_accuracy, rankings.SYSTEM_TOURNEY_ACCURACY_SQL),
    "conflicting_lookup_keys": (jobs.conflicting_lookup_keys, rankings.CONFLICTING_LOOKUP_KEYS_SQL),
    "mirror_games": (jobs.mirror_games, pairs.MIRROR_GAMES_SQL),
    "matchup_pairs": (jobs.matchup_pairs, pairs.MATCHUP_PAIRS_SQL),
    "score_forecasts": (jobs.score_forecasts, forecasts.SCORE_FORECASTS_SQL),
    "forecast_leaderboard": (jobs.forecast_leaderboard, forecasts.FORECAST_LEADERBOARD_SQL),
    "clipped_forecast_loss": (jobs.clipped_forecast_loss, forecasts.CLIPPED_FORECAST_LOSS_SQL),
    "forecast_calibration": (jobs.forecast_calibration, forecasts.FORECAST_CALIBRATION_SQL),
    "clip_predictions": (jobs.clip_predictions, forecasts.CLIP_PREDICTIONS_SQL),
    "ensemble_forecasts": (jobs.ensemble_forecasts, forecasts.ENSEMBLE_FORECASTS_SQL),
    "attach_forecasts": (jobs.attach_forecasts, forecasts.ATTACH_FORECASTS_SQL),
    "prediction_histogram": (jobs.prediction_histogram, forecasts.PREDICTION_HISTOGRAM_SQL),
    "override_predictions": (jobs.override_predictions, forecasts.OVERRIDE_PREDICTIONS_SQL),
}

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_on_odd_rows(spark, name):
    job, sql = CASES[name]
    folder = sf("odd")
    assert_same(job(spark, folder), _con(folder), sql)


@pytest.mark.parametrize("name", ["team_record", "team_metrics", "score_forecasts", "system_tourney_accuracy", "late_results"])
def test_matches_oracle_at_sf001(spark, name):
    job, sql = CASES[name]
    folder = sf("sf0.01")
    assert_same(job(spark, folder), _con(folder), sql)
