"""Every job with an independent DuckDB query gives the same rows."""

import pytest

from pitchside.plans import jobs, loads
from pitchside.plans import oracles as O
from tests.compare import compare, duck

CASES = {
    "normalize_team_names": (jobs.normalize_team_names, O.NORMALIZE_TEAM_NAMES_SQL),
    "conform_matches": (jobs.conform_matches, O.CONFORM_MATCHES_SQL),
    "conform_players": (jobs.conform_players, O.CONFORM_PLAYERS_SQL),
    "conform_lineups": (jobs.conform_lineups, O.CONFORM_LINEUPS_SQL),
    "covered_slices": (jobs.covered_slices, O.COVERED_SLICES_SQL),
    "stage_matches": (jobs.stage_matches, O.STAGE_MATCHES_SQL),
    "stage_player_stats": (jobs.stage_player_stats, O.STAGE_PLAYER_STATS_SQL),
    "stage_lineups": (jobs.stage_lineups, O.STAGE_LINEUPS_SQL),
    "scope_filter": (jobs.scope_filter, O.SCOPE_FILTER_SQL),
    "flag_progressive_carries": (jobs.flag_progressive_carries, O.FLAG_PROGRESSIVE_CARRIES_SQL),
    "team_event_counts": (jobs.team_event_counts, O.TEAM_EVENT_COUNTS_SQL),
    "match_event_summary": (jobs.match_event_summary, O.MATCH_EVENT_SUMMARY_SQL),
    "team_matches": (jobs.team_matches, O.TEAM_MATCHES_SQL),
    "winning_matches": (jobs.winning_matches, O.WINNING_MATCHES_SQL),
    "head_to_head": (jobs.head_to_head, O.HEAD_TO_HEAD_SQL),
    "head_to_head_rates": (jobs.head_to_head_rates, O.HEAD_TO_HEAD_RATES_SQL),
    "league_standings": (jobs.league_standings, O.LEAGUE_STANDINGS_SQL),
    "winning_profiles": (jobs.winning_profiles, O.WINNING_PROFILES_SQL),
    "player_performance": (jobs.player_performance, O.PLAYER_PERFORMANCE_SQL),
    "tactical_analysis": (jobs.tactical_analysis, O.TACTICAL_ANALYSIS_SQL),
    "team_comparison": (jobs.team_comparison, O.TEAM_COMPARISON_SQL),
    "profile_by_result": (jobs.profile_by_result, O.PROFILE_BY_RESULT_SQL),
    "home_advantage": (jobs.home_advantage, O.HOME_ADVANTAGE_SQL),
    "winners_by_league": (jobs.winners_by_league, O.WINNERS_BY_LEAGUE_SQL),
    "winners_by_season": (jobs.winners_by_season, O.WINNERS_BY_SEASON_SQL),
    "metric_lift": (jobs.metric_lift, O.METRIC_LIFT_SQL),
    "xg_efficiency": (jobs.xg_efficiency, O.XG_EFFICIENCY_SQL),
    "league_result_profile": (jobs.league_result_profile, O.LEAGUE_RESULT_PROFILE_SQL),
    "finishing_and_pressing": (jobs.finishing_and_pressing, O.FINISHING_AND_PRESSING_SQL),
    "win_loss_xg_gap": (jobs.win_loss_xg_gap, O.WIN_LOSS_XG_GAP_SQL),
    "winner_xg_differential": (jobs.winner_xg_differential, O.WINNER_XG_DIFFERENTIAL_SQL),
    "standings_table": (jobs.standings_table, O.STANDINGS_TABLE_SQL),
    "season_trend": (jobs.season_trend, O.SEASON_TREND_SQL),
    "top_xg_creators": (jobs.top_xg_creators, O.TOP_XG_CREATORS_SQL),
    "top_defences": (jobs.top_defences, O.TOP_DEFENCES_SQL),
    "top_pressers": (jobs.top_pressers, O.TOP_PRESSERS_SQL),
    "top_xg_differential": (jobs.top_xg_differential, O.TOP_XG_DIFFERENTIAL_SQL),
    "top_finishers": (jobs.top_finishers, O.TOP_FINISHERS_SQL),
    "three_pillar_ranking": (jobs.three_pillar_ranking, O.THREE_PILLAR_RANKING_SQL),
    "underperformers": (jobs.underperformers, O.UNDERPERFORMERS_SQL),
    "overperformers": (jobs.overperformers, O.OVERPERFORMERS_SQL),
    "team_conversion": (jobs.team_conversion, O.TEAM_CONVERSION_SQL),
    "conversion_quadrants": (jobs.conversion_quadrants, O.CONVERSION_QUADRANTS_SQL),
    "lowest_xg_seasons": (jobs.lowest_xg_seasons, O.LOWEST_XG_SEASONS_SQL),
    "latest_season": (jobs.latest_season, O.LATEST_SEASON_SQL),
    "team_directory": (jobs.team_directory, O.TEAM_DIRECTORY_SQL),
    "top_players": (jobs.top_players, O.TOP_PLAYERS_SQL),
    "top_players_multi_season": (jobs.top_players_multi_season, O.TOP_PLAYERS_MULTI_SEASON_SQL),
    "goal_concentration": (jobs.goal_concentration, O.GOAL_CONCENTRATION_SQL),
    "top_scorer_share": (jobs.top_scorer_share, O.TOP_SCORER_SHARE_SQL),
    "check_not_null": (jobs.check_not_null, O.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, O.CHECK_ACCEPTED_VALUES_SQL),
    "check_negative_xg": (jobs.check_negative_xg, O.CHECK_NEGATIVE_XG_SQL),
    "check_unique": (jobs.check_unique, O.CHECK_UNIQUE_SQL),
    "starter_counts": (jobs.starter_counts, O.STARTER_COUNTS_SQL),
    "competition_inventory": (jobs.competition_inventory, O.COMPETITION_INVENTORY_SQL),
    "latest_season_per_competition": (jobs.latest_season_per_competition,
                                      O.LATEST_SEASON_PER_COMPETITION_SQL),
    "latest_rating": (jobs.latest_rating, O.LATEST_RATING_SQL),
    "match_link_rate": (jobs.match_link_rate, O.MATCH_LINK_RATE_SQL),
    "date_overlap": (jobs.date_overlap, O.DATE_OVERLAP_SQL),
    "approx_primary_position": (jobs.approx_primary_position, O.APPROX_PRIMARY_POSITION_SQL),
    "check_plausibility": (jobs.check_plausibility, O.CHECK_PLAUSIBILITY_SQL),
    "profile_contrasts": (jobs.profile_contrasts, O.PROFILE_CONTRASTS_SQL),
    "sync_serving_marts": (loads.sync_serving_marts, O.SYNC_SERVING_MARTS_SQL),
    "player_link_rate": (jobs.player_link_rate, O.PLAYER_LINK_RATE_SQL),
    "orphan_player_rows": (jobs.orphan_player_rows, O.ORPHAN_PLAYER_ROWS_SQL),
    "player_name_overlap": (jobs.player_name_overlap, O.PLAYER_NAME_OVERLAP_SQL),
    "lineup_only_names": (jobs.lineup_only_names, O.LINEUP_ONLY_NAMES_SQL),
    "link_scorecard": (jobs.link_scorecard, O.LINK_SCORECARD_SQL),
    "unmatched_matches": (jobs.unmatched_matches, O.UNMATCHED_MATCHES_SQL),
    "team_name_overlap": (jobs.team_name_overlap, O.TEAM_NAME_OVERLAP_SQL),
    "season_coverage": (jobs.season_coverage, O.SEASON_COVERAGE_SQL),
    "column_profile": (jobs.column_profile, O.COLUMN_PROFILE_SQL),
    "source_health": (jobs.source_health, O.SOURCE_HEALTH_SQL),
    "winning_radar": (jobs.winning_radar, O.WINNING_RADAR_SQL),
    "linear_fit": (jobs.linear_fit, O.LINEAR_FIT_SQL),
    "concentration_fit": (jobs.concentration_fit, O.CONCENTRATION_FIT_SQL),
    "top_accumulators": (jobs.top_accumulators, O.TOP_ACCUMULATORS_SQL),
    "write_bronze": (loads.write_bronze, O.WRITE_BRONZE_SQL),
    "ingest_match_sheets": (loads.ingest_match_sheets, O.INGEST_MATCH_SHEETS_SQL),
    "read_slice": (loads.read_slice, O.READ_SLICE_SQL),
    "ingest_player_games": (loads.ingest_player_games, O.INGEST_PLAYER_GAMES_SQL),
    "ingest_lineups": (loads.ingest_lineups, O.INGEST_LINEUPS_SQL),
    "slice_inventory": (loads.slice_inventory, O.SLICE_INVENTORY_SQL),
    "ingest_status": (loads.ingest_status, O.INGEST_STATUS_SQL),
    "ingest_selected_slices": (loads.ingest_selected_slices, O.INGEST_SELECTED_SLICES_SQL),
    "reload_slices": (loads.reload_slices, O.RELOAD_SLICES_SQL),
    "replace_table": (loads.replace_table, O.REPLACE_TABLE_SQL),
    "export_season": (loads.export_season, O.EXPORT_SEASON_SQL),
    "upsert_serving_standings": (loads.upsert_serving_standings, O.UPSERT_SERVING_STANDINGS_SQL),
    "match_summary": (loads.match_summary, O.MATCH_SUMMARY_SQL),
    "ingest_events": (loads.ingest_events, O.INGEST_EVENTS_SQL),
    "run_data_tests": (loads.run_data_tests, O.RUN_DATA_TESTS_SQL),
    "build_models": (loads.build_models, O.BUILD_MODELS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, folder, con, name):
    job, sql = CASES[name]
    problems = compare(job(spark, folder), con, sql)
    assert not problems, f"{name}: " + "\n".join(problems)
