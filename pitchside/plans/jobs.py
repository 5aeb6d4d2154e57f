"""Named analysis jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw Parquet
tables and returns a lazy DataFrame; nothing runs until the caller acts on
it. The jobs compose the operators exactly as a data team would in a
notebook or a scheduled job: current fetch → conform → stage → team rows →
mart → analysis, all one logical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import conform as C
from pitchside.operators import events as E
from pitchside.operators import linking as L
from pitchside.operators import models as M
from pitchside.operators import players as P
from pitchside.operators import profiles as A
from pitchside.operators import quality as D
from pitchside.operators import teams as T
from pitchside.operators.common import pick_fetch
from pitchside.sources.tables import Tables

# Conforming and staging --------------------------------------------------------


def normalize_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw club name of all sources with its normalised form."""
    t = Tables(spark, root)
    names = C.distinct_team_names([
        (t.match_sheets, ["home_team", "away_team"]), (t.lineup_entries, ["team"]),
        (t.event_fixtures, ["home_team", "away_team"]), (t.team_ratings, ["team"]),
    ])
    return C.name_lookup(names, t.aliases)


def conform_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.conform_matches(t.match_sheets, t.aliases)


def conform_players(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.conform_players(t.player_games, t.aliases)


def conform_lineups(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).conform_lineups


def covered_slices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ev = t.match_events.select("event_id", "match_id", "team", "type", "competition_id", "season_id")
    out = C.covered_slices(ev, t.source_coverage)
    return out.select("event_id", "match_id", "team", "type", "league", "season",
                      "competition_id", "season_id", "season_name")


def stage_matches(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).stage_matches


def stage_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).stage_player_stats


def stage_lineups(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).stage_lineups


def scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Staged matches of two leagues over the last five seasons."""
    return C.scope(Tables(spark, root).stage_matches, ["la_liga", "premier_league"], last_five=True)


# Events ---------------------------------------------------------------------


def flag_progressive_carries(spark: SparkSession, root: str) -> DataFrame:
    ev = Tables(spark, root).match_events
    return E.flag_progressive_carries(ev).select("event_id", "match_id", "type", "is_progressive_carry")


def team_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.team_event_counts(Tables(spark, root).match_events)


def match_event_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return E.match_event_summary(E.team_event_counts(t.match_events, keep_zeros=True), t.event_fixtures, t.aliases)


# Models ---------------------------------------------------------------------


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).team_matches


def winning_matches(spark: SparkSession, root: str) -> DataFrame:
    return M.winning_matches(Tables(spark, root).team_matches)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return M.head_to_head(Tables(spark, root).team_matches)


def head_to_head_rates(spark: SparkSession, root: str) -> DataFrame:
    return M.head_to_head_rates(M.head_to_head(Tables(spark, root).team_matches))


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).league_standings


def winning_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).winning_profiles


def player_performance(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).player_performance


def approx_primary_position(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_primary_position(Tables(spark, root).stage_player_stats)


def tactical_analysis(spark: SparkSession, root: str) -> DataFrame:
    return M.tactical_analysis(Tables(spark, root).team_matches)


def team_comparison(spark: SparkSession, root: str) -> DataFrame:
    return M.team_comparison(Tables(spark, root).team_matches)


# Result profiles --------------------------------------------------------------


def profile_by_result(spark: SparkSession, root: str) -> DataFrame:
    return A.profile_by_result(Tables(spark, root).winning_profiles)


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return A.home_advantage(Tables(spark, root).winning_profiles)


def winners_by_league(spark: SparkSession, root: str) -> DataFrame:
    return A.winners_by_league(Tables(spark, root).winning_profiles)


def winners_by_season(spark: SparkSession, root: str) -> DataFrame:
    return A.winners_by_season(Tables(spark, root).winning_profiles)


def metric_lift(spark: SparkSession, root: str) -> DataFrame:
    return A.metric_lift(Tables(spark, root).winning_profiles)


def xg_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return A.xg_efficiency(Tables(spark, root).winning_profiles)


def profile_contrasts(spark: SparkSession, root: str) -> DataFrame:
    return A.profile_contrasts(Tables(spark, root).winning_profiles)


def league_result_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.league_result_profile(Tables(spark, root).winning_profiles)


def finishing_and_pressing(spark: SparkSession, root: str) -> DataFrame:
    return A.finishing_and_pressing(A.league_result_profile(Tables(spark, root).winning_profiles))


def win_loss_xg_gap(spark: SparkSession, root: str) -> DataFrame:
    return A.win_loss_xg_gap(A.league_result_profile(Tables(spark, root).winning_profiles))


def winning_radar(spark: SparkSession, root: str) -> DataFrame:
    return A.winning_radar(Tables(spark, root).winning_profiles)


def winner_xg_differential(spark: SparkSession, root: str) -> DataFrame:
    return A.winner_xg_differential(Tables(spark, root).winning_profiles, season="2023")


# Team rankings ----------------------------------------------------------------


def standings_table(spark: SparkSession, root: str) -> DataFrame:
    return T.standings_table(Tables(spark, root).league_standings, season="2023", k=40)


def season_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.season_trend(Tables(spark, root).league_standings)


def top_xg_creators(spark: SparkSession, root: str) -> DataFrame:
    return T.top_xg_creators(Tables(spark, root).league_standings, k=5)


def top_defences(spark: SparkSession, root: str) -> DataFrame:
    return T.top_defences(Tables(spark, root).league_standings, k=5)


def top_pressers(spark: SparkSession, root: str) -> DataFrame:
    return T.top_pressers(Tables(spark, root).league_standings, k=5)


def top_xg_differential(spark: SparkSession, root: str) -> DataFrame:
    return T.top_xg_differential(Tables(spark, root).league_standings, k=5)


def top_finishers(spark: SparkSession, root: str) -> DataFrame:
    return T.top_finishers(Tables(spark, root).league_standings, k=5)


def three_pillar_ranking(spark: SparkSession, root: str) -> DataFrame:
    return T.three_pillar_ranking(Tables(spark, root).league_standings, k=5)


def underperformers(spark: SparkSession, root: str) -> DataFrame:
    return T.underperformers(Tables(spark, root).league_standings, min_xg=50, max_win_rate=0.35, k=5)


def overperformers(spark: SparkSession, root: str) -> DataFrame:
    return T.overperformers(Tables(spark, root).league_standings, min_win_rate=0.4, max_xg=55, k=5)


def team_conversion(spark: SparkSession, root: str) -> DataFrame:
    return T.team_conversion(Tables(spark, root).league_standings, season="2023")


def conversion_quadrants(spark: SparkSession, root: str) -> DataFrame:
    return T.conversion_quadrants(T.team_conversion(Tables(spark, root).league_standings, season="2023"))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    return T.win_rate_fits(T.team_conversion(Tables(spark, root).league_standings, season="2023"))


def lowest_xg_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-xG seasons of the clubs of one league table (la_liga 2023)."""
    t = Tables(spark, root)
    ls = t.league_standings
    clubs = ls.where((F.col("league") == "la_liga") & (F.col("season") == "2023")).select("team")
    return T.lowest_xg_seasons(ls, clubs, t.aliases, k=6)


def latest_season(spark: SparkSession, root: str) -> DataFrame:
    return T.latest_season(Tables(spark, root).league_standings)


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    return T.team_directory(Tables(spark, root).league_standings)


# Players --------------------------------------------------------------------


def top_players(spark: SparkSession, root: str) -> DataFrame:
    return P.top_players(Tables(spark, root).player_performance, season="2023", k=10)


def top_players_multi_season(spark: SparkSession, root: str) -> DataFrame:
    return P.top_players_multi_season(Tables(spark, root).player_performance, seasons=("2019", "2023"))


def goal_concentration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.goal_concentration(t.player_performance, t.league_standings)


def top_scorer_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.top_scorer_share(t.player_performance, t.league_standings, season="2023")


def concentration_fit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.concentration_fit(P.top_scorer_share(t.player_performance, t.league_standings, season="2023"))


def top_accumulators(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.top_accumulators(t.player_performance, t.league_standings)


# Data quality -------------------------------------------------------------------

NOT_NULL_COLUMNS = {
    "stage_matches": ["match_date", "home_team", "away_team", "league", "season", "result"],
    "stage_player_stats": ["player_name", "team", "league", "season"],
    "stage_lineups": ["player_name", "team", "league", "season", "is_home"],
}
ACCEPTED_RESULTS = ["home_win", "away_win", "draw"]
TEAM_MATCH_KEY = ["match_date", "team", "league", "season"]
PROFILE_COLUMNS = {
    "match_sheets": ["home_team", "away_team", "home_xg", "away_xg"],
    "player_games": ["player", "team", "xg", "xa", "xg_chain", "xg_buildup", "minutes"],
    "lineup_entries": ["player", "team", "position", "fouls_committed", "fouls_suffered", "saves"],
}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    staged = {"stage_matches": t.stage_matches, "stage_player_stats": t.stage_player_stats,
              "stage_lineups": t.stage_lineups}
    return D.check_not_null({k: (staged[k], cols) for k, cols in NOT_NULL_COLUMNS.items()})


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return D.check_accepted_values(Tables(spark, root).stage_matches, "result", ACCEPTED_RESULTS)


def check_negative_xg(spark: SparkSession, root: str) -> DataFrame:
    return D.check_negative_xg(Tables(spark, root).stage_matches)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return D.check_unique(Tables(spark, root).team_matches, TEAM_MATCH_KEY)


def covered_events(t: Tables) -> DataFrame:
    """Events of covered slices, tagged with league and season and flagged."""
    return E.flag_progressive_carries(C.covered_slices(t.match_events, t.source_coverage))


def match_summary_frame(t: Tables) -> DataFrame:
    """The per-match summary of covered events (before storing)."""
    counts = E.team_event_counts(covered_events(t), ("league", "season"), keep_zeros=True)
    out = E.match_event_summary(counts, t.event_fixtures, t.aliases, extra_keys=("league", "season"))
    return out.select("match_id", "match_date", "home_team", "away_team", "league", "season",
                      *E.SUMMARY_COUNTS)


def check_plausibility(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.check_plausibility(t.stage_matches, t.stage_player_stats, t.conform_lineups, match_summary_frame(t))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tables = {"match_sheets": t.match_sheets, "player_games": t.player_games,
              "lineup_entries": t.lineup_entries}
    return D.column_profile(tables, PROFILE_COLUMNS)


HEALTH_COLUMNS = {
    "matches": PROFILE_COLUMNS["match_sheets"],
    "players": PROFILE_COLUMNS["player_games"],
    "lineups": PROFILE_COLUMNS["lineup_entries"],
}


def source_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sources = {"matches": pick_fetch(t.match_sheets), "players": pick_fetch(t.player_games),
               "lineups": t.lineup_entries}
    return D.source_health(sources, HEALTH_COLUMNS, season="2023")


def starter_counts(spark: SparkSession, root: str) -> DataFrame:
    return D.starter_counts(Tables(spark, root).conform_lineups)


def competition_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.competition_inventory(t.competitions, t.event_fixtures)


def latest_season_per_competition(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.latest_season_per_competition(D.competition_inventory(t.competitions, t.event_fixtures))


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.season_coverage(t.competitions, t.source_coverage)


def latest_rating(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_rating(Tables(spark, root).team_ratings)


# Cross-source links ---------------------------------------------------------------


class Links:
    """The shared pieces of the link reports for one folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        t = self.t = Tables(spark, root)
        self.sides = L.lineup_sides(t.lineup_entries, t.aliases)
        self.flagged = L.flag_links(L.link_matches(t.current_matches), self.sides)
        self.linked = L.linked_sides(self.flagged)
        self.player_rows = L.player_rows(pick_fetch(t.player_games), t.aliases)

    def names(self) -> DataFrame:
        return L.name_sets(self.t.lineup_entries, self.t.aliases, self.linked, self.player_rows)


def match_link_rate(spark: SparkSession, root: str) -> DataFrame:
    return L.match_link_rate(Links(spark, root).flagged)


def unmatched_matches(spark: SparkSession, root: str) -> DataFrame:
    k = Links(spark, root)
    return L.unmatched_matches(k.flagged, k.sides)


def player_link_rate(spark: SparkSession, root: str) -> DataFrame:
    k = Links(spark, root)
    return L.player_link_rate(k.player_rows, k.linked)


def orphan_player_rows(spark: SparkSession, root: str) -> DataFrame:
    k = Links(spark, root)
    return L.orphan_player_rows(L.flag_player_links(k.player_rows, k.linked))


def player_name_overlap(spark: SparkSession, root: str) -> DataFrame:
    return L.player_name_overlap(Links(spark, root).names())


def lineup_only_names(spark: SparkSession, root: str) -> DataFrame:
    return L.lineup_only_names(Links(spark, root).names())


def link_scorecard(spark: SparkSession, root: str) -> DataFrame:
    k = Links(spark, root)
    return L.link_scorecard(L.match_link_rate(k.flagged), L.player_link_rate(k.player_rows, k.linked),
                            L.player_name_overlap(k.names()))


def date_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.date_overlap(t.current_matches, t.lineup_entries)


def team_name_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.team_name_overlap(t.match_sheets, t.lineup_entries, t.aliases)
