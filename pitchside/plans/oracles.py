"""Independent SQL for the jobs, for DuckDB over the raw tables.

Each constant computes what the job of the same name returns, from the raw
tables registered as views under their own names. The tests run both and
compare. The SQL is written independently of the DataFrame code: it unions
where the jobs use ``inline``, joins where they use lookups, and rounds with
integer arithmetic where the jobs use decimals, so a shared mistake would
have to be made twice in different ways.
"""

from __future__ import annotations


def _fold(c: str) -> str:
    return rf"lower(regexp_replace(strip_accents({c}), '^\s+|\s+$', '', 'g'))"


def _p(d: int) -> str:
    return f"CAST({10 ** d} AS DOUBLE)"


def rdiv(num: str, den: str, d: int) -> str:
    """Exact half-away-from-zero rounding of an integer ratio."""
    n, m = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {m} IS NULL OR {m} = 0 OR {n} IS NULL THEN NULL ELSE "
            f"sign({n}) * sign({m}) * ((abs({n}) * {10 ** d} * 2 + abs({m})) // (2 * abs({m}))) "
            f"/ {_p(d)} END)")


def _s9(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(30,9))) * 1000000000 AS HUGEINT)"


def ravg(x: str, d: int) -> str:
    """Exact rounding of the mean of ``x`` (values with at most 9 places)."""
    return rdiv(_s9(x), f"(count({x}) * CAST(1000000000 AS HUGEINT))", d)


def rdiff_means(x: str, y: str, d: int, scale: int = 9) -> str:
    """Exact rounding of mean(x) - mean(y), values with at most ``scale`` places."""
    sx = f"CAST(sum(CAST({x} AS DECIMAL(30,{scale}))) * {10 ** scale} AS HUGEINT)"
    sy = f"CAST(sum(CAST({y} AS DECIMAL(30,{scale}))) * {10 ** scale} AS HUGEINT)"
    nx, ny = f"CAST(count({x}) AS HUGEINT)", f"CAST(count({y}) AS HUGEINT)"
    return rdiv(f"({sx} * {ny} - {sy} * {nx})", f"({nx} * {ny} * {10 ** scale})", d)


def rsum(x: str, d: int) -> str:
    return f"CAST(round(sum(CAST({x} AS DECIMAL(30,9))), {d}) AS DOUBLE)"


def rdbl(x: str, d: int) -> str:
    """Rounding of a double expression."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), {d}) AS DOUBLE)"


def ddiv(a: str, b: str) -> str:
    """Division giving NULL on a zero or NULL divisor."""
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


ALIASES = "aliases AS (SELECT alias, min(canonical) AS canonical FROM name_aliases GROUP BY alias)"


def _latest(table: str, name: str, agg: str = "max") -> str:
    return (f"{name} AS (SELECT r.* FROM {table} r JOIN (SELECT league, season, {agg}(fetched_at) AS _f "
            f"FROM {table} GROUP BY league, season) x ON r.league = x.league AND r.season = x.season "
            f"AND r.fetched_at = x._f)")


def _conform_matches(src: str, name: str) -> str:
    return f"""{name}_fold AS (SELECT *, {_fold('home_team')} AS _h, {_fold('away_team')} AS _a FROM {src}),
{name} AS (
  SELECT substr(CAST(f.date AS VARCHAR), 1, 10) AS date,
         coalesce(ah.canonical, f._h) AS home_team, coalesce(aa.canonical, f._a) AS away_team,
         f.home_goals AS home_score, f.away_goals AS away_score, f.home_xg, f.away_xg,
         f.home_ppda, f.away_ppda, f.home_np_xg, f.away_np_xg,
         f.home_deep AS home_deep_completions, f.away_deep AS away_deep_completions,
         f.league, f.season
  FROM {name}_fold f LEFT JOIN aliases ah ON ah.alias = f._h LEFT JOIN aliases aa ON aa.alias = f._a)"""


STAGE = f"""{ALIASES},
{_latest('match_sheets', 'ms_cur')},
{_conform_matches('ms_cur', 'cur_matches')},
stg_matches AS (
  SELECT TRY_CAST(date AS DATE) AS match_date, home_team, away_team, home_score, away_score,
         home_xg, away_xg, home_np_xg, away_np_xg, home_ppda, away_ppda,
         home_deep_completions, away_deep_completions, league, season,
         CASE WHEN home_score > away_score THEN 'home_win'
              WHEN away_score > home_score THEN 'away_win' ELSE 'draw' END AS result,
         home_xg - away_xg AS xg_diff, home_score - away_score AS score_diff
  FROM cur_matches),
tm_sides AS (
  SELECT match_date, league, season, home_team AS team, away_team AS opponent, TRUE AS is_home,
         home_score AS goals_scored, away_score AS goals_conceded, home_xg AS xg_for,
         away_xg AS xg_against, home_np_xg AS np_xg_for, away_np_xg AS np_xg_against,
         home_ppda AS ppda, away_ppda AS opponent_ppda, home_deep_completions AS deep_completions,
         away_deep_completions AS opponent_deep_completions, xg_diff, score_diff
  FROM stg_matches
  UNION ALL
  SELECT match_date, league, season, away_team, home_team, FALSE, away_score, home_score,
         away_xg, home_xg, away_np_xg, home_np_xg, away_ppda, home_ppda,
         away_deep_completions, home_deep_completions, -xg_diff, -score_diff
  FROM stg_matches),
team_matches AS (
  SELECT match_date, league, season, team, opponent, is_home, goals_scored, goals_conceded,
         xg_for, xg_against, np_xg_for, np_xg_against, ppda, opponent_ppda, deep_completions,
         opponent_deep_completions,
         CASE WHEN goals_scored > goals_conceded THEN 'win'
              WHEN goals_scored < goals_conceded THEN 'loss' ELSE 'draw' END AS match_result,
         CASE WHEN goals_scored > goals_conceded THEN 3
              WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END AS points,
         xg_diff, score_diff
  FROM tm_sides)"""

STANDINGS_SELECT = f"""
  SELECT team, league, season, count(*) AS matches_played,
         count(*) FILTER (WHERE match_result = 'win') AS wins,
         count(*) FILTER (WHERE match_result = 'draw') AS draws,
         count(*) FILTER (WHERE match_result = 'loss') AS losses,
         CAST(sum(points) AS BIGINT) AS points,
         CAST(sum(goals_scored) AS BIGINT) AS goals_for,
         CAST(sum(goals_conceded) AS BIGINT) AS goals_against,
         CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
         {rsum('xg_for', 2)} AS total_xg_for, {rsum('xg_against', 2)} AS total_xg_against,
         CAST(round(sum(CAST(xg_for AS DECIMAL(30,9))) - sum(CAST(xg_against AS DECIMAL(30,9))), 2)
              AS DOUBLE) AS total_xg_difference,
         {ravg('ppda', 3)} AS avg_ppda, {ravg('deep_completions', 1)} AS avg_deep_completions,
         {rdiv("count(*) FILTER (WHERE match_result = 'win')", 'count(*)', 3)} AS win_rate
  FROM team_matches GROUP BY team, league, season"""

WITH_STANDINGS = f"WITH {STAGE},\nls AS ({STANDINGS_SELECT})"

PROFILES_SELECT = f"""
  SELECT league, season, match_result, is_home, count(*) AS matches,
         {ravg('goals_scored', 2)} AS avg_goals_scored, {ravg('goals_conceded', 2)} AS avg_goals_conceded,
         {ravg('xg_for', 3)} AS avg_xg_for, {ravg('xg_against', 3)} AS avg_xg_against,
         {ravg('CAST(xg_for - xg_against AS DECIMAL(30,9))', 3)} AS avg_xg_diff,
         {ravg('np_xg_for', 3)} AS avg_np_xg_for, {ravg('np_xg_against', 3)} AS avg_np_xg_against,
         {ravg('ppda', 3)} AS avg_ppda, {ravg('opponent_ppda', 3)} AS avg_opponent_ppda,
         {rdiff_means('ppda', 'opponent_ppda', 3)} AS avg_ppda_diff,
         {ravg('deep_completions', 1)} AS avg_deep_completions,
         {ravg('opponent_deep_completions', 1)} AS avg_opponent_deep_completions,
         {rdbl('stddev_samp(xg_for)', 3)} AS stddev_xg_for, {rdbl('stddev_samp(ppda)', 3)} AS stddev_ppda
  FROM team_matches GROUP BY league, season, match_result, is_home"""

WITH_PROFILES = f"WITH {STAGE},\nwp AS ({PROFILES_SELECT})"

# Conforming and staging ------------------------------------------------------------

NORMALIZE_TEAM_NAMES_SQL = f"""WITH {ALIASES},
raw AS (SELECT home_team AS raw_name FROM match_sheets UNION SELECT away_team FROM match_sheets
        UNION SELECT team FROM lineup_entries UNION SELECT home_team FROM event_fixtures
        UNION SELECT away_team FROM event_fixtures UNION SELECT team FROM team_ratings),
f AS (SELECT raw_name, {_fold('raw_name')} AS k FROM raw WHERE raw_name IS NOT NULL)
SELECT f.raw_name, coalesce(a.canonical, f.k) AS normalized FROM f LEFT JOIN aliases a ON a.alias = f.k"""

CONFORM_MATCHES_SQL = f"""WITH {ALIASES},
{_conform_matches('match_sheets', 'cm')}
SELECT * FROM cm"""

_PLAYER_COLS = ("player_name, team, minutes, goals, assists, shots, xg, xa, xg_chain, xg_buildup, "
                "key_passes, yellow_card, red_card, own_goals, position, position_id, league, season")


def _conform_players(src: str, name: str) -> str:
    return f"""{name}_fold AS (SELECT *, {_fold('team')} AS _t FROM {src}),
{name} AS (
  SELECT p.player AS player_name, coalesce(a.canonical, p._t) AS team, p.minutes, p.goals, p.assists,
         p.shots, p.xg, p.xa, p.xg_chain, p.xg_buildup, p.key_passes, p.yellow_cards AS yellow_card,
         p.red_cards AS red_card, p.own_goals, p.position, p.position_id, p.league, p.season
  FROM {name}_fold p LEFT JOIN aliases a ON a.alias = p._t)"""


CONFORM_PLAYERS_SQL = f"""WITH {ALIASES},
{_conform_players('player_games', 'cp')}
SELECT * FROM cp"""

_LINEUP_NUMBERS = ["formation_place", "sub_in", "sub_out", "shots_on_target", "fouls_committed",
                   "fouls_suffered", "offsides", "saves", "goals_conceded", "shots_faced",
                   "goal_assists"]


def _whole(c: str) -> str:
    d = f"TRY_CAST(trim(CAST(l.{c} AS VARCHAR)) AS DOUBLE)"
    return f"(CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND {d} = floor({d}) THEN CAST({d} AS BIGINT) END) AS {c}"


CONFORMED_LINEUPS = f"""lu_fold AS (SELECT *, {_fold('team')} AS _t FROM lineup_entries),
conf_lineups AS (
  SELECT l.player AS player_name, coalesce(a.canonical, l._t) AS team, CAST(l.is_home AS BOOLEAN) AS is_home,
         l.position, {', '.join(_whole(c) for c in _LINEUP_NUMBERS)}, l.league, l.season
  FROM lu_fold l LEFT JOIN aliases a ON a.alias = l._t)"""

CONFORM_LINEUPS_SQL = f"""WITH {ALIASES},
{CONFORMED_LINEUPS}
SELECT * FROM conf_lineups"""

STAGE_MATCHES_SQL = f"WITH {STAGE}\nSELECT * FROM stg_matches"

STAGED_PLAYERS = f"""{_latest('player_games', 'pg_cur')},
{_conform_players('pg_cur', 'cur_players')},
stg_players AS (SELECT player_name, team, minutes, goals, assists, shots, xg, xa, xg_chain, xg_buildup,
       key_passes, yellow_card, red_card, coalesce(own_goals, 0) AS own_goals, position, position_id,
       league, season FROM cur_players)"""

STAGE_PLAYER_STATS_SQL = f"""WITH {ALIASES},
{STAGED_PLAYERS}
SELECT * FROM stg_players"""

STAGED_LINEUPS = f"""{CONFORMED_LINEUPS},
stg_lineups AS (SELECT player_name, team, is_home, position,
       {', '.join(f'coalesce({c}, 0) AS {c}' for c in _LINEUP_NUMBERS)}, league, season FROM conf_lineups)"""

STAGE_LINEUPS_SQL = f"""WITH {ALIASES},
{STAGED_LINEUPS}
SELECT * FROM stg_lineups"""

SCOPE_FILTER_SQL = f"""WITH {STAGE}
SELECT * FROM stg_matches WHERE league IN ('la_liga', 'premier_league') AND season BETWEEN '2019' AND '2023'"""

COVERED_SLICES_SQL = """SELECT e.event_id, e.match_id, e.team, e.type, c.league, c.season, c.competition_id,
       c.season_id, c.season_name
FROM match_events e JOIN (SELECT DISTINCT ON (competition_id, season_id) * FROM source_coverage) c
  ON e.competition_id = c.competition_id AND e.season_id = c.season_id"""

# Events ------------------------------------------------------------------------

PROGRESSIVE = """(e.type = 'Carry'
   AND e.location[1] IS NOT NULL AND NOT isnan(e.location[1])
   AND e.location[2] IS NOT NULL AND NOT isnan(e.location[2])
   AND e.carry_end_location[1] IS NOT NULL AND NOT isnan(e.carry_end_location[1])
   AND e.carry_end_location[2] IS NOT NULL AND NOT isnan(e.carry_end_location[2])
   AND e.carry_end_location[1] > e.location[1]
   AND sqrt(pow(e.carry_end_location[1] - e.location[1], 2)
            + pow(e.carry_end_location[2] - e.location[2], 2)) >= 9.11)"""

FLAG_PROGRESSIVE_CARRIES_SQL = f"""SELECT e.event_id, e.match_id, e.type, coalesce({PROGRESSIVE}, FALSE) AS is_progressive_carry
FROM match_events e"""

TEAM_COUNTS = f"""flagged AS (SELECT e.match_id, e.team, e.type = 'Pressure' AS pr,
                   (e.type = 'Pass' AND coalesce(e.under_pressure, FALSE)) AS up,
                   coalesce({PROGRESSIVE}, FALSE) AS pc FROM match_events e),
counts AS (SELECT match_id, team, count(*) FILTER (WHERE pr) AS pressures,
                  count(*) FILTER (WHERE up) AS under_pressure_passes,
                  count(*) FILTER (WHERE pc) AS progressive_carries
           FROM flagged WHERE pr OR up OR pc GROUP BY match_id, team)"""

TEAM_EVENT_COUNTS_SQL = f"WITH {TEAM_COUNTS}\nSELECT * FROM counts"

MATCH_EVENT_SUMMARY_SQL = f"""WITH {ALIASES}, {TEAM_COUNTS},
s AS (SELECT c.match_id, CAST(f.match_date AS VARCHAR) AS match_date, f.home_team AS h, f.away_team AS a,
        CAST(sum(CASE WHEN c.team = f.home_team THEN c.pressures ELSE 0 END) AS BIGINT) AS home_pressures,
        CAST(sum(CASE WHEN c.team = f.away_team THEN c.pressures ELSE 0 END) AS BIGINT) AS away_pressures,
        CAST(sum(CASE WHEN c.team = f.home_team THEN c.under_pressure_passes ELSE 0 END) AS BIGINT) AS home_under_pressure_passes,
        CAST(sum(CASE WHEN c.team = f.away_team THEN c.under_pressure_passes ELSE 0 END) AS BIGINT) AS away_under_pressure_passes,
        CAST(sum(CASE WHEN c.team = f.home_team THEN c.progressive_carries ELSE 0 END) AS BIGINT) AS home_progressive_carries,
        CAST(sum(CASE WHEN c.team = f.away_team THEN c.progressive_carries ELSE 0 END) AS BIGINT) AS away_progressive_carries
      FROM counts c JOIN event_fixtures f ON c.match_id = f.match_id
      GROUP BY c.match_id, f.match_date, f.home_team, f.away_team)
SELECT s.match_id, s.match_date, coalesce(ah.canonical, {_fold('s.h')}) AS home_team,
       coalesce(aa.canonical, {_fold('s.a')}) AS away_team,
       home_pressures, away_pressures, home_under_pressure_passes, away_under_pressure_passes,
       home_progressive_carries, away_progressive_carries
FROM s LEFT JOIN aliases ah ON ah.alias = {_fold('s.h')} LEFT JOIN aliases aa ON aa.alias = {_fold('s.a')}"""

# Models ------------------------------------------------------------------------

TEAM_MATCHES_SQL = f"WITH {STAGE}\nSELECT * FROM team_matches"
WINNING_MATCHES_SQL = f"WITH {STAGE}\nSELECT * FROM team_matches WHERE match_result = 'win'"
LEAGUE_STANDINGS_SQL = f"WITH {STAGE}\n{STANDINGS_SELECT}"

H2H = f"""h AS (SELECT CASE WHEN team < opponent THEN team ELSE opponent END AS team_a,
              CASE WHEN team < opponent THEN opponent ELSE team END AS team_b,
              coalesce(team < opponent, FALSE) AS a, * FROM team_matches),
h2h AS (SELECT team_a, team_b, league, season, count(*) AS matches_played,
          count(*) FILTER (WHERE (a AND match_result = 'win') OR (NOT a AND match_result = 'loss')) AS team_a_wins,
          count(*) FILTER (WHERE match_result = 'draw') AS draws,
          count(*) FILTER (WHERE (NOT a AND match_result = 'win') OR (a AND match_result = 'loss')) AS team_b_wins,
          CAST(sum(CASE WHEN a THEN goals_scored ELSE goals_conceded END) AS BIGINT) AS team_a_goals,
          CAST(sum(CASE WHEN a THEN goals_conceded ELSE goals_scored END) AS BIGINT) AS team_b_goals,
          {ravg('CASE WHEN a THEN xg_for ELSE xg_against END', 3)} AS team_a_avg_xg,
          {ravg('CASE WHEN a THEN xg_against ELSE xg_for END', 3)} AS team_b_avg_xg
        FROM h GROUP BY team_a, team_b, league, season)"""

HEAD_TO_HEAD_SQL = f"WITH {STAGE},\n{H2H}\nSELECT * FROM h2h"
HEAD_TO_HEAD_RATES_SQL = f"""WITH {STAGE},
{H2H}
SELECT *, team_a_goals - team_b_goals AS team_a_goal_difference,
       {rdiv('team_a_wins', 'matches_played', 3)} AS team_a_win_rate,
       {rdiv('team_b_wins', 'matches_played', 3)} AS team_b_win_rate
FROM h2h"""

WINNING_PROFILES_SQL = f"WITH {STAGE}\n{PROFILES_SELECT}"

_PK = ("player_name", "team", "league", "season")
_PK_JOIN = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _PK)

PP_CTES = f"""pp_pos AS (SELECT player_name, team, league, season, position, count(*) AS c
           FROM stg_players WHERE position IS NOT NULL GROUP BY player_name, team, league, season, position),
pp_best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, team, league, season
                                                       ORDER BY c DESC, position) AS rn FROM pp_pos) WHERE rn = 1),
pp_agg AS (
  SELECT player_name, team, league, season, count(*) AS match_appearances,
         CAST(sum(minutes) AS BIGINT) AS total_minutes, CAST(sum(goals) AS BIGINT) AS total_goals,
         CAST(sum(assists) AS BIGINT) AS total_assists, CAST(sum(own_goals) AS BIGINT) AS total_own_goals,
         CAST(sum(shots) AS BIGINT) AS total_shots,
         {rsum('xg', 3)} AS total_xg, {rsum('xa', 3)} AS total_xa,
         {rsum('xg_chain', 3)} AS total_xg_chain, {rsum('xg_buildup', 3)} AS total_xg_buildup,
         {rdbl(ddiv('sum(CAST(xg AS DECIMAL(30,9)))', 'sum(minutes)') + ' * 90', 3)} AS xg_per_90,
         {rdbl(ddiv('sum(goals)', 'sum(minutes)') + ' * 90', 3)} AS goals_per_90,
         CAST(sum(key_passes) AS BIGINT) AS total_key_passes,
         CAST(sum(yellow_card) AS BIGINT) AS total_yellow_cards,
         CAST(sum(red_card) AS BIGINT) AS total_red_cards
  FROM stg_players GROUP BY player_name, team, league, season),
pp AS (SELECT a.*, b.position AS primary_position FROM pp_agg a LEFT JOIN pp_best b ON {_PK_JOIN})"""

PLAYER_PERFORMANCE_SQL = f"""WITH {ALIASES},
{STAGED_PLAYERS},
{PP_CTES}
SELECT * FROM pp"""

WITH_PLAYERS = f"""WITH {STAGE},
{STAGED_PLAYERS},
{PP_CTES},
ls AS ({STANDINGS_SELECT})"""

TACTICAL_ANALYSIS_SQL = f"""WITH {STAGE}
SELECT team, league, season, count(*) AS matches_played, {ravg('ppda', 3)} AS avg_ppda,
       {rdbl('min(ppda)', 3)} AS best_ppda, {rdbl('max(ppda)', 3)} AS worst_ppda,
       {rdbl('stddev_samp(ppda)', 3)} AS ppda_consistency, {ravg('opponent_ppda', 3)} AS avg_opponent_ppda,
       {ravg('deep_completions', 1)} AS avg_deep_completions,
       CAST(sum(deep_completions) AS DOUBLE) AS total_deep_completions,
       {ravg('xg_for', 3)} AS avg_xg_for, {ravg('np_xg_for', 3)} AS avg_np_xg_for,
       count(*) FILTER (WHERE match_result = 'win') AS wins,
       {rdiv("count(*) FILTER (WHERE match_result = 'win')", 'count(*)', 3)} AS win_rate
FROM team_matches GROUP BY team, league, season"""

TEAM_COMPARISON_SQL = f"""WITH {STAGE},
t AS (SELECT team, league, season, count(*) AS matches_played,
         count(*) FILTER (WHERE match_result = 'win') AS wins,
         count(*) FILTER (WHERE match_result = 'draw') AS draws,
         count(*) FILTER (WHERE match_result = 'loss') AS losses,
         CAST(sum(points) AS BIGINT) AS points, CAST(sum(goals_scored) AS BIGINT) AS goals_for,
         CAST(sum(goals_conceded) AS BIGINT) AS goals_against,
         CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
         {rsum('xg_for', 2)} AS total_xg_for, {rsum('xg_against', 2)} AS total_xg_against,
         {ravg('xg_for', 3)} AS avg_xg_for, {ravg('xg_against', 3)} AS avg_xg_against,
         {ravg('ppda', 3)} AS avg_ppda, {ravg('deep_completions', 1)} AS avg_deep_completions,
         {rdiv("count(*) FILTER (WHERE match_result = 'win')", 'count(*)', 3)} AS win_rate
       FROM team_matches GROUP BY team, league, season),
s AS (SELECT league, season, avg(avg_xg_for) AS mx, stddev_samp(avg_xg_for) AS sx,
             avg(avg_ppda) AS mp, stddev_samp(avg_ppda) AS sp,
             avg(avg_deep_completions) AS md, stddev_samp(avg_deep_completions) AS sd
      FROM t GROUP BY league, season)
SELECT t.*, {rdbl('(t.avg_xg_for - s.mx) / NULLIF(s.sx, 0)', 2)} AS xg_for_z,
       {rdbl('(s.mp - t.avg_ppda) / NULLIF(s.sp, 0)', 2)} AS ppda_z,
       {rdbl('(t.avg_deep_completions - s.md) / NULLIF(s.sd, 0)', 2)} AS deep_completions_z
FROM t JOIN s ON t.league = s.league AND t.season = s.season"""

# Result profiles ---------------------------------------------------------------------


def _wm(c: str, scale: int, d: int) -> str:
    """Exact rounded mean of a profile column with ``scale`` places."""
    return ravg(f"CAST({c} AS DECIMAL(20,{scale}))", d)


PROFILE_BY_RESULT_SQL = f"""{WITH_PROFILES}
SELECT match_result, CAST(sum(matches) AS BIGINT) AS total_matches,
       {_wm('avg_xg_for', 3, 3)} AS xg_for, {_wm('avg_xg_against', 3, 3)} AS xg_against,
       {_wm('avg_xg_diff', 3, 3)} AS xg_diff, {_wm('avg_np_xg_for', 3, 3)} AS np_xg_for,
       {_wm('avg_ppda', 3, 3)} AS ppda, {_wm('avg_opponent_ppda', 3, 3)} AS opp_ppda,
       {_wm('avg_deep_completions', 1, 1)} AS deep_completions,
       {_wm('avg_goals_scored', 2, 3)} AS goals_scored
FROM wp GROUP BY match_result"""

HOME_ADVANTAGE_SQL = f"""{WITH_PROFILES}
SELECT match_result, is_home, CAST(sum(matches) AS BIGINT) AS total_matches,
       {_wm('avg_xg_for', 3, 3)} AS xg_for, {_wm('avg_ppda', 3, 3)} AS ppda,
       {_wm('avg_deep_completions', 1, 1)} AS deep_completions,
       {_wm('avg_goals_scored', 2, 3)} AS goals_scored
FROM wp GROUP BY match_result, is_home"""

WINNERS_BY_LEAGUE_SQL = f"""{WITH_PROFILES}
SELECT league, CAST(sum(matches) AS BIGINT) AS win_matches, {_wm('avg_xg_for', 3, 3)} AS avg_xg_for,
       {_wm('avg_ppda', 3, 3)} AS avg_ppda, {_wm('avg_deep_completions', 1, 1)} AS avg_deep,
       {_wm('avg_goals_scored', 2, 3)} AS avg_goals, {_wm('avg_xg_diff', 3, 3)} AS avg_xg_diff
FROM wp WHERE match_result = 'win' GROUP BY league"""

WINNERS_BY_SEASON_SQL = f"""{WITH_PROFILES}
SELECT season, CAST(sum(matches) AS BIGINT) AS win_matches, {_wm('avg_xg_for', 3, 3)} AS avg_xg_for,
       {_wm('avg_ppda', 3, 3)} AS avg_ppda, {_wm('avg_deep_completions', 1, 1)} AS avg_deep,
       {_wm('avg_np_xg_for', 3, 3)} AS avg_np_xg
FROM wp WHERE match_result = 'win' GROUP BY season"""

METRIC_LIFT_SQL = f"""{WITH_PROFILES},
m AS (SELECT max(avg_xg_for) FILTER (WHERE match_result = 'win') AS wx,
             max(avg_xg_for) FILTER (WHERE match_result = 'loss') AS lx,
             max(avg_np_xg_for) FILTER (WHERE match_result = 'win') AS wn,
             max(avg_np_xg_for) FILTER (WHERE match_result = 'loss') AS ln,
             max(avg_ppda) FILTER (WHERE match_result = 'win') AS wp_,
             max(avg_ppda) FILTER (WHERE match_result = 'loss') AS lp,
             max(avg_deep_completions) FILTER (WHERE match_result = 'win') AS wd,
             max(avg_deep_completions) FILTER (WHERE match_result = 'loss') AS ld,
             max(avg_goals_scored) FILTER (WHERE match_result = 'win') AS wg,
             max(avg_goals_scored) FILTER (WHERE match_result = 'loss') AS lg
      FROM wp)
SELECT {rdbl(ddiv('wx - lx', 'lx') + ' * 100', 1)} AS xg_for_pct_lift,
       {rdbl(ddiv('wn - ln', 'ln') + ' * 100', 1)} AS np_xg_pct_lift,
       {rdbl(ddiv('lp - wp_', 'wp_') + ' * 100', 1)} AS ppda_pct_better,
       {rdbl(ddiv('wd - ld', 'ld') + ' * 100', 1)} AS deep_pct_lift,
       {rdbl(ddiv('wg - lg', 'lg') + ' * 100', 1)} AS goals_pct_lift,
       wx AS win_xg_for, lx AS loss_xg_for, wp_ AS win_ppda, lp AS loss_ppda
FROM m"""

XG_EFFICIENCY_SQL = f"""{WITH_PROFILES}
SELECT match_result, {_wm('avg_goals_scored', 2, 3)} AS avg_goals, {_wm('avg_xg_for', 3, 3)} AS avg_xg,
       {rdbl(ddiv('avg(avg_goals_scored)', 'avg(avg_xg_for)'), 3)} AS goals_per_xg,
       {_wm('avg_goals_conceded', 2, 3)} AS avg_conceded, {_wm('avg_xg_against', 3, 3)} AS avg_xg_against,
       {rdbl(ddiv('avg(avg_goals_conceded)', 'avg(avg_xg_against)'), 3)} AS conceded_per_xg_allowed,
       CAST(sum(matches) AS BIGINT) AS total_matches
FROM wp GROUP BY match_result"""

LRP = """lrp AS (SELECT league, match_result, avg(avg_xg_for) AS avg_xg_for, avg(avg_xg_against) AS avg_xg_against,
       avg(avg_goals_scored) AS avg_goals_scored, avg(avg_goals_conceded) AS avg_goals_conceded,
       avg(avg_ppda) AS avg_ppda, avg(avg_opponent_ppda) AS avg_opponent_ppda,
       avg(avg_deep_completions) AS avg_deep_completions, avg(avg_np_xg_for) AS avg_np_xg_for,
       CAST(sum(matches) AS BIGINT) AS sample_size
FROM wp GROUP BY league, match_result)"""

LEAGUE_RESULT_PROFILE_SQL = f"{WITH_PROFILES},\n{LRP}\nSELECT * FROM lrp"

FINISHING_AND_PRESSING_SQL = f"""{WITH_PROFILES},
{LRP}
SELECT *, {rdbl('avg_goals_scored - avg_xg_for', 4)} AS finishing_diff,
       {rdbl(ddiv('avg_goals_scored', 'avg_xg_for'), 3)} AS conversion_ratio,
       (match_result = 'win' AND coalesce({ddiv('avg_goals_scored', 'avg_xg_for')} > 1.2, FALSE)) AS clinical_win,
       {rdbl(ddiv('10.0', 'avg_ppda'), 3)} AS pressing_intensity
FROM lrp"""

WIN_LOSS_XG_GAP_SQL = f"""{WITH_PROFILES},
{LRP},
g AS (SELECT avg(avg_xg_for) FILTER (WHERE match_result = 'win') AS win_xg,
             avg(avg_xg_for) FILTER (WHERE match_result = 'loss') AS loss_xg,
             count(*) FILTER (WHERE match_result = 'win') AS w, count(*) FILTER (WHERE match_result = 'loss') AS l
      FROM lrp)
SELECT win_xg, loss_xg, CASE WHEN loss_xg = 0 THEN 0.0 ELSE (win_xg - loss_xg) / loss_xg * 100 END AS xg_gap_pct
FROM g WHERE w > 0 AND l > 0"""

WINNER_XG_DIFFERENTIAL_SQL = f"""{WITH_PROFILES}
SELECT league, {_wm('avg_xg_for', 3, 3)} AS avg_xg_for, {_wm('avg_xg_against', 3, 3)} AS avg_xg_against,
       {rdiff_means('avg_xg_for', 'avg_xg_against', 3, 3)} AS xg_differential
FROM wp WHERE match_result = 'win' AND season = '2023' GROUP BY league"""

# Team rankings --------------------------------------------------------------------

STANDINGS_TABLE_SQL = f"""{WITH_STANDINGS}
SELECT team, league, wins, draws, losses, goals_for, goals_against, total_xg_for, avg_ppda, points
FROM ls WHERE season = '2023'
ORDER BY points DESC NULLS LAST, goals_for DESC NULLS LAST, team, league LIMIT 40"""

SEASON_TREND_SQL = f"""{WITH_STANDINGS},
st AS (SELECT season, {_wm('total_xg_for', 2, 2)} AS avg_xg_for, {_wm('total_xg_against', 2, 2)} AS avg_xg_against,
        {_wm('avg_ppda', 3, 2)} AS avg_ppda, {_wm('avg_deep_completions', 1, 1)} AS avg_deep,
        {_wm('win_rate', 3, 3)} AS avg_win_rate FROM ls GROUP BY season)
SELECT *, {rdbl(ddiv('10.0', 'avg_ppda'), 3)} AS pressing_intensity FROM st"""

def _cmean(c: str, scale: int) -> str:
    return f"(CAST(sum(CAST({c} AS DECIMAL(20,{scale}))) AS DOUBLE) / NULLIF(count({c}), 0))"


CLUBS = f"""cm AS (SELECT team, league, {_cmean('total_xg_for', 2)} AS x, {_cmean('total_xg_against', 2)} AS xa,
               {_cmean('avg_ppda', 3)} AS p, {_cmean('goals_for', 0)} AS g, {_cmean('win_rate', 3)} AS w,
               {_cmean('points', 0)} AS pt,
               CAST(sum(CAST(total_xg_for AS DECIMAL(20,2))) AS DOUBLE) AS sx,
               CAST(sum(CAST(total_xg_against AS DECIMAL(20,2))) AS DOUBLE) AS sxa, count(*) AS n
        FROM ls GROUP BY team, league)"""


def _club(stat: str) -> str:
    return f"""{WITH_STANDINGS},
{CLUBS},
r AS ({stat})"""


_PTS = f"{rdbl('pt', 0)} AS avg_points, {rdbl('w', 3)} AS avg_win_rate"

TOP_XG_CREATORS_SQL = f"""{_club(f'SELECT team, league, {rdbl("x", 2)} AS avg_xg_for, {_PTS} FROM cm')}
SELECT * FROM r ORDER BY avg_xg_for DESC NULLS LAST, team, league LIMIT 5"""

TOP_DEFENCES_SQL = f"""{_club(f'SELECT team, league, {rdbl("xa", 2)} AS avg_xg_against, {_PTS} FROM cm')}
SELECT * FROM r ORDER BY avg_xg_against ASC NULLS LAST, team, league LIMIT 5"""

TOP_PRESSERS_SQL = f"""{_club(f'SELECT team, league, {rdbl("p", 2)} AS avg_ppda, {_PTS} FROM cm')}
SELECT * FROM r ORDER BY avg_ppda ASC NULLS LAST, team, league LIMIT 5"""

TOP_XG_DIFFERENTIAL_SQL = f"""{_club(f'SELECT team, league, {rdbl("x", 2)} AS avg_xg_for, {rdbl("xa", 2)} AS avg_xg_against, {rdbl("(sx - sxa) / n", 2)} AS xg_diff, {_PTS} FROM cm')}
SELECT * FROM r ORDER BY xg_diff DESC NULLS LAST, team, league LIMIT 5"""

TOP_FINISHERS_SQL = f"""{_club(f'SELECT team, league, {rdbl("g", 1)} AS avg_goals, {rdbl("x", 2)} AS avg_xg_for, {rdbl(ddiv("g", "x"), 3)} AS goals_per_xg, {rdbl("w", 3)} AS avg_win_rate FROM cm')}
SELECT * FROM r ORDER BY goals_per_xg DESC NULLS LAST, team, league LIMIT 5"""

UNDERPERFORMERS_SQL = f"""{_club(f'SELECT team, league, {rdbl("x", 2)} AS avg_xg_for, {rdbl("w", 3)} AS avg_win_rate, {rdbl("pt", 0)} AS avg_points FROM cm WHERE x > 50 AND w < 0.35')}
SELECT * FROM r ORDER BY avg_xg_for DESC NULLS LAST, team, league LIMIT 5"""

OVERPERFORMERS_SQL = f"""{_club(f'SELECT team, league, {rdbl("w", 3)} AS avg_win_rate, {rdbl("x", 2)} AS avg_xg_for, {rdbl("pt", 0)} AS avg_points FROM cm WHERE w > 0.4 AND x < 55')}
SELECT * FROM r ORDER BY avg_win_rate DESC NULLS LAST, team, league LIMIT 5"""

THREE_PILLAR_RANKING_SQL = f"""{WITH_STANDINGS},
{CLUBS},
rk AS (SELECT *, CAST(rank() OVER (ORDER BY x DESC NULLS LAST) AS BIGINT) AS rank_xg,
              CAST(rank() OVER (ORDER BY (sx - sxa) / n DESC NULLS LAST) AS BIGINT) AS rank_xg_diff,
              CAST(rank() OVER (ORDER BY p ASC NULLS LAST) AS BIGINT) AS rank_pressing FROM cm)
SELECT team, league, {rdbl('x', 2)} AS avg_xg_for, {rdbl('(sx - sxa) / n', 2)} AS xg_diff,
       {rdbl('p', 2)} AS avg_ppda, {rdbl('w', 3)} AS win_rate, {rdbl('pt', 0)} AS avg_points,
       rank_xg, rank_xg_diff, rank_pressing, rank_xg + rank_xg_diff + rank_pressing AS combined_rank
FROM rk ORDER BY combined_rank, team, league LIMIT 5"""

TEAM_CONVERSION_SELECT = f"""SELECT team, league, total_xg_for, goals_for,
       {rdbl(ddiv('goals_for', 'total_xg_for'), 3)} AS conversion_rate, win_rate,
       CAST(round(CAST(win_rate AS DECIMAL(20,3)) * 100, 1) AS DOUBLE) AS win_rate_pct, points
FROM ls WHERE season = '2023'"""

TEAM_CONVERSION_SQL = f"{WITH_STANDINGS}\n{TEAM_CONVERSION_SELECT}"

CONVERSION_QUADRANTS_SQL = f"""{WITH_STANDINGS},
tc AS ({TEAM_CONVERSION_SELECT}),
m AS (SELECT median(total_xg_for) AS median_xg FROM tc)
SELECT tc.*, CAST(m.median_xg AS DOUBLE) AS median_xg, tc.total_xg_for > m.median_xg AS high_xg,
       tc.conversion_rate > 1.0 AS converts_above_one
FROM tc, m"""

LATEST_SEASON_SQL = f"{WITH_STANDINGS}\nSELECT coalesce(max(season), '2023') AS latest_season FROM ls"

TEAM_DIRECTORY_SQL = f"{WITH_STANDINGS}\nSELECT DISTINCT team, league FROM ls"

LOWEST_XG_SEASONS_SQL = f"""{WITH_STANDINGS},
clubs AS (SELECT DISTINCT team FROM ls WHERE league = 'la_liga' AND season = '2023')
SELECT team, league, season, total_xg_for, total_xg_difference AS xg_differential, wins, losses, win_rate, goals_for
FROM ls WHERE team IN (SELECT team FROM clubs)
ORDER BY total_xg_for ASC NULLS LAST, team, league, season LIMIT 6"""

# Players -------------------------------------------------------------------------

TOP_PLAYERS_SQL = f"""{WITH_PLAYERS}
SELECT player_name, team, league, season, total_xg, total_goals, xg_per_90, match_appearances,
       {rdbl(ddiv('total_goals', 'total_xg'), 2)} AS goals_per_xg
FROM pp WHERE season = '2023'
ORDER BY total_xg DESC NULLS LAST, player_name, team, league LIMIT 10"""

TOP_PLAYERS_MULTI_SEASON_SQL = f"""{WITH_PLAYERS}
SELECT player_name, team, league, CAST(sum(CAST(total_xg AS DECIMAL(20,3))) AS DOUBLE) AS total_xg,
       CAST(sum(total_goals) AS BIGINT) AS total_goals, avg(xg_per_90) AS xg_per_90,
       CAST(sum(match_appearances) AS BIGINT) AS match_appearances
FROM pp WHERE season BETWEEN '2019' AND '2023' GROUP BY player_name, team, league
ORDER BY total_xg DESC NULLS LAST, player_name, team, league LIMIT 10"""

GOAL_CONCENTRATION_SQL = f"""{WITH_PLAYERS},
g AS (SELECT team, league, season, sum(total_goals) AS tot, max(total_goals) AS top FROM pp
      GROUP BY team, league, season HAVING sum(total_goals) > 0)
SELECT g.team, g.league, g.season, {ddiv('g.top', 'g.tot')} AS top_scorer_share,
       {rdbl(ddiv('g.top', 'g.tot') + ' * 100', 1)} AS top_scorer_pct, ls.win_rate,
       CAST(round(CAST(ls.win_rate AS DECIMAL(20,3)) * 100, 1) AS DOUBLE) AS win_rate_pct,
       CAST(g.tot AS BIGINT) AS team_total_goals
FROM g JOIN ls ON g.team = ls.team AND g.league = ls.league AND g.season = ls.season"""

TOP_SCORER_SHARE_SQL = f"""{WITH_PLAYERS},
r AS (SELECT *, row_number() OVER (PARTITION BY team, league, season ORDER BY total_goals DESC NULLS LAST, player_name) AS rn,
             sum(total_goals) OVER (PARTITION BY team, league, season) AS tot
      FROM pp WHERE season = '2023' AND league IN ('la_liga', 'premier_league', 'bundesliga', 'serie_a', 'ligue_1'))
SELECT r.team, r.league, r.player_name AS top_scorer, r.total_goals AS top_scorer_goals,
       CAST(r.tot AS BIGINT) AS team_total_goals,
       CAST(round(CAST({rdiv('r.total_goals', 'r.tot', 3)} AS DECIMAL(20,3)) * 100, 1) AS DOUBLE) AS top_scorer_pct,
       CAST(round(CAST(ls.win_rate AS DECIMAL(20,3)) * 100, 1) AS DOUBLE) AS win_rate_pct
FROM r JOIN ls ON r.team = ls.team AND r.league = ls.league AND r.season = ls.season
WHERE r.rn = 1 AND r.tot > 0"""

# Data quality ------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = f"""WITH {STAGE},
{STAGED_PLAYERS},
{STAGED_LINEUPS},
nn AS (SELECT 'stage_matches' AS table_name, 'match_date' AS column_name, count(*) FILTER (WHERE match_date IS NULL) AS null_rows FROM stg_matches
UNION ALL SELECT 'stage_matches', 'home_team', count(*) FILTER (WHERE home_team IS NULL) FROM stg_matches
UNION ALL SELECT 'stage_matches', 'away_team', count(*) FILTER (WHERE away_team IS NULL) FROM stg_matches
UNION ALL SELECT 'stage_matches', 'league', count(*) FILTER (WHERE league IS NULL) FROM stg_matches
UNION ALL SELECT 'stage_matches', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_matches
UNION ALL SELECT 'stage_matches', 'result', count(*) FILTER (WHERE result IS NULL) FROM stg_matches
UNION ALL SELECT 'stage_player_stats', 'player_name', count(*) FILTER (WHERE player_name IS NULL) FROM stg_players
UNION ALL SELECT 'stage_player_stats', 'team', count(*) FILTER (WHERE team IS NULL) FROM stg_players
UNION ALL SELECT 'stage_player_stats', 'league', count(*) FILTER (WHERE league IS NULL) FROM stg_players
UNION ALL SELECT 'stage_player_stats', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_players
UNION ALL SELECT 'stage_lineups', 'player_name', count(*) FILTER (WHERE player_name IS NULL) FROM stg_lineups
UNION ALL SELECT 'stage_lineups', 'team', count(*) FILTER (WHERE team IS NULL) FROM stg_lineups
UNION ALL SELECT 'stage_lineups', 'league', count(*) FILTER (WHERE league IS NULL) FROM stg_lineups
UNION ALL SELECT 'stage_lineups', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_lineups
UNION ALL SELECT 'stage_lineups', 'is_home', count(*) FILTER (WHERE is_home IS NULL) FROM stg_lineups)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM nn"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {STAGE}
SELECT result, count(*) AS rows FROM stg_matches
WHERE result IS NULL OR result NOT IN ('home_win', 'away_win', 'draw') GROUP BY result"""

CHECK_NEGATIVE_XG_SQL = f"""WITH {STAGE}
SELECT match_date, home_team, away_team, league, season, home_xg, away_xg FROM stg_matches
WHERE home_xg < 0 OR away_xg < 0"""

CHECK_UNIQUE_SQL = f"""WITH {STAGE}
SELECT match_date, team, league, season, count(*) AS appearances FROM team_matches
GROUP BY match_date, team, league, season HAVING count(*) > 1"""

STARTER_COUNTS_SQL = f"""WITH {ALIASES},
{CONFORMED_LINEUPS}
SELECT league, season, count(*) FILTER (WHERE position IS DISTINCT FROM 'Substitute') AS starters,
       count(*) FILTER (WHERE position = 'Substitute') AS substitutes
FROM conf_lineups GROUP BY league, season"""

COMPETITION_INVENTORY_SQL = """WITH c AS (SELECT DISTINCT ON (competition_id, season_id) competition_id, season_id,
                  competition_name, season_name FROM competitions),
f AS (SELECT competition_id, season_id, count(*) AS n FROM event_fixtures GROUP BY ALL)
SELECT c.competition_id, c.season_id, c.competition_name, c.season_name, coalesce(f.n, 0) AS matches
FROM c LEFT JOIN f ON c.competition_id = f.competition_id AND c.season_id = f.season_id"""

LATEST_SEASON_PER_COMPETITION_SQL = f"""WITH inv AS ({COMPETITION_INVENTORY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY competition_id
        ORDER BY TRY_CAST(trim(split_part(season_name, '/', 1)) AS BIGINT) DESC NULLS LAST, season_id DESC) AS rn
      FROM inv)
SELECT competition_id, competition_name, season_name, season_id, matches FROM r WHERE rn = 1"""

LATEST_RATING_SQL = """SELECT team, arg_max(elo, rating_from) AS elo, max(CAST(rating_from AS DATE)) AS rating_from
FROM team_ratings WHERE CAST(rating_from AS DATE) BETWEEN DATE '2022-08-01' AND DATE '2023-06-30'
GROUP BY team"""

# Links ------------------------------------------------------------------------------

LINKS = f"""{STAGE},
lm AS (SELECT DISTINCT date, home_team, away_team, league, season FROM cur_matches),
sides_raw AS (SELECT coalesce(split_part(game, ' ', 1), CAST(date AS VARCHAR)) AS date, {_fold('team')} AS k FROM lineup_entries),
sides AS (SELECT DISTINCT s.date, coalesce(a.canonical, s.k) AS team FROM sides_raw s LEFT JOIN aliases a ON a.alias = s.k),
flagged AS (SELECT lm.*, EXISTS (SELECT 1 FROM sides s WHERE s.date = lm.date AND s.team = lm.home_team) AS home_linked,
                   EXISTS (SELECT 1 FROM sides s WHERE s.date = lm.date AND s.team = lm.away_team) AS away_linked
            FROM lm)"""

MATCH_LINK_RATE_SQL = f"""WITH {LINKS}
SELECT league, season, count(*) AS matches, count(*) FILTER (WHERE home_linked) AS home_linked,
       count(*) FILTER (WHERE away_linked) AS away_linked,
       count(*) FILTER (WHERE home_linked AND away_linked) AS linked,
       {rdiv('count(*) FILTER (WHERE home_linked AND away_linked) * 100', 'count(*)', 1)} AS link_pct
FROM flagged GROUP BY league, season"""

DATE_OVERLAP_SQL = f"""WITH {STAGE},
md AS (SELECT DISTINCT league, season, date FROM cur_matches),
ld AS (SELECT DISTINCT league, season, coalesce(split_part(game, ' ', 1), CAST(date AS VARCHAR)) AS date FROM lineup_entries),
j AS (SELECT coalesce(md.league, ld.league) AS league, coalesce(md.season, ld.season) AS season,
             md.date IS NOT NULL AS m, ld.date IS NOT NULL AS l
      FROM md FULL OUTER JOIN ld ON md.league = ld.league AND md.season = ld.season AND md.date = ld.date),
g AS (SELECT league, season, count(*) FILTER (WHERE m AND l) AS "both", count(*) FILTER (WHERE m AND NOT l) AS match_only,
             count(*) FILTER (WHERE l AND NOT m) AS lineup_only FROM j GROUP BY league, season)
SELECT *, coalesce({rdiv('"both" * 100', '"both" + match_only', 1)}, 0.0) AS overlap_pct,
       CASE WHEN coalesce({rdiv('"both" * 100', '"both" + match_only', 1)}, 0.0) >= 90 THEN 'VIABLE'
            WHEN coalesce({rdiv('"both" * 100', '"both" + match_only', 1)}, 0.0) >= 70 THEN 'PARTIAL'
            ELSE 'PROBLEMATIC' END AS verdict
FROM g"""


def _name(c: str) -> str:
    return rf"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"


PLAYER_LINKS = f"""{LINKS},
{_latest('player_games', 'pg_cur')},
linked AS (SELECT date, home_team AS team FROM flagged WHERE home_linked AND away_linked
           UNION SELECT date, away_team FROM flagged WHERE home_linked AND away_linked),
pr AS (SELECT p.* REPLACE (coalesce(a.canonical, {_fold('p.team')}) AS team), substr(p.game, 1, 10) AS date
       FROM pg_cur p LEFT JOIN aliases a ON a.alias = {_fold('p.team')}),
prf AS (SELECT pr.*, EXISTS (SELECT 1 FROM linked l WHERE l.date = pr.date AND l.team = pr.team) AS linked
        FROM pr)"""

PLAYER_LINK_RATE_SQL = f"""WITH {PLAYER_LINKS}
SELECT league, season, count(*) AS player_rows, count(*) FILTER (WHERE linked) AS linked_rows,
       {rdiv('count(*) FILTER (WHERE linked) * 100', 'count(*)', 1)} AS link_pct
FROM prf GROUP BY league, season"""

ORPHAN_PLAYER_ROWS_SQL = f"""WITH {PLAYER_LINKS}
SELECT * EXCLUDE (linked) FROM prf WHERE NOT linked"""

NAME_SETS = f"""{PLAYER_LINKS},
lu AS (SELECT l.league, coalesce(split_part(l.game, ' ', 1), CAST(l.date AS VARCHAR)) AS date,
              coalesce(a.canonical, {_fold('l.team')}) AS team, {_name('l.player')} AS name
       FROM lineup_entries l LEFT JOIN aliases a ON a.alias = {_fold('l.team')}),
ln AS (SELECT DISTINCT league, name FROM lu WHERE EXISTS (SELECT 1 FROM linked k WHERE k.date = lu.date AND k.team = lu.team)),
pn AS (SELECT DISTINCT league, {_name('player')} AS name FROM prf WHERE linked),
names AS (SELECT coalesce(ln.league, pn.league) AS league, coalesce(ln.name, pn.name) AS name,
                 ln.name IS NOT NULL AS in_lineups, pn.name IS NOT NULL AS in_players
          FROM ln FULL OUTER JOIN pn ON ln.league IS NOT DISTINCT FROM pn.league AND ln.name = pn.name),
overlap AS (SELECT league, count(*) FILTER (WHERE in_lineups) AS lineup_names,
                   count(*) FILTER (WHERE in_players) AS player_names,
                   count(*) FILTER (WHERE in_lineups AND in_players) AS overlap,
                   {rdiv('count(*) FILTER (WHERE in_lineups AND in_players) * 100', 'count(*) FILTER (WHERE in_lineups)', 1)} AS overlap_pct
            FROM names GROUP BY league)"""

PLAYER_NAME_OVERLAP_SQL = f"WITH {NAME_SETS}\nSELECT * FROM overlap"

LINEUP_ONLY_NAMES_SQL = f"WITH {NAME_SETS}\nSELECT league, name FROM names WHERE in_lineups AND NOT in_players"

LINK_SCORECARD_SQL = f"""WITH {NAME_SETS},
m AS (SELECT league, count(*) FILTER (WHERE home_linked AND away_linked) AS ml, count(*) AS mn
      FROM flagged GROUP BY league),
p AS (SELECT league, count(*) FILTER (WHERE linked) AS pl, count(*) AS pn FROM prf GROUP BY league),
j AS (SELECT m.league, coalesce({rdiv('m.ml * 100', 'm.mn', 1)}, 0.0) AS match_rate,
             coalesce({rdiv('p.pl * 100', 'p.pn', 1)}, 0.0) AS player_rate,
             coalesce(o.overlap_pct, 0.0) AS name_overlap
      FROM m LEFT JOIN p ON m.league = p.league LEFT JOIN overlap o ON m.league = o.league)
SELECT *, match_rate >= 95 AND player_rate >= 90 AS passed, name_overlap < 50 AS name_warning FROM j"""

UNMATCHED_MATCHES_SQL = f"""WITH {LINKS},
bad AS (SELECT * FROM flagged WHERE NOT (home_linked AND away_linked)),
c AS (SELECT date, list_sort(list(DISTINCT team)) AS candidates FROM sides
      WHERE date IN (SELECT date FROM bad) AND team IS NOT NULL GROUP BY date)
SELECT b.date, b.home_team, b.away_team, b.league, b.season,
       CASE WHEN NOT b.home_linked AND NOT b.away_linked THEN 'both'
            WHEN NOT b.home_linked THEN 'home' ELSE 'away' END AS missing_side,
       coalesce(c.candidates, CAST([] AS VARCHAR[])) AS candidates
FROM bad b LEFT JOIN c ON b.date = c.date"""

TEAM_NAME_OVERLAP_SQL = f"""WITH {ALIASES},
mn AS (SELECT DISTINCT league, season, name FROM (
         SELECT league, season, home_team AS name FROM match_sheets
         UNION ALL SELECT league, season, away_team FROM match_sheets) WHERE name IS NOT NULL),
ln AS (SELECT DISTINCT l.league, l.season, coalesce(a.canonical, {_fold('l.team')}) AS name
       FROM lineup_entries l LEFT JOIN aliases a ON a.alias = {_fold('l.team')}),
j AS (SELECT mn.*, EXISTS (SELECT 1 FROM ln WHERE ln.league = mn.league AND ln.season = mn.season
                           AND ln.name = mn.name) AS found FROM mn),
g AS (SELECT league, season, count(*) AS match_names, count(*) FILTER (WHERE found) AS found,
             {rdiv('count(*) FILTER (WHERE found) * 100', 'count(*)', 1)} AS found_pct,
             list_sort(list(name) FILTER (WHERE NOT found)) AS missing
      FROM j GROUP BY league, season)
SELECT league, season, match_names, found, found_pct,
       CASE WHEN found_pct < 80 THEN missing[1:10] END AS missing_sample FROM g"""

SEASON_COVERAGE_SQL = """WITH links AS (SELECT DISTINCT league, competition_id FROM source_coverage),
years AS (SELECT DISTINCT competition_id, trim(split_part(season_name, '/', 1)) AS year FROM competitions),
o AS (SELECT l.league, list_sort(list(DISTINCT y.year) FILTER (WHERE y.year IS NOT NULL)) AS offered
      FROM links l LEFT JOIN years y ON l.competition_id = y.competition_id GROUP BY l.league),
w AS (SELECT ['2014','2015','2016','2017','2018','2019','2020','2021','2022','2023','2024'] AS wanted)
SELECT o.league, o.offered, CAST(11 AS BIGINT) AS wanted_count,
       list_sort(list_intersect(o.offered, w.wanted)) AS shared,
       list_sort(list_filter(o.offered, lambda x: NOT list_contains(w.wanted, x))) AS offered_only
FROM o, w"""

COLUMN_PROFILE_SQL = """WITH t AS (
  SELECT 'match_sheets' AS table_name, 'home_team' AS column_name, 'string' AS data_type,
         count(*) FILTER (WHERE home_team IS NULL) AS n, count(*) AS rows FROM match_sheets
  UNION ALL SELECT 'match_sheets', 'away_team', 'string', count(*) FILTER (WHERE away_team IS NULL), count(*) FROM match_sheets
  UNION ALL SELECT 'match_sheets', 'home_xg', 'double', count(*) FILTER (WHERE home_xg IS NULL OR isnan(home_xg)), count(*) FROM match_sheets
  UNION ALL SELECT 'match_sheets', 'away_xg', 'double', count(*) FILTER (WHERE away_xg IS NULL OR isnan(away_xg)), count(*) FROM match_sheets
  UNION ALL SELECT 'player_games', 'player', 'string', count(*) FILTER (WHERE player IS NULL), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'team', 'string', count(*) FILTER (WHERE team IS NULL), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'xg', 'double', count(*) FILTER (WHERE xg IS NULL OR isnan(xg)), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'xa', 'double', count(*) FILTER (WHERE xa IS NULL OR isnan(xa)), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'xg_chain', 'double', count(*) FILTER (WHERE xg_chain IS NULL OR isnan(xg_chain)), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'xg_buildup', 'double', count(*) FILTER (WHERE xg_buildup IS NULL OR isnan(xg_buildup)), count(*) FROM player_games
  UNION ALL SELECT 'player_games', 'minutes', 'bigint', count(*) FILTER (WHERE minutes IS NULL), count(*) FROM player_games
  UNION ALL SELECT 'lineup_entries', 'player', 'string', count(*) FILTER (WHERE player IS NULL), count(*) FROM lineup_entries
  UNION ALL SELECT 'lineup_entries', 'team', 'string', count(*) FILTER (WHERE team IS NULL), count(*) FROM lineup_entries
  UNION ALL SELECT 'lineup_entries', 'position', 'string', count(*) FILTER (WHERE position IS NULL), count(*) FROM lineup_entries
  UNION ALL SELECT 'lineup_entries', 'fouls_committed', 'string', count(*) FILTER (WHERE fouls_committed IS NULL), count(*) FROM lineup_entries
  UNION ALL SELECT 'lineup_entries', 'fouls_suffered', 'string', count(*) FILTER (WHERE fouls_suffered IS NULL), count(*) FROM lineup_entries
  UNION ALL SELECT 'lineup_entries', 'saves', 'string', count(*) FILTER (WHERE saves IS NULL), count(*) FROM lineup_entries)
SELECT table_name, column_name, TRUE AS present, data_type, n AS null_rows,
       """ + rdiv("n * 100", "rows", 1) + """ AS null_pct,
       coalesce(""" + rdiv("n * 100", "rows", 1) + """ >= 5, FALSE) AS warning
FROM t"""

SOURCE_HEALTH_SQL = f"""WITH {_latest('match_sheets', 'm')}, {_latest('player_games', 'p')},
c AS (SELECT 'matches' AS source, league, count(*) AS n FROM m WHERE season = '2023' GROUP BY league
      UNION ALL SELECT 'players', league, count(*) FROM p WHERE season = '2023' GROUP BY league
      UNION ALL SELECT 'lineups', league, count(*) FROM lineup_entries WHERE season = '2023' GROUP BY league),
lg AS (SELECT DISTINCT league FROM c),
src AS (SELECT * FROM (VALUES ('matches', 100, 'FAIL'), ('players', 3000, 'WARN'), ('lineups', 5000, 'FAIL'))
        s(source, minimum, empty))
SELECT lg.league, src.source, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN src.empty WHEN c.n >= src.minimum THEN 'PASS' ELSE 'WARN' END AS status
FROM lg CROSS JOIN src LEFT JOIN c ON c.league = lg.league AND c.source = src.source"""

WINNING_RADAR_SQL = f"""{WITH_PROFILES},
g AS (SELECT league, avg(avg_xg_for) AS xg, avg(avg_goals_scored) / NULLIF(avg(avg_xg_for), 0) AS fin,
             10.0 / NULLIF(avg(avg_ppda), 0) AS press, avg(avg_deep_completions) AS deep,
             1.0 / NULLIF(avg(avg_xg_against), 0) AS def
      FROM wp WHERE match_result = 'win' GROUP BY league),
s AS (SELECT league,
        CASE WHEN xg > 0 THEN greatest(0.0, least(100.0, (xg - 0.5) / 1.5 * 100)) END AS xg_score,
        CASE WHEN fin > 0 THEN greatest(0.0, least(100.0, (fin - 0.7) / 0.8 * 100)) END AS finishing_score,
        CASE WHEN press > 0 THEN greatest(0.0, least(100.0, (press - 0.6) / 1.4 * 100)) END AS pressing_score,
        CASE WHEN deep > 0 THEN greatest(0.0, least(100.0, (deep - 4.0) / 12.0 * 100)) END AS deep_score,
        CASE WHEN def > 0 THEN greatest(0.0, least(100.0, (def - 0.4) / 1.1 * 100)) END AS defence_score
      FROM g)
SELECT * FROM s WHERE (xg_score IS NOT NULL)::INT + (finishing_score IS NOT NULL)::INT
  + (pressing_score IS NOT NULL)::INT + (deep_score IS NOT NULL)::INT + (defence_score IS NOT NULL)::INT >= 3"""


def _fit(x: str, y: str, points: int, r2_digits: int | None, src: str, extra: str = "") -> str:
    r2 = "CASE WHEN regr_syy(y, x) = 0 THEN 0.0 ELSE regr_r2(y, x) END"
    r2 = rdbl(r2, r2_digits) if r2_digits is not None else r2
    return f"""f AS (SELECT {extra}regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_slope(y, x) AS slope,
             regr_intercept(y, x) AS intercept, {r2} AS r2,
             min(x) FILTER (WHERE y IS NOT NULL) AS lo, max(x) FILTER (WHERE y IS NOT NULL) AS hi
      FROM (SELECT {x} AS x, {y} AS y{', fit_name' if extra else ''} FROM {src}) {'GROUP BY fit_name' if extra else ''}),
g AS (SELECT *, n >= 3 AND sxx > 0 AS ok FROM f)
SELECT {extra}CAST(n AS BIGINT) AS pairs, CASE WHEN ok THEN slope END AS slope,
       CASE WHEN ok THEN intercept END AS intercept, CASE WHEN ok THEN r2 END AS r_squared,
       CASE WHEN ok THEN list_transform(range({points}), lambda i: lo + i * ((hi - lo) / {points - 1}.0)) END AS trend_x,
       CASE WHEN ok THEN list_transform(range({points}), lambda i: intercept + slope * (lo + i * ((hi - lo) / {points - 1}.0))) END AS trend_y
FROM g"""


LINEAR_FIT_SQL = f"""{WITH_STANDINGS},
tc AS ({TEAM_CONVERSION_SELECT}),
st AS (SELECT 'xg_volume' AS fit_name, total_xg_for AS x, win_rate_pct AS y FROM tc
       UNION ALL SELECT 'conversion', conversion_rate, win_rate_pct FROM tc),
{_fit('x', 'y', 60, 3, 'st', extra='fit_name, ')}"""

CONCENTRATION_FIT_SQL = TOP_SCORER_SHARE_SQL.replace(
    "\nSELECT r.team", ",\ntss AS (SELECT r.team", 1) + f"),\n{_fit('top_scorer_pct', 'win_rate_pct', 100, None, 'tss')}"

TOP_ACCUMULATORS_SQL = f"""{WITH_PLAYERS},
s AS (SELECT max(season) AS season FROM pp),
cand AS (SELECT pp.*, ls.win_rate FROM pp JOIN ls ON pp.team = ls.team AND pp.league = ls.league
           AND pp.season = ls.season
         WHERE pp.season = (SELECT season FROM s) AND pp.match_appearances >= 5 AND pp.total_xg > 0
           AND pp.league IN ('la_liga', 'premier_league', 'serie_a') AND ls.win_rate >= 0.5),
b AS (SELECT CASE WHEN count(*) FILTER (WHERE win_rate >= 0.55) BETWEEN 1 AND 4 THEN 0.5 ELSE 0.55 END AS bar FROM cand)
SELECT player_name, team, league, total_xg, total_goals,
       {rdbl(ddiv('total_goals', 'total_xg'), 2)} AS conversion_rate, match_appearances
FROM cand WHERE win_rate >= (SELECT bar FROM b)
ORDER BY total_xg DESC NULLS LAST, player_name, team, league LIMIT 10"""

# Loads ------------------------------------------------------------------------------

WRITE_BRONZE_SQL = "SELECT * FROM match_sheets"

EARLIEST_MATCHES = f"""{ALIASES},
{_latest('match_sheets', 'ms_first', 'min')},
{_conform_matches('ms_first', 'first_matches')}"""

INGEST_MATCH_SHEETS_SQL = f"WITH {EARLIEST_MATCHES}\nSELECT * FROM first_matches"

READ_SLICE_SQL = f"""WITH {EARLIEST_MATCHES}
SELECT * FROM first_matches WHERE league = 'la_liga' AND season = '2023'"""

INGEST_PLAYER_GAMES_SQL = f"""WITH {ALIASES},
{_latest('player_games', 'pg_first', 'min')},
{_conform_players('pg_first', 'first_players')}
SELECT * FROM first_players"""

INGEST_LINEUPS_SQL = (CONFORM_LINEUPS_SQL.replace(
    "lu_fold AS (SELECT *, ", "lu_first AS (SELECT r.* FROM lineup_entries r JOIN (SELECT league, season, "
    "min(fetched_at) AS _f FROM lineup_entries GROUP BY league, season) x ON r.league = x.league AND "
    "r.season = x.season AND r.fetched_at = x._f),\nlu_fold AS (SELECT *, ", 1)
    .replace("FROM lineup_entries),\nconf_lineups", "FROM lu_first),\nconf_lineups", 1))

SLICE_INVENTORY_SQL = f"""WITH
{_latest('match_sheets', 'm', 'min')}, {_latest('player_games', 'p', 'min')}, {_latest('lineup_entries', 'l', 'min')}
SELECT 'matches' AS table_name, league, season, count(*) AS rows FROM m GROUP BY league, season
UNION ALL SELECT 'player_stats', league, season, count(*) FROM p GROUP BY league, season
UNION ALL SELECT 'lineups', league, season, count(*) FROM l GROUP BY league, season"""

RESUME_BACKFILL_SQL = SLICE_INVENTORY_SQL

INGEST_STATUS_SQL = """WITH f AS (
  SELECT 'matches' AS table_name, league, season, fetched_at, count(*) AS rows FROM match_sheets GROUP BY ALL
  UNION ALL SELECT 'player_stats', league, season, fetched_at, count(*) FROM player_games GROUP BY ALL
  UNION ALL SELECT 'lineups', league, season, fetched_at, count(*) FROM lineup_entries GROUP BY ALL)
SELECT table_name, league, season, fetched_at, rows,
       CASE WHEN fetched_at = min(fetched_at) OVER (PARTITION BY table_name, league, season)
            THEN 'loaded' ELSE 'skipped' END AS status
FROM f"""

INGEST_SELECTED_SLICES_SQL = """WITH chosen AS (SELECT * FROM (VALUES ('la_liga', '2023'), ('continental_cup', '2023')) c(league, season)),
tabs AS (SELECT * FROM (VALUES ('matches'), ('player_stats'), ('lineups')) t(table_name)),
n AS (
  SELECT 'matches' AS table_name, league, season, count(*) AS rows FROM match_sheets r
    WHERE fetched_at = (SELECT min(fetched_at) FROM match_sheets x WHERE x.league = r.league AND x.season = r.season)
    GROUP BY league, season
  UNION ALL SELECT 'player_stats', league, season, count(*) FROM player_games r
    WHERE fetched_at = (SELECT min(fetched_at) FROM player_games x WHERE x.league = r.league AND x.season = r.season)
    GROUP BY league, season
  UNION ALL SELECT 'lineups', league, season, count(*) FROM lineup_entries r
    WHERE fetched_at = (SELECT min(fetched_at) FROM lineup_entries x WHERE x.league = r.league AND x.season = r.season)
    GROUP BY league, season)
SELECT tabs.table_name, chosen.league, chosen.season, CAST(coalesce(n.rows, 0) AS BIGINT) AS rows,
       CASE WHEN n.rows IS NULL THEN 'missing' ELSE 'loaded' END AS status
FROM tabs CROSS JOIN chosen LEFT JOIN n ON n.table_name = tabs.table_name AND n.league = chosen.league
  AND n.season = chosen.season"""

RELOAD_SLICES_SQL = f"WITH {STAGE}\nSELECT * FROM cur_matches"
REPLACE_TABLE_SQL = RELOAD_SLICES_SQL

EXPORT_SEASON_SQL = f"{WITH_STANDINGS}\nSELECT * FROM ls WHERE season = '2023'"

UPSERT_SERVING_STANDINGS_SQL = (
    f"{WITH_STANDINGS},\n"
    + STAGE.replace(ALIASES + ",\n", "", 1)
    .replace("ms_cur", "ms_old").replace("max(fetched_at)", "min(fetched_at)")
    .replace("cur_matches", "old_matches").replace("stg_matches", "old_stg")
    .replace("tm_sides", "old_sides").replace("team_matches", "old_tm")
    + ",\nold_ls AS (" + STANDINGS_SELECT.replace("FROM team_matches", "FROM old_tm") + ")\n"
    + """SELECT * FROM old_ls WHERE NOT EXISTS (SELECT 1 FROM ls WHERE ls.season = '2024' AND ls.team = old_ls.team
           AND ls.league = old_ls.league AND ls.season = old_ls.season)
UNION ALL SELECT * FROM ls WHERE season = '2024'""")

MATCH_SUMMARY_SQL = f"""WITH {ALIASES},
cov AS (SELECT DISTINCT ON (competition_id, season_id) * FROM source_coverage),
ev AS (SELECT e.*, c.league, c.season FROM match_events e JOIN cov c
         ON e.competition_id = c.competition_id AND e.season_id = c.season_id),
flagged AS (SELECT e.match_id, e.team, e.league, e.season, e.type = 'Pressure' AS pr,
                   (e.type = 'Pass' AND coalesce(e.under_pressure, FALSE)) AS up,
                   coalesce({PROGRESSIVE}, FALSE) AS pc FROM ev e),
q AS (SELECT * FROM flagged WHERE pr OR up OR pc),
sl AS (SELECT match_id, min(league) AS league, min(season) AS season FROM q GROUP BY match_id),
s AS (SELECT q.match_id, CAST(f.match_date AS VARCHAR) AS match_date, f.home_team AS h, f.away_team AS a,
        count(*) FILTER (WHERE pr AND q.team = f.home_team) AS home_pressures,
        count(*) FILTER (WHERE pr AND q.team = f.away_team) AS away_pressures,
        count(*) FILTER (WHERE up AND q.team = f.home_team) AS home_under_pressure_passes,
        count(*) FILTER (WHERE up AND q.team = f.away_team) AS away_under_pressure_passes,
        count(*) FILTER (WHERE pc AND q.team = f.home_team) AS home_progressive_carries,
        count(*) FILTER (WHERE pc AND q.team = f.away_team) AS away_progressive_carries
      FROM q JOIN event_fixtures f ON q.match_id = f.match_id
      GROUP BY q.match_id, f.match_date, f.home_team, f.away_team)
SELECT s.match_id, s.match_date, coalesce(ah.canonical, {_fold('s.h')}) AS home_team,
       coalesce(aa.canonical, {_fold('s.a')}) AS away_team, sl.league, sl.season,
       home_pressures, away_pressures, home_under_pressure_passes, away_under_pressure_passes,
       home_progressive_carries, away_progressive_carries
FROM s JOIN sl ON s.match_id = sl.match_id
LEFT JOIN aliases ah ON ah.alias = {_fold('s.h')} LEFT JOIN aliases aa ON aa.alias = {_fold('s.a')}"""

INGEST_EVENTS_SQL = f"""WITH cov AS (SELECT DISTINCT ON (competition_id, season_id) * FROM source_coverage)
SELECT e.event_id, e.match_id, e.team, e.type, e.under_pressure, e.location, e.carry_end_location,
       coalesce({PROGRESSIVE}, FALSE) AS is_progressive_carry, c.league, c.season
FROM match_events e JOIN cov c ON e.competition_id = c.competition_id AND e.season_id = c.season_id"""

APPEND_NEW_SLICES_STREAM_SQL = f"""WITH {_latest('match_sheets', 'first', 'min')}
SELECT * FROM first"""

MATCH_EVENT_COUNTS_STREAM_SQL = (
    MATCH_EVENT_SUMMARY_SQL.split("\nSELECT s.match_id")[0]
    + "\nSELECT match_id, home_pressures, away_pressures, home_under_pressure_passes, "
      "away_under_pressure_passes, home_progressive_carries, away_progressive_carries FROM s")

RUN_DATA_TESTS_SQL = f"""WITH {STAGE},
{STAGED_PLAYERS},
{STAGED_LINEUPS},
nn AS ({CHECK_NOT_NULL_SQL.split('nn AS (', 1)[1].split(')' + chr(10) + 'SELECT table_name', 1)[0]})
SELECT 'not_null_' || replace(table_name, 'stage_', 'stg_') || '_' || column_name AS test_name, null_rows AS failing_rows FROM nn
UNION ALL SELECT 'accepted_values_stg_matches_result',
       count(*) FILTER (WHERE result IS NULL OR result NOT IN ('home_win', 'away_win', 'draw')) FROM stg_matches
UNION ALL SELECT 'assert_no_negative_xg', count(*) FILTER (WHERE home_xg < 0 OR away_xg < 0) FROM stg_matches
UNION ALL SELECT 'assert_match_has_two_teams', count(*) FROM (
  SELECT 1 FROM team_matches GROUP BY match_date, team, league, season HAVING count(*) > 1)"""

BUILD_MODELS_SQL = f"""WITH {STAGE},
{STAGED_PLAYERS},
{STAGED_LINEUPS},
{H2H},
{PP_CTES},
ls AS ({STANDINGS_SELECT}),
wp AS ({PROFILES_SELECT})
SELECT 'stage_matches' AS model, count(*) AS rows FROM stg_matches
UNION ALL SELECT 'stage_player_stats', count(*) FROM stg_players
UNION ALL SELECT 'stage_lineups', count(*) FROM stg_lineups
UNION ALL SELECT 'team_matches', count(*) FROM team_matches
UNION ALL SELECT 'winning_matches', count(*) FROM team_matches WHERE match_result = 'win'
UNION ALL SELECT 'head_to_head', count(*) FROM h2h
UNION ALL SELECT 'head_to_head_rates', count(*) FROM h2h
UNION ALL SELECT 'league_standings', count(*) FROM ls
UNION ALL SELECT 'winning_profiles', count(*) FROM wp
UNION ALL SELECT 'player_performance', count(*) FROM pp
UNION ALL SELECT 'tactical_analysis', count(*) FROM ls
UNION ALL SELECT 'team_comparison', count(*) FROM ls"""

APPROX_PRIMARY_POSITION_SQL = f"""WITH {ALIASES},
{STAGED_PLAYERS},
{PP_CTES}
SELECT a.player_name, a.team, a.league, a.season, b.position AS approx_position,
       a.match_appearances AS appearances
FROM pp_agg a LEFT JOIN pp_best b ON {_PK_JOIN}"""

CHECK_PLAUSIBILITY_SQL = f"""WITH {STAGE},
{STAGED_PLAYERS},
{STAGED_LINEUPS},
summary AS ({MATCH_SUMMARY_SQL}),
r AS (
  SELECT 'xg_non_negative' AS rule, count(*) FILTER (WHERE home_xg < 0 OR away_xg < 0) AS violations FROM stg_matches
  UNION ALL SELECT 'home_xg_below_10', count(*) FILTER (WHERE home_xg >= 10) FROM stg_matches
  UNION ALL SELECT 'minutes_non_negative', count(*) FILTER (WHERE minutes < 0) FROM stg_players
  UNION ALL SELECT 'carries_non_negative',
         count(*) FILTER (WHERE home_progressive_carries < 0 OR away_progressive_carries < 0) FROM summary
  UNION ALL SELECT 'team_names_lowercase',
         (SELECT count(*) FILTER (WHERE home_team <> lower(home_team) OR away_team <> lower(away_team)) FROM stg_matches)
         + (SELECT count(*) FILTER (WHERE team <> lower(team)) FROM stg_players)
         + (SELECT count(*) FILTER (WHERE team <> lower(team)) FROM stg_lineups)
  UNION ALL SELECT 'saves_mostly_null',
         CASE WHEN count(*) FILTER (WHERE saves IS NULL) * 1.0 / NULLIF(count(*), 0) <= 0.8 THEN 1 ELSE 0 END
         FROM conf_lineups)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r"""

SYNC_SERVING_MARTS_SQL = f"""WITH {STAGE},
{STAGED_PLAYERS},
{H2H},
{PP_CTES},
ls AS ({STANDINGS_SELECT}),
wp AS ({PROFILES_SELECT}),
c AS (
  SELECT 'league_standings' AS mart, count(*) AS n FROM ls WHERE season = '2023'
  UNION ALL SELECT 'winning_profiles', count(*) FROM wp WHERE season = '2023'
  UNION ALL SELECT 'player_performance', count(*) FROM pp WHERE season = '2023'
  UNION ALL SELECT 'tactical_analysis', count(*) FROM ls WHERE season = '2023'
  UNION ALL SELECT 'team_comparison', count(*) FROM ls WHERE season = '2023'
  UNION ALL SELECT 'head_to_head_rates', count(*) FROM h2h WHERE season = '2023')
SELECT mart, '2023' AS season, n AS rows_stored FROM c WHERE n > 0"""


def _contrast_part(contrast: str, by: list[str], metric: str, expr: str) -> str:
    cols = {"match_result": "CAST(NULL AS VARCHAR)", "is_home": "CAST(NULL AS BOOLEAN)",
            "league": "CAST(NULL AS VARCHAR)"}
    sel = ", ".join(f"{c} AS {c}" if c in by else f"{v} AS {c}" for c, v in cols.items())
    return (f"SELECT '{contrast}' AS contrast, {sel}, '{metric}' AS metric, {expr} AS value, "
            f"count(*) AS sample_size FROM wp GROUP BY {', '.join(by)}")


_M2 = {"avg_ppda": 3, "avg_opponent_ppda": 3, "avg_ppda_diff": 3, "avg_xg_for": 3, "avg_xg_against": 3,
       "avg_xg_diff": 3, "avg_goals_scored": 2, "avg_deep_completions": 1,
       "avg_opponent_deep_completions": 1}

_CONTRASTS = [
    ("pressing", ["match_result"], [("avg_ppda", "avg_ppda"), ("avg_opponent_ppda", "avg_opponent_ppda"),
                                    ("avg_ppda_diff", "avg_ppda_diff")]),
    ("xg_creation", ["match_result"], [("avg_xg_for", "avg_xg_for"), ("avg_xg_against", "avg_xg_against"),
                                       ("avg_xg_diff", "avg_xg_diff")]),
    ("finishing", ["match_result"], [("avg_goals", "avg_goals_scored"), ("avg_xg", "avg_xg_for"),
                                     ("goals_per_xg_ratio", None)]),
    ("territory", ["match_result"], [("avg_deep_completions", "avg_deep_completions"),
                                     ("avg_opponent_deep_completions", "avg_opponent_deep_completions"),
                                     ("deep_completion_advantage", None)]),
    ("venue", ["match_result", "is_home"], [("avg_ppda", "avg_ppda"), ("avg_xg_for", "avg_xg_for"),
                                            ("avg_goals", "avg_goals_scored")]),
    ("league", ["league", "match_result"], [("avg_ppda", "avg_ppda"), ("avg_xg_for", "avg_xg_for"),
                                            ("avg_xg_diff", "avg_xg_diff")]),
]


def _contrast_expr(metric: str, column: str | None) -> str:
    if column is not None:
        return _wm(column, _M2[column], 2)
    if metric == "goals_per_xg_ratio":
        return rdbl(ddiv("avg(avg_goals_scored)", "avg(avg_xg_for)"), 2)
    return rdiff_means("avg_deep_completions", "avg_opponent_deep_completions", 2, 1)


PROFILE_CONTRASTS_SQL = WITH_PROFILES + "\n" + "\nUNION ALL ".join(
    _contrast_part(name, by, metric, _contrast_expr(metric, column))
    for name, by, metrics in _CONTRASTS for metric, column in metrics)
