"""Jobs that set sources and measures side by side: the title race by date,
deserved points, ratings, pressing, possessions, steady players and forecasts.

Jobs that SQL can express have DuckDB SQL beside them that computes the same from
the raw tables.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import events, forecast, matching, odds, players, race, strength
from pitchside.operators.common import pick_fetch
from pitchside.operators.conform import normalize_team_names
from pitchside.plans.jobs import match_summary_frame
from pitchside.plans.oracles import (
    ALIASES, CONFORMED_LINEUPS, MATCH_SUMMARY_SQL, PROGRESSIVE, STAGE, WITH_STANDINGS, _fold, _latest,
)
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables

LOG = logging.getLogger(__name__)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written by league and season, and read back."""
    path = S.table_path(S.fresh_folder(df.sparkSession, "store"), "insights", name)
    S.replace_table(df, path)
    return S.read_stored(df.sparkSession, path, df.schema)


def standings_over_time(spark: SparkSession, root: str) -> DataFrame:
    return race.standings_over_time(Tables(spark, root).team_matches)


STANDINGS_OVER_TIME_SQL = f"""WITH {STAGE},
known AS (SELECT * FROM team_matches WHERE goals_scored IS NOT NULL AND goals_conceded IS NOT NULL),
d AS (SELECT DISTINCT league, season, match_date FROM known),
t AS (SELECT DISTINCT league, season, team FROM known),
s AS (SELECT d.league, d.season, d.match_date, t.team, count(k.team) AS played,
             CAST(coalesce(sum(k.points), 0) AS BIGINT) AS points,
             CAST(coalesce(sum(k.goals_scored), 0) AS BIGINT) AS goals_for,
             CAST(coalesce(sum(k.goals_scored - k.goals_conceded), 0) AS BIGINT) AS goal_difference
      FROM d JOIN t ON d.league = t.league AND d.season = t.season
      LEFT JOIN known k ON k.league = d.league AND k.season = d.season AND k.team = t.team AND k.match_date <= d.match_date
      GROUP BY ALL)
SELECT s.*, (SELECT count(*) + 1 FROM s o WHERE o.league = s.league AND o.season = s.season AND o.match_date = s.match_date
             AND (o.points > s.points OR o.points = s.points AND o.goal_difference > s.goal_difference)) AS position,
       (SELECT max(o.points) FROM s o WHERE o.league = s.league AND o.season = s.season AND o.match_date = s.match_date)
       - s.points AS points_behind
FROM s"""


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    return race.expected_points_table(Tables(spark, root).team_matches)


def rating_vs_form(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return race.rating_vs_form(t.league_standings, t.team_ratings, t.aliases)


RATING_VS_FORM_SQL = f"""{WITH_STANDINGS},
rated AS (SELECT coalesce(a.canonical, {_fold('r.team')}) AS team, r.elo, r.rating_from
          FROM team_ratings r LEFT JOIN aliases a ON a.alias = {_fold('r.team')}),
best AS (SELECT ls.team, ls.league, ls.season, r.elo, r.rating_from,
                row_number() OVER (PARTITION BY ls.team, ls.league, ls.season
                                   ORDER BY r.rating_from DESC NULLS LAST, r.elo DESC NULLS LAST) AS n,
                ls.matches_played, ls.win_rate, ls.total_xg_difference
         FROM ls LEFT JOIN rated r ON r.team = ls.team AND regexp_full_match(ls.season, '[0-9]{{4}}')
           AND r.rating_from BETWEEN make_date(TRY_CAST(ls.season AS INT), 8, 1) AND make_date(TRY_CAST(ls.season AS INT) + 1, 6, 30))
SELECT team, league, season, elo, rating_from, matches_played, win_rate, total_xg_difference FROM best WHERE n = 1"""


def pressure_regains(spark: SparkSession, root: str) -> DataFrame:
    return events.pressure_regains(Tables(spark, root).match_events)


PRESSURE_REGAINS_SQL = """WITH e AS (SELECT DISTINCT event_id, match_id, team, period, 60 * minute + second AS at, type FROM match_events),
p AS (SELECT match_id, team, count(*) AS pressures, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM e r WHERE r.type IN ('Ball Recovery', 'Interception') AND r.match_id = e.match_id AND r.team = e.team
        AND r.period = e.period AND r.at BETWEEN e.at AND e.at + 5)) AS regains
      FROM e WHERE type = 'Pressure' GROUP BY match_id, team)
SELECT *, regains / pressures AS regain_rate FROM p"""


def possession_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return events.possession_outcomes(Tables(spark, root).match_events)


# A possession is named by the number of events at or before it after which possession passes on.
POSSESSION_OUTCOMES_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_id) * FROM match_events
  WHERE type IN ('Pass', 'Ball Receipt*', 'Carry', 'Dribble', 'Shot')),
n AS (SELECT *, lead(team) OVER w IS DISTINCT FROM team OR type = 'Shot' AS ends, coalesce({PROGRESSIVE}, FALSE) AS pc
      FROM e WINDOW w AS (PARTITION BY match_id, period ORDER BY event_index, event_id)),
r AS (SELECT *, coalesce(sum(CAST(ends AS INT)) OVER (PARTITION BY match_id, period ORDER BY event_index, event_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM n),
p AS (SELECT match_id, team, bool_or(pc) AS c, bool_or(type = 'Shot') AS s FROM r GROUP BY match_id, period, run, team)
SELECT match_id, team, count(*) AS possessions, count(*) FILTER (WHERE c) AS carried_possessions,
       count(*) FILTER (WHERE s) AS shots, count(*) FILTER (WHERE s AND c) AS carried_shots,
       count(*) FILTER (WHERE s AND c) / NULLIF(count(*) FILTER (WHERE c), 0) AS carried_shot_rate,
       count(*) FILTER (WHERE s AND NOT c) / NULLIF(count(*) FILTER (WHERE NOT c), 0) AS other_shot_rate
FROM p GROUP BY match_id, team"""


def player_season_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return players.player_season_consistency(normalize_team_names(pick_fetch(t.player_games), ["team"], t.aliases))


_APPEARANCES = f"""{_latest('player_games', 'pg_cur')},
own AS (SELECT DISTINCT ON (p.league, p.season, p.game_id, p.player_id) p.* EXCLUDE (team),
               coalesce(a.canonical, {_fold('p.team')}) AS team
        FROM pg_cur p LEFT JOIN aliases a ON a.alias = {_fold('p.team')})"""

PLAYER_SEASON_CONSISTENCY_SQL = f"""WITH {ALIASES},
{_APPEARANCES},
x AS (SELECT *, CASE WHEN NOT isnan(xg) THEN xg END AS gx FROM own),
n AS (SELECT team, league, season, count(DISTINCT game_id) AS team_matches FROM own GROUP BY ALL)
SELECT player AS player_name, x.team, x.league, x.season, count(*) AS appearances,
       count(*) FILTER (WHERE position <> 'Sub') AS starts, team_matches, sum(minutes) / (90 * team_matches) AS minutes_share,
       avg(minutes) AS avg_minutes, round(stddev_samp(minutes), 3) AS stddev_minutes, avg(gx) AS avg_xg,
       round(stddev_samp(gx), 3) AS stddev_xg
FROM x JOIN n ON n.team = x.team AND n.league = x.league AND n.season = x.season
GROUP BY player, x.team, x.league, x.season, team_matches"""


def player_match_joined(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(matching.player_match_joined(pick_fetch(t.player_games), t.lineup_entries, t.aliases), "player_matches")


_DETAILS = ", ".join(matching.LINEUP_DETAILS)
PLAYER_MATCH_JOINED_SQL = f"""WITH {ALIASES},
{_APPEARANCES},
{CONFORMED_LINEUPS.replace("l.league, l.season", "l.league, l.season, coalesce(split_part(l.game, ' ', 1), l.date) AS day")},
lu AS (SELECT DISTINCT day, team, {_fold('player_name')} AS name, position AS lineup_position,
              {_DETAILS.replace("lineup_position, ", "")} FROM conf_lineups),
fit AS (SELECT o.*, {_fold('o.player')} AS name, substr(o.game, 1, 10) AS day FROM own o),
pairs AS (SELECT f.league, f.season, f.game_id, f.player_id, count(*) AS records, {', '.join(f'any_value(lu.{c}) AS {c}' for c in matching.LINEUP_DETAILS)}
          FROM fit f JOIN lu ON lu.day = f.day AND lu.team = f.team AND lu.name = f.name
          WHERE NOT EXISTS (SELECT 1 FROM fit g WHERE g.day = f.day AND g.team = f.team AND g.name = f.name AND g.player_id <> f.player_id)
          GROUP BY f.league, f.season, f.game_id, f.player_id HAVING count(*) = 1)
SELECT f.game_id, f.player_id, f.league, f.season, CAST(f.day AS DATE) AS match_date, f.player AS player_name, f.team, f.position,
       f.minutes, f.goals, f.assists, f.xg, f.xa, p.records IS NOT NULL AS linked, {', '.join(f'p.{c}' for c in matching.LINEUP_DETAILS)}
FROM fit f LEFT JOIN pairs p ON p.league = f.league AND p.season = f.season AND p.game_id = f.game_id AND p.player_id = f.player_id"""


def winning_event_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return matching.winning_event_profiles(
        _stored(matching.matches_with_events(t.stage_matches, match_summary_frame(t)), "matches_with_events"))


def _event_means(side: str) -> str:
    other = {"home": "away", "away": "home"}[side]
    return ", ".join(f"m.{own}_{c} AS {name}{c}" for own, name in ((side, ""), (other, "opponent_"))
                     for c in matching.COUNT_COLUMNS)


_MEASURES = [f"{p}{c}" for p in ("", "opponent_") for c in matching.COUNT_COLUMNS]
WINNING_EVENT_PROFILES_SQL = f"""WITH {STAGE},
summary AS ({MATCH_SUMMARY_SQL}),
m AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY match_date, home_team, away_team) AS fits FROM summary) WHERE fits = 1),
x AS (SELECT t.*, m.match_id, {_event_means('home')} FROM team_matches t LEFT JOIN m
        ON CAST(m.match_date AS DATE) = t.match_date AND m.home_team = t.team AND m.away_team = t.opponent WHERE t.is_home
      UNION ALL SELECT t.*, m.match_id, {_event_means('away')} FROM team_matches t LEFT JOIN m
        ON CAST(m.match_date AS DATE) = t.match_date AND m.home_team = t.opponent AND m.away_team = t.team WHERE NOT t.is_home)
SELECT league, season, match_result, is_home, count(*) AS matches, count(match_id) AS covered_matches,
       {', '.join(f'avg({c}) AS avg_{c}' for c in _MEASURES)}
FROM x GROUP BY ALL"""


def suggest_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return matching.suggest_aliases(t.stage_matches, t.lineup_entries, t.event_fixtures, t.aliases)


SUGGEST_ALIASES_SQL = f"""WITH {STAGE},
lu AS (SELECT l.game_key, coalesce(a.canonical, {_fold('l.team')}) AS team, CAST(coalesce(split_part(l.game, ' ', 1), l.date) AS DATE) AS day
       FROM lineup_entries l LEFT JOIN aliases a ON a.alias = {_fold('l.team')}),
f AS (SELECT 'l' AS source, game_key AS id, min(day) AS day, min(team) AS h, max(team) AS a FROM lu
      GROUP BY game_key HAVING count(DISTINCT team) = 2
      UNION ALL SELECT 'e', match_id, CAST(match_date AS DATE), coalesce(x.canonical, {_fold('e.home_team')}),
                       coalesce(y.canonical, {_fold('e.away_team')})
      FROM event_fixtures e LEFT JOIN aliases x ON x.alias = {_fold('e.home_team')} LEFT JOIN aliases y ON y.alias = {_fold('e.away_team')}),
p AS (SELECT source, id, day, h AS club, a AS alias FROM f UNION ALL SELECT source, id, day, a, h FROM f),
o AS (SELECT match_date, team, min(opponent) AS canonical FROM team_matches GROUP BY ALL HAVING count(DISTINCT opponent) = 1)
SELECT alias, canonical, count(DISTINCT id) FILTER (WHERE source = 'l') AS lineup_matches,
       count(DISTINCT id) FILTER (WHERE source = 'e') AS event_matches
FROM p JOIN o ON o.match_date = p.day AND o.team = p.club
WHERE alias NOT IN (SELECT team FROM team_matches) GROUP BY alias, canonical"""


def match_master(spark: SparkSession, root: str) -> DataFrame:
    """The master list, stored in order of dates and read back."""
    t = Tables(spark, root)
    path = S.table_path(S.fresh_folder(spark, "store"), "insights", "match_master")
    found = matching.match_master(pick_fetch(t.match_sheets), t.event_fixtures, t.lineup_entries, t.aliases)
    found.repartitionByRange("match_date").sortWithinPartitions("match_date").write.parquet(path)
    return spark.read.parquet(path)


MATCH_MASTER_SQL = f"""WITH {ALIASES},
{_latest('match_sheets', 'ms')},
lu AS (SELECT l.game_key, coalesce(a.canonical, {_fold('l.team')}) AS team, CAST(coalesce(split_part(l.game, ' ', 1), l.date) AS DATE) AS day
       FROM lineup_entries l LEFT JOIN aliases a ON a.alias = {_fold('l.team')}),
f AS (SELECT 's' AS source, game_id AS id, CAST(substr(date, 1, 10) AS DATE) AS day, {_fold('home_team')} AS h, {_fold('away_team')} AS w,
             home_goals AS hs, away_goals AS ws FROM ms
      UNION SELECT 'f', match_id, CAST(match_date AS DATE), {_fold('home_team')}, {_fold('away_team')}, home_score, away_score FROM event_fixtures
      UNION SELECT 'l', game_key, min(day), min(team), max(team), NULL, NULL FROM lu GROUP BY game_key HAVING count(DISTINCT team) = 2),
n AS (SELECT source, id, day, coalesce(x.canonical, h) AS h, coalesce(y.canonical, w) AS w, hs, ws
      FROM f LEFT JOIN aliases x ON x.alias = h LEFT JOIN aliases y ON y.alias = w),
e AS (SELECT source, id, day, h AS a, w AS b, hs AS sa, ws AS sb FROM n WHERE h < w
      UNION ALL SELECT source, id, day, w, h, ws, hs FROM n WHERE h > w),
k AS (SELECT DISTINCT day, a, b FROM e WHERE day IS NOT NULL)
SELECT day AS match_date, a AS team_a, b AS team_b,
       min(id) FILTER (WHERE source = 's') AS game_id, min(id) FILTER (WHERE source = 'f') AS match_id,
       min(id) FILTER (WHERE source = 'l') AS game_key,
       count(DISTINCT source || id) > count(DISTINCT source) AS ambiguous,
       CASE WHEN count(DISTINCT source) FILTER (WHERE source <> 'l') = 2
             AND count(*) FILTER (WHERE source <> 'l' AND (sa IS NULL OR sb IS NULL)) = 0
            THEN count(DISTINCT sa || ':' || sb) FILTER (WHERE source <> 'l') = 1 END AS scores_agree
FROM k JOIN e USING (day, a, b) GROUP BY day, a, b"""


def win_drivers(spark: SparkSession, root: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    return odds.win_drivers(odds.factor_rows(Tables(spark, root).team_matches).checkpoint())


def _matches_once(t: Tables) -> DataFrame:
    """Raw match rows of each slice's latest fetch, copies once, with normalised club names."""
    sheets = pick_fetch(t.match_sheets).dropDuplicates(["league", "season", "game_id"])
    return normalize_team_names(sheets, ["home_team", "away_team"], t.aliases)


def club_strength(spark: SparkSession, root: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    return strength.club_strength(strength.pairings(_matches_once(Tables(spark, root))).checkpoint())


def title_race_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The title race of the running season, which is the latest one that has matches."""
    t = Tables(spark, root)
    S.ensure_checkpoint_dir(spark)
    latest = t.match_sheets.agg(F.max("season").alias("season"))
    return race.title_race(_matches_once(t).join(F.broadcast(latest), "season", "left_semi").checkpoint())


def predict_results(spark: SparkSession, root: str) -> DataFrame:
    """Chances of each result for every match of the running season. The model is
    trained on earlier seasons, stored, and read back to make the forecast."""
    t = Tables(spark, root)
    matches = _matches_once(t).withColumn(
        "match_date", F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd"))
    S.ensure_checkpoint_dir(spark)
    matches = forecast.with_form(matches).checkpoint()
    season = matches.agg(F.max("season")).first()[0]
    current = matches.where(F.col("season") == season)
    begins = current.agg(F.min("match_date")).first()[0]
    earlier = matches.where((F.col("season") < season) & (F.col("match_date") < F.lit(begins)))
    path = f"{S.fresh_folder(spark, 'store')}/forecast"
    forecast.train_forecast(earlier).save(path)
    found = forecast.forecast(current, LogisticRegressionModel.load(path))
    quality = forecast.forecast_quality(found, earlier).first()
    LOG.info("forecast of %s matches: log loss %s, %s by shares alone", *quality)
    return found.select("league", "game_id", "season", "match_date", "home_team", "away_team",
                        *[f"p_{r}" for r in forecast.RESULTS])
