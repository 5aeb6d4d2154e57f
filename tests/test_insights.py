"""The jobs on sources side by side: independent SQL on whole tables, and hand-worked cases."""

import datetime as dt
import math

import numpy as np
import pytest

from pitchside.functions.poisson import result_chances
from pitchside.operators import events, forecast, matching, race
from pitchside.plans import insights as I
from tests.builders import aliases
from tests.compare import compare, duck

CASES = {
    "standings_over_time": (I.standings_over_time, I.STANDINGS_OVER_TIME_SQL),
    "rating_vs_form": (I.rating_vs_form, I.RATING_VS_FORM_SQL),
    "pressure_regains": (I.pressure_regains, I.PRESSURE_REGAINS_SQL),
    "possession_outcomes": (I.possession_outcomes, I.POSSESSION_OUTCOMES_SQL),
    "player_season_consistency": (I.player_season_consistency, I.PLAYER_SEASON_CONSISTENCY_SQL),
    "player_match_joined": (I.player_match_joined, I.PLAYER_MATCH_JOINED_SQL),
    "winning_event_profiles": (I.winning_event_profiles, I.WINNING_EVENT_PROFILES_SQL),
    "match_master": (I.match_master, I.MATCH_MASTER_SQL),
    "suggest_aliases": (I.suggest_aliases, I.SUGGEST_ALIASES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_duckdb_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    problems = compare(job(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}"), sql)
    assert not problems, f"{name}: " + "\n".join(problems)


TEAM_ROWS = "match_date date, team string, goals_scored long, goals_conceded long, points long, xg_for double, xg_against double"


def _team_rows(spark, matches):
    rows = []
    for day, home, away, scored, conceded, xg, other in matches:
        won = None if scored is None else (scored > conceded) - (scored < conceded)
        rows += [(dt.date(2023, 8, day), home, scored, conceded, {1: 3, 0: 1}.get(won, 0), xg, other),
                 (dt.date(2023, 8, day), away, conceded, scored, {-1: 3, 0: 1}.get(won, 0), other, xg)]
    return spark.createDataFrame(rows, TEAM_ROWS).selectExpr("*", "'l' as league", "'2023' as season")


def test_table_after_each_day(spark):
    tm = _team_rows(spark, [(1, "a", "b", 2, 0, 1.0, 1.0), (2, "c", "a", 0, 0, 1.0, 1.0), (3, "b", "c", None, None, 1.0, 1.0)])
    found = {(r.match_date.day, r.team): (r.played, r.points, r.goal_difference, r.position, r.points_behind)
             for r in race.standings_over_time(tm).collect()}
    assert found == {(1, "a"): (1, 3, 2, 1, 0), (1, "b"): (1, 0, -2, 3, 3), (1, "c"): (0, 0, 0, 2, 3),
                     (2, "a"): (2, 4, 2, 1, 0), (2, "b"): (1, 0, -2, 3, 4), (2, "c"): (1, 1, 0, 2, 3)}


def test_chances_equal_plain_sums():
    def plain(own, other):
        p, q = ([math.exp(-m) * m ** k / math.factorial(k) for k in range(100)] for m in (own, other))
        return sum(p[i] * sum(q[:i]) for i in range(100)), sum(a * b for a, b in zip(p, q))

    pairs = [(0.0, 0.0), (0.0, 1.3), (1.3, 0.0), (2.5, 0.7), (9.0, 11.0), (-1.0, 1.0)]
    win, draw = result_chances(*np.array(pairs).T)
    for i, (own, other) in enumerate(pairs):
        assert (win[i], draw[i]) == pytest.approx(plain(max(own, 0.0), other), abs=1e-12)
    # Large means: the chances of both sides and of a draw still add up to 1.
    a, b = np.array([900.0, 5e6, 1e9]), np.array([910.0, 5e6, 3.0])
    (win, draw), (loss, _) = result_chances(a, b), result_chances(b, a)
    assert win + draw + loss == pytest.approx(np.ones(3), abs=1e-6) and win[2] == 1.0


def test_deserved_points(spark):
    tm = _team_rows(spark, [(1, "a", "b", 1, 0, 1.5, 0.5), (2, "b", "a", 1, 1, 0.0, 0.0), (3, "a", "b", 1, 1, float("nan"), 1.0)])
    found = {r.team: r for r in race.expected_points_table(tm).collect()}
    assert (found["a"].matches, found["a"].points) == (2, 4) and found["b"].points == 1
    assert found["a"].expected_wins + found["b"].expected_wins + found["a"].expected_draws == pytest.approx(2.0)
    assert found["a"].expected_draws > 1 and found["a"].points_above_expected == pytest.approx(4 - found["a"].expected_points)


def test_ratings_belong_to_the_season_they_begin_in(spark):
    table = spark.createDataFrame([(t, "l", s, 1, 0.5, 1.0) for t, s in (("a", "2022"), ("a", "2023"), ("b", "2022"), ("a", "x"))],
                                  "team string, league string, season string, matches_played long, win_rate double, total_xg_difference double")
    days = [("A ", 1.0, "2022-08-01"), ("A", 2.0, "2023-06-30"), ("A", 3.0, "2023-06-30"), ("A", 9.0, "2023-07-15"), ("C", 5.0, "2022-09-01")]
    ratings = spark.createDataFrame([(t, e, dt.date.fromisoformat(d)) for t, e, d in days], "team string, elo double, rating_from date")
    found = {(r.team, r.season): r.elo for r in race.rating_vs_form(table, ratings, aliases(spark)).collect()}
    assert found == {("a", "2022"): 3.0, ("a", "2023"): None, ("b", "2022"): None, ("a", "x"): None}


EVENTS = ("event_id long, event_index long, match_id long, period long, minute long, second long, team string, type string, "
          "location array<double>, carry_end_location array<double>")


def test_regains_within_five_seconds(spark):
    rows = [(1, 0, 0, "a", "Pressure"), (1, 0, 0, "a", "Pressure"), (2, 0, 5, "a", "Interception"), (3, 0, 6, "b", "Pressure"),
            (4, 0, 58, "a", "Pressure"), (5, 1, 3, "a", "Ball Recovery"), (6, 1, 4, "a", "Pressure"), (7, 1, 10, "a", "Ball Recovery"),
            (8, 2, 0, "a", "Ball Recovery")]
    df = spark.createDataFrame([(i, i, 9, 1, m, s, t, k, None, None) for i, m, s, t, k in rows], EVENTS)
    found = {r.team: (r.pressures, r.regains) for r in events.pressure_regains(df).collect()}
    assert found == {"a": (3, 2), "b": (1, 0)}


def test_possessions_end_with_a_shot_or_the_other_team(spark):
    ahead = [0.0, 0.0], [20.0, 0.0]
    rows = [("a", "Pass"), ("a", "Carry"), ("b", "Pressure"), ("a", "Shot"), ("a", "Pass"), ("b", "Pass"), ("b", "Shot"), ("b", "Shot")]
    df = spark.createDataFrame([(i, i, 9, 1, 0, i, t, k, *(ahead if k == "Carry" else (None, None))) for i, (t, k) in enumerate(rows)], EVENTS)
    found = {r.team: tuple(r)[2:] for r in events.possession_outcomes(df).collect()}
    assert found == {"a": (2, 1, 1, 1, 1.0, 0.0), "b": (2, 0, 2, 0, None, 1.0)}


def test_player_links_need_one_fit_on_both_sides(spark):
    def game(player_id, player, team="A"):
        return (1, player_id, player, team, "2023-08-01 A-B", "FW", 90, 0, 0, 0.1, 0.0, "l", "2023")

    own = spark.createDataFrame([game(1, "Zoë"), game(1, "Zoë"), game(2, "Ann"), game(3, "Bo"), game(4, "BO "), game(5, "Cy")],
                                "game_id long, player_id long, player string, team string, game string, position string, minutes long, "
                                "goals long, assists long, xg double, xa double, league string, season string")
    numbers = [c for c in matching.LINEUP_DETAILS if c not in ("is_home", "lineup_position")]
    other = spark.createDataFrame([("2023-08-01 A-B", None, p, " a", True, "Forward", *[n] * len(numbers)) for p, n in (
        ("zoe", "1.0"), ("zoe", "1"), ("ann", "1"), ("ann", "2"), ("bo", "3"))],
        "game string, date string, player string, team string, is_home boolean, position string, " + ", ".join(f"{c} string" for c in numbers))
    joined = matching.player_match_joined(own, other, aliases(spark))
    found = {r.player_id: (r.linked, r.saves) for r in joined.collect()}
    # Players are too many for a broadcast, however small their files are.
    assert "BroadcastHashJoin [match_date" not in joined._jdf.queryExecution().executedPlan().toString()
    assert found == {1: (True, 1), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_forecast_sees_only_earlier_dates(spark):
    shape = ("league string, season string, game_id long, match_date date, home_team string, away_team string, home_goals long, "
             "away_goals long, home_xg double, away_xg double")

    def season(late):
        start, rows = dt.date(2023, 1, 1), []
        for i in range(60):
            # Made up for the test: club 0 wins at home, club 3 loses, and one late result varies.
            home, away = i % 4, (i + 1 + i // 4 % 3) % 4
            goals = (late if i == 40 else 3 - home, away % 2)
            rows.append(("l", "2023", i, start + dt.timedelta(days=i), str(home), str(away), *goals, float(goals[0]), None if i % 7 else 1.0))
        return forecast.with_form(spark.createDataFrame(rows, shape))

    model = forecast.train_forecast(season(0))
    one, other = ({r.game_id: (r.p_home_win, r.p_draw, r.p_away_win) for r in forecast.forecast(season(late), model).collect()}
                  for late in (0, 9))
    assert all(sum(p) == pytest.approx(1.0) and min(p) > 0 for p in one.values())
    assert {i for i in one if one[i] != other[i]} and min(i for i in one if one[i] != other[i]) > 40
    strong, weak = ([p[0] for i, p in one.items() if i > 20 and i % 4 == home] for home in (0, 3))
    assert sum(strong) / len(strong) > sum(weak) / len(weak) + 0.2
    # Without a past, all results are equally likely.
    nothing = forecast.train_forecast(season(0).limit(0))
    assert forecast.forecast(season(0).limit(1), nothing).first()["p_draw"] == pytest.approx(1 / 3)
