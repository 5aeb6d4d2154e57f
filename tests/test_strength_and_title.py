"""Club strengths and title chances against plain solutions of small and whole tables."""

import math
import re
from itertools import product

import numpy as np
import pytest

from pitchside.operators import race
from pitchside.plans import insights as I

SHAPE = ("league string, season string, game_id long, home_team string, away_team string, home_goals long, away_goals long, "
         "home_xg double, away_xg double")


def _solve(matches):
    """Strengths and home advantage of one season by least squares with one more row per club."""
    teams = sorted({t for m in matches for t in m[:2]})
    a, b = np.zeros((len(matches) + len(teams), len(teams) + 1)), np.zeros(len(matches) + len(teams))
    for i, (home, away, margin) in enumerate(matches):
        a[i, teams.index(home)] += 1
        a[i, teams.index(away)] -= 1
        a[i, -1], b[i] = 1, margin
    a[len(matches):, :-1] = np.eye(len(teams))
    found = np.linalg.lstsq(a, b, rcond=None)[0]
    return dict(zip(teams, found[:-1], strict=True)), found[-1]


def _check(found, matches):
    by_season = {}
    for m in matches:
        if all(x is not None and math.isfinite(x) for x in (m.home_xg, m.away_xg)):
            by_season.setdefault(m.season, []).append((m.home_team, m.away_team, m.home_xg - m.away_xg))
    assert len(found) == sum(len({t for m in ms for t in m[:2]}) for ms in by_season.values())
    for season, played in by_season.items():
        strengths, advantage = _solve(played)
        for r in (r for r in found if r.season == season):
            assert r.strength == pytest.approx(strengths[r.team], abs=2e-6)
            assert r.home_advantage == pytest.approx(advantage, abs=2e-6)
            assert r.matches == sum(r.team in m[:2] for m in played)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strengths_solve_whole_seasons(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _check(I.club_strength(spark, root).collect(), I._matches_once(I.Tables(spark, root)).collect())


def test_title_race_equals_counting_all_results(spark):
    # Made up for the test: three clubs with two matches left, one league that is decided and level, one without xG.
    rows = [("l", "a", "b", 1, 0, 1.5, 0.5), ("l", "b", "c", 2, 1, 1.0, -1.0), ("l", "c", "a", None, None, None, None),
            ("l", "b", "a", 1, None, 9.0, 9.0), ("m", "x", "y", 1, 1, 1.0, None), ("n", "p", "q", 1, 0, None, float("nan"))]
    df = spark.createDataFrame([(g, "2024", i, *r) for i, (g, *r) in enumerate(rows)], SHAPE)
    found = {(r.league, r.team): r for r in race.title_race(df).collect()}
    assert set(found) == {("l", "a"), ("l", "b"), ("l", "c"), ("m", "x"), ("m", "y")}
    assert found["m", "x"].title_chance == found["m", "y"].title_chance == 0.5 and found["m", "x"].expected_points == 1.0
    # Mean xG made and conceded: a 1.5 and 0.5, b 0.75 and 0.75, c 0 and 1.
    means = {"ca": (0.25, 1.25), "ba": (0.625, 1.125)}
    sure, chance, expected = {"a": (3, 1, 1), "b": (3, 0, 2), "c": (0, -1, 1)}, dict.fromkeys("abc", 0.0), dict.fromkeys("abc", 0.0)
    for goals in product(range(9), repeat=4):
        p, table = 1.0, {t: list(v) for t, v in sure.items()}
        for (pair, mean), scored in zip(means.items(), (goals[:2], goals[2:]), strict=True):
            for i in (0, 1):
                own, other = scored[i], scored[1 - i]
                p *= math.exp(-mean[i]) * mean[i] ** own / math.factorial(own)
                for k, add in enumerate((3 * (own > other) + (own == other), own - other, own)):
                    table[pair[i]][k] += add
        first = [t for t in table if table[t] == max(table.values())]
        for t in table:
            expected[t] += p * table[t][0]
            chance[t] += p * (t in first) / len(first)
    for t in "abc":
        assert found["l", t].expected_points == pytest.approx(expected[t], abs=1e-3)
        assert found["l", t].title_chance == pytest.approx(chance[t], abs=0.015)
    assert (found["l", "a"].points, found["l", "a"].matches_left) == (3, 2)


def test_title_chances_of_whole_leagues_add_up(spark, data_dir):
    rows = I.title_race_forecast(spark, f"{data_dir}/sf0.01").collect()
    for league in {r.league for r in rows}:
        own = [r for r in rows if r.league == league]
        assert sum(r.title_chance for r in own) == pytest.approx(1.0)
        assert all(r.points <= r.expected_points <= r.points + 3 * r.matches_left for r in own)
