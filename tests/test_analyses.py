"""Radar, fits, rankings and the player selections on hand-built marts."""

import pytest
from pitchside.operators import teams as T

WP_SCHEMA = ("league string, season string, match_result string, is_home boolean, matches bigint, "
             "avg_goals_scored double, avg_goals_conceded double, avg_xg_for double, "
             "avg_xg_against double, avg_xg_diff double, avg_np_xg_for double, "
             "avg_np_xg_against double, avg_ppda double, avg_opponent_ppda double, "
             "avg_ppda_diff double, avg_deep_completions double, avg_opponent_deep_completions double, "
             "stddev_xg_for double, stddev_ppda double")


def wp_row(league, result, xg, goals, ppda, deep, xga, matches=10, home=True, season="2023"):
    def minus(a, b):
        return None if a is None or b is None else a - b

    return (league, season, result, home, matches, goals, 1.0, xg, xga, minus(xg, xga), xg, xga,
            ppda, 10.0, minus(ppda, 10.0), deep, 5.0, 0.3, 2.0)


@pytest.mark.parametrize("points,expect_fit", [([(1.0, 2.0), (2.0, 4.0)], False),
                                               ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], True)])
def test_linear_fit_needs_three_pairs(spark, points, expect_fit):
    df = spark.createDataFrame(points, "x double, y double")
    r = T.linear_fit(df, "x", "y").first()
    assert (r["slope"] is not None) is expect_fit
    if expect_fit:
        assert len(r["trend_x"]) == 60 and r["trend_x"][0] == 1.0 and r["trend_x"][-1] == 3.0
        assert r["trend_y"][0] == pytest.approx(r["intercept"] + r["slope"])


def test_linear_fit_constant_y_and_constant_x(spark):
    flat = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert T.linear_fit(flat, "x", "y").first()["r_squared"] == 0.0
    upright = spark.createDataFrame([(1.0, 5.0), (1.0, 6.0), (1.0, 7.0)], "x double, y double")
    r = T.linear_fit(upright, "x", "y").first()
    assert r["slope"] is None and r["trend_x"] is None


LS_SCHEMA = ("team string, league string, season string, total_xg_for double, total_xg_against double, "
             "avg_ppda double, goals_for bigint, win_rate double, points bigint")


def test_three_pillar_keeps_rank_ties(spark):
    ls = spark.createDataFrame([("a", "l", "2023", 50.0, 30.0, 9.0, 50, 0.5, 60),
                                ("b", "l", "2023", 50.0, 30.0, 9.0, 40, 0.4, 50),
                                ("c", "l", "2023", 40.0, 45.0, None, 30, 0.2, 30)], LS_SCHEMA)
    out = {r["team"]: r for r in T.three_pillar_ranking(ls).collect()}
    assert out["a"]["rank_xg"] == out["b"]["rank_xg"] == 1
    assert out["c"]["rank_pressing"] == 3 and out["c"]["combined_rank"] == 9


def test_quadrants_use_exact_median(spark):
    tc = spark.createDataFrame([("a", 10.0, 1.2), ("b", 20.0, 0.8), ("c", 30.0, None), ("d", 40.0, 1.0)],
                               "team string, total_xg_for double, conversion_rate double")
    out = {r["team"]: r for r in T.conversion_quadrants(tc).collect()}
    assert out["a"]["median_xg"] == 25.0
    assert out["b"]["high_xg"] is False and out["c"]["high_xg"] is True
    assert out["c"]["converts_above_one"] is None and out["d"]["converts_above_one"] is False


PP_SCHEMA = ("player_name string, team string, league string, season string, match_appearances bigint, "
             "total_xg double, total_goals bigint")
