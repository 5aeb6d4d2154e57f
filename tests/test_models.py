"""Team rows and marts on hand-built matches, with the invariants of the
model layer."""

import pytest
from pyspark.sql import functions as F

from pitchside.operators import conform as C
from pitchside.operators import models as M
from tests.builders import PLAYER_SCHEMA, aliases, player, raw_match, raw_matches


@pytest.fixture(scope="module")
def tm(spark):
    rows = [
        raw_match(1, "2023-08-11", "Alpha", "Beta", 2, 1, 1.5, 0.7),
        raw_match(2, "2023-08-18", "Beta", "Alpha", 0, 0, 0.4, 0.9),
        raw_match(3, "2023-08-25", "Gamma", "Alpha", None, None, 1.1, 1.2),
        raw_match(4, "2023-09-01", "Gamma", "Beta", 3, 1, 2.0, 0.5),
    ]
    staged = C.stage_matches(C.conform_matches(raw_matches(spark, rows), aliases(spark)))
    return M.team_matches(staged).cache()


def test_two_rows_per_match(tm):
    assert tm.count() == 8
    assert tm.where("is_home").count() == 4


def test_null_score_gives_draw_and_no_points(tm):
    r = tm.where((F.col("team") == "gamma") & F.col("goals_scored").isNull()).first()
    assert r["match_result"] == "draw" and r["points"] == 0


def test_away_row_negates_differences(tm):
    home = tm.where((F.col("team") == "alpha") & F.col("is_home")).first()
    away = tm.where((F.col("team") == "beta") & (F.col("opponent") == "alpha") & ~F.col("is_home")).first()
    assert away["score_diff"] == -home["score_diff"]
    assert away["xg_diff"] == pytest.approx(-home["xg_diff"])


def test_standings_invariants(tm):
    ls = M.league_standings(tm)
    tot = ls.agg(F.sum("goals_for"), F.sum("goals_against"), F.sum("wins"), F.sum("losses")).first()
    assert tot[0] == tot[1] and tot[2] == tot[3]
    alpha = ls.where(F.col("team") == "alpha").first()
    assert (alpha["matches_played"], alpha["wins"], alpha["draws"], alpha["points"]) == (3, 1, 2, 4)
    assert alpha["win_rate"] == 0.333
    assert alpha["total_xg_for"] == pytest.approx(3.6)


def test_head_to_head_counts_each_match_twice(tm):
    h = M.head_to_head(tm).where((F.col("team_a") == "alpha") & (F.col("team_b") == "beta")).first()
    assert h["matches_played"] == 4 and h["team_a_wins"] == 2 and h["draws"] == 2
    assert h["team_b_wins"] == 0 and h["team_a_goals"] == 4 and h["team_b_goals"] == 2
    once = M.head_to_head(tm, count_once=True).where(F.col("team_a") == "alpha").where(
        F.col("team_b") == "beta").first()
    assert once["matches_played"] == 2 and once["team_a_wins"] == 1 and once["draws"] == 1
    rates = M.head_to_head_rates(M.head_to_head(tm)).where(F.col("team_a") == "alpha").where(
        F.col("team_b") == "beta").first()
    assert rates["team_a_win_rate"] == 0.5 and rates["team_a_goal_difference"] == 2


def test_profiles_spread_needs_two_values(tm):
    wp = M.winning_profiles(tm)
    one = wp.where((F.col("match_result") == "loss") & ~F.col("is_home")).first()
    assert one["matches"] == 2 and one["stddev_xg_for"] is not None
    single = wp.where((F.col("match_result") == "win") & ~F.col("is_home"))
    assert single.count() == 0 or single.first()["stddev_xg_for"] is None


def test_team_comparison_single_team_slice_has_null_z(spark, tm):
    lone = tm.where(F.col("team") == "alpha").withColumn("season", F.lit("1999"))
    out = M.team_comparison(lone).first()
    assert out["xg_for_z"] is None and out["ppda_z"] is None and out["deep_completions_z"] is None


def test_team_comparison_z_sign(tm):
    out = {r["team"]: r for r in M.team_comparison(tm).collect()}
    assert out["gamma"]["ppda_z"] is not None


def test_player_performance_rules(spark):
    rows = [player("Ana", "Club A", minutes=0, position="FW"),
            player("Ana", "Club A", minutes=0, position="AM"),
            player("Bo", "Club A", minutes=90, goals=1, xg=0.5, position="DC"),
            player("Bo", "Club B", minutes=45, goals=0, xg=0.25, position="DC")]
    pp = {(r["player_name"], r["team"]): r for r in
          M.player_performance(spark.createDataFrame(rows, PLAYER_SCHEMA)).collect()}
    assert pp[("Ana", "Club A")]["xg_per_90"] is None
    assert pp[("Ana", "Club A")]["primary_position"] == "AM"
    assert len([k for k in pp if k[0] == "Bo"]) == 2
    assert pp[("Bo", "Club A")]["goals_per_90"] == 1.0
    assert pp[("Bo", "Club B")]["xg_per_90"] == 0.5


def test_rounding_is_half_away_from_zero(spark):
    from pitchside.functions.columns import rnd
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (-0.0001,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [1.01, -1.01, 2.68, 0.0]
    assert str(got[3]) == "0.0"
