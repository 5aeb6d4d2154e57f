"""The model layer: team-match rows and the marts built from them.

``team_matches`` unpivots each staged match into two team rows with one scan
(``inline`` over a two-element array). Every mart is one ``groupBy`` whose
partial aggregation runs before the shuffle, so a club or slice holding a
large share of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import mean_of_rounded, ratio, rnd, rnd_div
from pitchside.operators.common import exact_avg, exact_sum

TEAM_KEY = ["team", "league", "season"]

TEAM_MATCH_COLUMNS = [
    "match_date", "league", "season", "team", "opponent", "is_home", "goals_scored",
    "goals_conceded", "xg_for", "xg_against", "np_xg_for", "np_xg_against", "ppda",
    "opponent_ppda", "deep_completions", "opponent_deep_completions", "match_result",
    "points", "xg_diff", "score_diff",
]


def _side(home: bool):
    own, other = ("home", "away") if home else ("away", "home")
    sign = 1 if home else -1
    return F.struct(
        F.col(f"{own}_team").alias("team"),
        F.col(f"{other}_team").alias("opponent"),
        F.lit(home).alias("is_home"),
        F.col(f"{own}_score").alias("goals_scored"),
        F.col(f"{other}_score").alias("goals_conceded"),
        F.col(f"{own}_xg").alias("xg_for"),
        F.col(f"{other}_xg").alias("xg_against"),
        F.col(f"{own}_np_xg").alias("np_xg_for"),
        F.col(f"{other}_np_xg").alias("np_xg_against"),
        F.col(f"{own}_ppda").alias("ppda"),
        F.col(f"{other}_ppda").alias("opponent_ppda"),
        F.col(f"{own}_deep_completions").alias("deep_completions"),
        F.col(f"{other}_deep_completions").alias("opponent_deep_completions"),
        (F.col("xg_diff") * F.lit(float(sign))).alias("xg_diff"),
        (F.col("score_diff") * F.lit(sign)).alias("score_diff"),
    )


def team_matches(staged: DataFrame) -> DataFrame:
    """Two rows per staged match, one per team, with own and opponent
    measures, ``match_result`` and ``points`` (a NULL score is a draw worth
    0 points). The away row negates ``xg_diff`` and ``score_diff``."""
    rows = staged.select("match_date", "league", "season",
                         F.inline(F.array(_side(True), _side(False))))
    gs, gc = F.col("goals_scored"), F.col("goals_conceded")
    rows = rows.withColumns({
        "match_result": F.when(gs > gc, "win").when(gs < gc, "loss").otherwise("draw"),
        "points": F.when(gs > gc, 3).when(gs == gc, 1).otherwise(0).cast("bigint"),
        "score_diff": F.col("score_diff").cast("bigint"),
    })
    return rows.select(*TEAM_MATCH_COLUMNS)


def winning_matches(tm: DataFrame) -> DataFrame:
    """The team-match rows the team won."""
    return tm.where(F.col("match_result") == "win")


def _result_counts():
    r = F.col("match_result")
    return [
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(r == "win").alias("wins"),
        F.count_if(r == "draw").alias("draws"),
        F.count_if(r == "loss").alias("losses"),
        F.sum("points").alias("points"),
        F.sum("goals_scored").alias("goals_for"),
        F.sum("goals_conceded").alias("goals_against"),
        exact_sum("xg_for").alias("_xg_for"),
        exact_sum("xg_against").alias("_xg_against"),
        exact_avg("ppda").alias("_ppda"),
        F.avg("deep_completions").alias("_deep"),
    ]


STANDINGS_COLUMNS = [
    "team", "league", "season", "matches_played", "wins", "draws", "losses", "points",
    "goals_for", "goals_against", "goal_difference", "total_xg_for", "total_xg_against",
    "total_xg_difference", "avg_ppda", "avg_deep_completions", "win_rate",
]


def league_standings(tm: DataFrame) -> DataFrame:
    """League table per (team, league, season).

    xG totals are rounded to 2 places (the difference is taken before
    rounding), mean PPDA to 3, mean deep completions to 1, win rate to 3.
    Presentation order (points, then goal difference) is left to the caller.
    """
    g = tm.groupBy(*TEAM_KEY).agg(*_result_counts())
    return g.select(
        *TEAM_KEY, "matches_played", "wins", "draws", "losses", "points", "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        rnd("_xg_for", 2).alias("total_xg_for"),
        rnd("_xg_against", 2).alias("total_xg_against"),
        rnd(F.col("_xg_for") - F.col("_xg_against"), 2).alias("total_xg_difference"),
        rnd("_ppda", 3).alias("avg_ppda"),
        rnd("_deep", 1).alias("avg_deep_completions"),
        rnd(ratio("wins", "matches_played"), 3).alias("win_rate"),
    )


def standings_order(ls: DataFrame) -> DataFrame:
    """The league table's presentation order: points, then goal difference."""
    return ls.orderBy(F.col("points").desc_nulls_last(), F.col("goal_difference").desc_nulls_last(),
                      *TEAM_KEY)


H2H_KEY = ["team_a", "team_b", "league", "season"]


def head_to_head(tm: DataFrame, count_once: bool = False) -> DataFrame:
    """Record per alphabetical pair of clubs and slice.

    Both rows of each match are read, so every match counts twice in
    ``matches_played`` and the goal sums; rates and means are unaffected.
    ``count_once=True`` reads only the home rows instead.
    """
    if count_once:
        tm = tm.where(F.col("is_home"))
    a_is_team = F.coalesce(F.col("team") < F.col("opponent"), F.lit(False))
    r = F.col("match_result")
    rows = tm.select(
        F.when(a_is_team, F.col("team")).otherwise(F.col("opponent")).alias("team_a"),
        F.when(a_is_team, F.col("opponent")).otherwise(F.col("team")).alias("team_b"),
        "league", "season", a_is_team.alias("_a"), r,
        "goals_scored", "goals_conceded", "xg_for", "xg_against",
    )
    a = F.col("_a")
    g = rows.groupBy(*H2H_KEY).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if((a & (r == "win")) | (~a & (r == "loss"))).alias("team_a_wins"),
        F.count_if(r == "draw").alias("draws"),
        F.count_if((~a & (r == "win")) | (a & (r == "loss"))).alias("team_b_wins"),
        F.sum(F.when(a, F.col("goals_scored")).otherwise(F.col("goals_conceded"))).alias("team_a_goals"),
        F.sum(F.when(a, F.col("goals_conceded")).otherwise(F.col("goals_scored"))).alias("team_b_goals"),
        exact_avg(F.when(a, F.col("xg_for")).otherwise(F.col("xg_against"))).alias("_axg"),
        exact_avg(F.when(a, F.col("xg_against")).otherwise(F.col("xg_for"))).alias("_bxg"),
    )
    return g.select(*H2H_KEY, "matches_played", "team_a_wins", "draws", "team_b_wins",
                    "team_a_goals", "team_b_goals", rnd("_axg", 3).alias("team_a_avg_xg"),
                    rnd("_bxg", 3).alias("team_b_avg_xg"))


def head_to_head_rates(h2h: DataFrame) -> DataFrame:
    """The head-to-head mart: goal difference and each side's win rate."""
    return h2h.withColumns({
        "team_a_goal_difference": F.col("team_a_goals") - F.col("team_b_goals"),
        "team_a_win_rate": rnd(ratio("team_a_wins", "matches_played"), 3),
        "team_b_win_rate": rnd(ratio("team_b_wins", "matches_played"), 3),
    })


PROFILE_KEY = ["league", "season", "match_result", "is_home"]


def winning_profiles(tm: DataFrame) -> DataFrame:
    """Profile per slice, result and venue: means of goals (2 places), xG,
    npxG and PPDA (3 places), deep completions (1 place) and sample
    standard deviations of xG and PPDA."""
    g = tm.groupBy(*PROFILE_KEY).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("goals_scored").alias("_gs"), F.avg("goals_conceded").alias("_gc"),
        exact_avg("xg_for").alias("_xf"), exact_avg("xg_against").alias("_xa"),
        exact_avg(F.col("xg_for") - F.col("xg_against")).alias("_xd"),
        exact_avg("np_xg_for").alias("_nf"), exact_avg("np_xg_against").alias("_na"),
        exact_avg("ppda").alias("_pp"), exact_avg("opponent_ppda").alias("_op"),
        F.avg("deep_completions").alias("_dc"), F.avg("opponent_deep_completions").alias("_odc"),
        F.stddev_samp("xg_for").alias("_sx"), F.stddev_samp("ppda").alias("_sp"),
    )
    return g.select(
        *PROFILE_KEY, "matches",
        rnd("_gs", 2).alias("avg_goals_scored"), rnd("_gc", 2).alias("avg_goals_conceded"),
        rnd("_xf", 3).alias("avg_xg_for"), rnd("_xa", 3).alias("avg_xg_against"),
        rnd("_xd", 3).alias("avg_xg_diff"),
        rnd("_nf", 3).alias("avg_np_xg_for"), rnd("_na", 3).alias("avg_np_xg_against"),
        rnd("_pp", 3).alias("avg_ppda"), rnd("_op", 3).alias("avg_opponent_ppda"),
        rnd(F.col("_pp") - F.col("_op"), 3).alias("avg_ppda_diff"),
        rnd("_dc", 1).alias("avg_deep_completions"),
        rnd("_odc", 1).alias("avg_opponent_deep_completions"),
        rnd("_sx", 3).alias("stddev_xg_for"), rnd("_sp", 3).alias("stddev_ppda"),
    )


PLAYER_KEY = ["player_name", "team", "league", "season"]


def player_performance(players: DataFrame) -> DataFrame:
    """Season totals per player, club and slice; a mid-season move gives two
    rows. ``primary_position`` is the most frequent non-NULL position, the
    lowest by text order on ties."""
    g = players.groupBy(*PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("match_appearances"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("own_goals").alias("total_own_goals"),
        F.sum("shots").alias("total_shots"),
        exact_sum("xg").alias("_xg"), exact_sum("xa").alias("_xa"),
        exact_sum("xg_chain").alias("_chain"), exact_sum("xg_buildup").alias("_build"),
        F.sum("key_passes").alias("total_key_passes"),
        F.sum("yellow_card").alias("total_yellow_cards"),
        F.sum("red_card").alias("total_red_cards"),
        F.mode("position", deterministic=True).alias("primary_position"),
    )
    return g.select(
        *PLAYER_KEY, "match_appearances", "total_minutes", "total_goals", "total_assists",
        "total_own_goals", "total_shots",
        rnd("_xg", 3).alias("total_xg"), rnd("_xa", 3).alias("total_xa"),
        rnd("_chain", 3).alias("total_xg_chain"), rnd("_build", 3).alias("total_xg_buildup"),
        rnd_div(F.col("_xg") * 90, "total_minutes", 3, num_scale=9, den_scale=0).alias("xg_per_90"),
        rnd_div(F.col("total_goals") * 90, "total_minutes", 3, den_scale=0).alias("goals_per_90"),
        "total_key_passes", "total_yellow_cards", "total_red_cards", "primary_position",
    )


def approx_primary_position(players: DataFrame) -> DataFrame:
    """Most frequent position per player-season in one aggregation pass, the
    way the player mart's top-count does it. The count is exact, so the
    result is always within any approximation tolerance; ties go to the
    lowest position by text order."""
    return players.groupBy(*PLAYER_KEY).agg(
        F.mode("position", deterministic=True).alias("approx_position"),
        F.count(F.lit(1)).alias("appearances"),
    )


def tactical_analysis(tm: DataFrame) -> DataFrame:
    """Pressing and chance-creation profile per (team, league, season)."""
    g = tm.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("matches_played"),
        exact_avg("ppda").alias("_pp"), F.min("ppda").alias("_minp"),
        F.max("ppda").alias("_maxp"), F.stddev_samp("ppda").alias("_sdp"),
        exact_avg("opponent_ppda").alias("_op"),
        F.avg("deep_completions").alias("_dc"), F.sum("deep_completions").alias("_tdc"),
        exact_avg("xg_for").alias("_xf"), exact_avg("np_xg_for").alias("_nf"),
        F.count_if(F.col("match_result") == "win").alias("wins"),
    )
    return g.select(
        *TEAM_KEY, "matches_played",
        rnd("_pp", 3).alias("avg_ppda"), rnd("_minp", 3).alias("best_ppda"),
        rnd("_maxp", 3).alias("worst_ppda"), rnd("_sdp", 3).alias("ppda_consistency"),
        rnd("_op", 3).alias("avg_opponent_ppda"),
        rnd("_dc", 1).alias("avg_deep_completions"),
        rnd(F.col("_tdc").cast("double"), 1).alias("total_deep_completions"),
        rnd("_xf", 3).alias("avg_xg_for"), rnd("_nf", 3).alias("avg_np_xg_for"),
        "wins", rnd(ratio("wins", "matches_played"), 3).alias("win_rate"),
    )


def _zscore(value: str, invert: bool = False):
    slice_w = Window.partitionBy("league", "season")
    m = mean_of_rounded(value, 3).over(slice_w).cast("double")
    s = F.stddev_samp(value).over(slice_w)
    num = (m - F.col(value)) if invert else (F.col(value) - m)
    return rnd(F.try_divide(num, F.when(s != 0, s)), 2)


def team_comparison(tm: DataFrame) -> DataFrame:
    """League-table totals with z-scores of xG, pressing (sign inverted, so
    more pressing scores higher) and deep completions against the other
    teams of the same slice. A slice with one team, or identical values,
    gives NULL z-scores."""
    g = tm.groupBy(*TEAM_KEY).agg(
        *_result_counts(), exact_avg("xg_for").alias("_axf"),
        exact_avg("xg_against").alias("_axa"),
    )
    teams = g.select(
        *TEAM_KEY, "matches_played", "wins", "draws", "losses", "points", "goals_for",
        "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        rnd("_xg_for", 2).alias("total_xg_for"), rnd("_xg_against", 2).alias("total_xg_against"),
        rnd("_axf", 3).alias("avg_xg_for"), rnd("_axa", 3).alias("avg_xg_against"),
        rnd("_ppda", 3).alias("avg_ppda"), rnd("_deep", 1).alias("avg_deep_completions"),
        rnd(ratio("wins", "matches_played"), 3).alias("win_rate"),
    )
    return teams.withColumns({
        "xg_for_z": _zscore("avg_xg_for"),
        "ppda_z": _zscore("avg_ppda", invert=True),
        "deep_completions_z": _zscore("avg_deep_completions"),
    })
