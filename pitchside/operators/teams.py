"""Team rankings, trends and regressions over the league-standings mart.

The rankings first average a team's seasons per ``(team, league)``; that
aggregate has one row per club, so sorting, ranking and the median run on
a table whose size is bounded by the number of clubs, not by match volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import mean_of_rounded, rnd, rnd_div
from pitchside.operators.common import sized_broadcast

CLUB_KEY = ["team", "league"]


def _season_scope(ls: DataFrame, season: str | None, leagues: Sequence[str] | None) -> DataFrame:
    if leagues is not None:
        if not list(leagues):
            raise ValueError("scope needs at least one league")
        ls = ls.where(F.col("league").isin(list(leagues)))
    if season is not None:
        ls = ls.where(F.col("season") == str(season))
    return ls


def standings_table(ls: DataFrame, season: str = "2023", leagues: Sequence[str] | None = None,
                    k: int = 40) -> DataFrame:
    """The displayed league table: top ``k`` by points, then goals scored."""
    return (_season_scope(ls, season, leagues)
            .orderBy(F.col("points").desc_nulls_last(), F.col("goals_for").desc_nulls_last(),
                     F.col("team").asc_nulls_last(), F.col("league").asc_nulls_last())
            .select("team", "league", "wins", "draws", "losses", "goals_for", "goals_against",
                    "total_xg_for", "avg_ppda", "points")
            .limit(k))


def season_trend(ls: DataFrame) -> DataFrame:
    """Per season, the average team's xG for and against, PPDA, deep
    completions and win rate, plus pressing intensity 10 ÷ rounded PPDA."""
    g = ls.groupBy("season").agg(
        mean_of_rounded("total_xg_for", 2).alias("_xf"),
        mean_of_rounded("total_xg_against", 2).alias("_xa"),
        mean_of_rounded("avg_ppda", 3).alias("_pp"),
        mean_of_rounded("avg_deep_completions", 1).alias("_dc"),
        mean_of_rounded("win_rate", 3).alias("_wr"),
    )
    out = g.select("season", rnd("_xf", 2).alias("avg_xg_for"), rnd("_xa", 2).alias("avg_xg_against"),
                   rnd("_pp", 2).alias("avg_ppda"), rnd("_dc", 1).alias("avg_deep"),
                   rnd("_wr", 3).alias("avg_win_rate"))
    return out.withColumn("pressing_intensity", rnd_div(F.lit(10), "avg_ppda", 3)).orderBy("season")


def club_means(ls: DataFrame) -> DataFrame:
    """Per (team, league), exact means over the club's seasons: ``X`` xG for,
    ``XA`` xG against, ``XD`` the difference of these two means, ``P`` PPDA,
    ``G`` goals for, ``W`` win rate and ``PT`` points (decimals, unrounded).
    A season without one of the two xG totals still counts for the other."""
    means = ls.groupBy(*CLUB_KEY).agg(
        F.sum(F.col("goals_for").cast("decimal(20,0)")).alias("_SG"), F.count("goals_for").alias("_NG"),
        F.sum(F.col("total_xg_for").try_cast("decimal(20,2)")).alias("_SX"),
        F.count("total_xg_for").alias("_NX"),
        mean_of_rounded("total_xg_for", 2).alias("X"),
        F.sum(F.col("total_xg_against").try_cast("decimal(20,2)")).alias("_SXA"),
        F.count("total_xg_against").alias("_NXA"),
        mean_of_rounded("total_xg_against", 2).alias("XA"),
        mean_of_rounded("avg_ppda", 3).alias("P"),
        mean_of_rounded("goals_for", 0).alias("G"),
        mean_of_rounded("win_rate", 3).alias("W"),
        mean_of_rounded("points", 0).alias("PT"),
    )
    # One division of exact sums, so that equal differences are equal numbers.
    def exact(sums: str, other: str) -> Column:
        return F.col(sums).cast("decimal(20,2)") * F.col(other).cast("decimal(9,0)")

    return means.withColumn("XD", F.try_divide(exact("_SX", "_NXA") - exact("_SXA", "_NX"),
                                               (F.col("_NX") * F.col("_NXA")).cast("decimal(6,0)")))


def _top(df: DataFrame, key: str, descending: bool, k: int, cols: Sequence) -> DataFrame:
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    return df.select(*cols).orderBy(order, F.col("team").asc_nulls_last(),
                                    F.col("league").asc_nulls_last()).limit(k)


def _points_and_rate() -> list[Column]:
    return [rnd("PT", 0).alias("avg_points"), rnd("W", 3).alias("avg_win_rate")]


def top_xg_creators(ls: DataFrame, k: int = 5) -> DataFrame:
    """Clubs with the highest mean season xG."""
    return _top(club_means(ls).withColumn("avg_xg_for", rnd("X", 2)), "avg_xg_for", True, k,
                ["team", "league", "avg_xg_for", *_points_and_rate()])


def top_defences(ls: DataFrame, k: int = 5) -> DataFrame:
    """Clubs with the lowest mean season xG against."""
    return _top(club_means(ls).withColumn("avg_xg_against", rnd("XA", 2)), "avg_xg_against", False,
                k, ["team", "league", "avg_xg_against", *_points_and_rate()])


def top_pressers(ls: DataFrame, k: int = 5) -> DataFrame:
    """Clubs with the lowest mean PPDA (the most pressing)."""
    return _top(club_means(ls).withColumn("avg_ppda", rnd("P", 2)), "avg_ppda", False, k,
                ["team", "league", "avg_ppda", *_points_and_rate()])


def top_xg_differential(ls: DataFrame, k: int = 5) -> DataFrame:
    """Clubs with the largest mean xG difference."""
    m = club_means(ls).withColumn("xg_diff", rnd(F.col("X") - F.col("XA"), 2))
    return _top(m, "xg_diff", True, k, ["team", "league", rnd("X", 2).alias("avg_xg_for"),
                                         rnd("XA", 2).alias("avg_xg_against"), "xg_diff",
                                         *_points_and_rate()])


def top_finishers(ls: DataFrame, k: int = 5) -> DataFrame:
    """Clubs scoring the most goals per unit of xG."""
    # G ÷ X as (sum goals × xG seasons) ÷ (sum xG × goal seasons), exactly.
    gx = rnd_div(F.col("_SG") * F.col("_NX"), F.col("_SX") * F.col("_NG"), 3, num_scale=0, den_scale=2)
    m = club_means(ls).withColumn("goals_per_xg", gx)
    return _top(m, "goals_per_xg", True, k, ["team", "league", rnd("G", 1).alias("avg_goals"),
                                              rnd("X", 2).alias("avg_xg_for"), "goals_per_xg",
                                              rnd("W", 3).alias("avg_win_rate")])


def three_pillar_ranking(ls: DataFrame, k: int = 5) -> DataFrame:
    """Ranks clubs by xG (descending), xG difference (descending) and PPDA
    (ascending) on unrounded means; ties share a rank and NULL ranks last.
    The lowest ``combined_rank`` comes first."""
    m = club_means(ls)
    everyone = Window.partitionBy()
    ranked = m.withColumns({
        "rank_xg": F.rank().over(everyone.orderBy(F.col("X").desc_nulls_last())).cast("bigint"),
        "rank_xg_diff": F.rank().over(everyone.orderBy(F.col("XD").desc_nulls_last())).cast("bigint"),
        "rank_pressing": F.rank().over(everyone.orderBy(F.col("P").asc_nulls_last())).cast("bigint"),
    }).withColumn("combined_rank", F.col("rank_xg") + F.col("rank_xg_diff") + F.col("rank_pressing"))
    return ranked.select(
        "team", "league", rnd("X", 2).alias("avg_xg_for"), rnd("XD", 2).alias("xg_diff"),
        rnd("P", 2).alias("avg_ppda"), rnd("W", 3).alias("win_rate"), rnd("PT", 0).alias("avg_points"),
        "rank_xg", "rank_xg_diff", "rank_pressing", "combined_rank",
    ).orderBy(F.col("combined_rank").asc_nulls_last(), F.col("team").asc_nulls_last(),
              F.col("league").asc_nulls_last()).limit(k)


def underperformers(ls: DataFrame, min_xg: float = 50, max_win_rate: float = 0.35,
                    k: int = 5) -> DataFrame:
    """Clubs with mean season xG above ``min_xg`` yet mean win rate below
    ``max_win_rate``, by xG descending."""
    m = club_means(ls).where((F.col("X") > F.lit(min_xg)) & (F.col("W") < F.lit(max_win_rate)))
    m = m.withColumn("avg_xg_for", rnd("X", 2))
    return _top(m, "avg_xg_for", True, k, ["team", "league", "avg_xg_for",
                                            rnd("W", 3).alias("avg_win_rate"),
                                            rnd("PT", 0).alias("avg_points")])


def overperformers(ls: DataFrame, min_win_rate: float = 0.4, max_xg: float = 40,
                   k: int = 5) -> DataFrame:
    """Clubs with mean win rate above ``min_win_rate`` on mean season xG
    below ``max_xg``, by win rate descending."""
    m = club_means(ls).where((F.col("W") > F.lit(min_win_rate)) & (F.col("X") < F.lit(max_xg)))
    m = m.withColumn("avg_win_rate", rnd("W", 3))
    return _top(m, "avg_win_rate", True, k, ["team", "league", "avg_win_rate",
                                              rnd("X", 2).alias("avg_xg_for"),
                                              rnd("PT", 0).alias("avg_points")])


def _pct(c: str, scale: int) -> Column:
    """``c`` (rounded to ``scale`` places) as a 1-place percentage."""
    return rnd(F.col(c).try_cast(f"decimal(20,{scale})") * 100, 1)


def team_conversion(ls: DataFrame, season: str = "2023",
                    leagues: Sequence[str] | None = None) -> DataFrame:
    """For one season: goals per xG, win rate as fraction and percentage."""
    return _season_scope(ls, season, leagues).select(
        "team", "league", "total_xg_for", "goals_for",
        rnd_div("goals_for", "total_xg_for", 3).alias("conversion_rate"),
        "win_rate", _pct("win_rate", 3).alias("win_rate_pct"), "points",
    )


def conversion_quadrants(tc: DataFrame) -> DataFrame:
    """Places each team by xG volume against the exact median and by
    conversion against 1.0; equality counts as not above. The median is
    one window over the season's team rows (one row per club)."""
    med = F.median("total_xg_for").over(Window.partitionBy())
    out = tc.withColumn("median_xg", med.cast("double"))
    return out.withColumns({
        "high_xg": F.col("total_xg_for") > F.col("median_xg"),
        "converts_above_one": F.col("conversion_rate") > F.lit(1.0),
    })


def _fit_columns(x: Column, y: Column, points: int, r2_digits: int | None) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    n = F.regr_count(y, x)
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    ok = (n >= 3) & (sxx > 0)
    slope = F.when(ok, F.regr_slope(y, x))
    intercept = F.when(ok, F.regr_intercept(y, x))
    r2 = F.when(ok, F.when(syy == 0, F.lit(0.0)).otherwise(F.regr_r2(y, x)))
    if r2_digits is not None:
        r2 = rnd(r2, r2_digits)
    lo, hi = F.min(F.when(both, x)), F.max(F.when(both, x))
    step = (hi - lo) / F.lit(float(points - 1))
    trend_x = F.when(ok, F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                                     lambda i: lo + i.cast("double") * step))
    return [n.cast("bigint").alias("pairs"), slope.alias("slope"), intercept.alias("intercept"),
            r2.alias("r_squared"), trend_x.alias("trend_x")]


def _with_trend_y(df: DataFrame) -> DataFrame:
    return df.withColumn("trend_y", F.transform("trend_x", lambda v: F.col("intercept") + F.col("slope") * v))


def linear_fit(df: DataFrame, x: str, y: str, points: int = 60,
               r2_digits: int | None = 3) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs, as one
    aggregate: slope, intercept, R² (0 for constant y) and ``points`` evenly
    spaced trend points. Fewer than 3 pairs or constant x gives no fit."""
    return _with_trend_y(df.agg(*_fit_columns(F.col(x), F.col(y), points, r2_digits)))


def win_rate_fits(tc: DataFrame, points: int = 60) -> DataFrame:
    """Win rate % against xG volume and against conversion, both fits in one
    pass over the stacked (fit, x, y) rows."""
    stacked = tc.select(F.inline(F.array(
        F.struct(F.lit("xg_volume").alias("fit_name"), F.col("total_xg_for").cast("double").alias("x"),
                 F.col("win_rate_pct").alias("y")),
        F.struct(F.lit("conversion").alias("fit_name"), F.col("conversion_rate").cast("double").alias("x"),
                 F.col("win_rate_pct").alias("y")),
    )))
    # One empty pair for each fit, so that a season without teams has its two rows as well.
    names = tc.sparkSession.createDataFrame([("xg_volume",), ("conversion",)], "fit_name string")
    empty = names.select("fit_name", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    g = (stacked.select("fit_name", "x", F.col("y").cast("double").alias("y")).unionByName(empty)
         .groupBy("fit_name").agg(*_fit_columns(F.col("x"), F.col("y"), points, 3)))
    return _with_trend_y(g)


def lowest_xg_seasons(ls: DataFrame, teams: DataFrame | Sequence[str], aliases: DataFrame,
                      k: int = 6, spark: SparkSession | None = None) -> DataFrame:
    """The ``k`` lowest-xG seasons of the listed clubs. Names may be in any
    spelling; they are normalised before matching, so only rows present in
    the data are returned."""
    from pitchside.operators.conform import normalize_team_names

    if not isinstance(teams, DataFrame):
        spark = spark or ls.sparkSession
        teams = spark.createDataFrame([(t,) for t in teams], "team string")
    wanted = normalize_team_names(teams.select(F.col(teams.columns[0]).alias("team")), ["team"],
                                  aliases).distinct()
    rows = ls.join(sized_broadcast(wanted), "team", "left_semi")
    return rows.select(
        "team", "league", "season", "total_xg_for",
        F.col("total_xg_difference").alias("xg_differential"), "wins", "losses", "win_rate",
        "goals_for",
    ).orderBy(F.col("total_xg_for").asc_nulls_last(), F.col("team").asc_nulls_last(),
              F.col("league").asc_nulls_last(), F.col("season").asc_nulls_last()).limit(k)


def latest_season(ls: DataFrame, leagues: Sequence[str] | None = None,
                  default: str = "2023") -> DataFrame:
    """Exactly one row: the greatest season (as text) among the leagues."""
    return _season_scope(ls, None, leagues).agg(
        F.coalesce(F.max("season"), F.lit(default)).alias("latest_season"))


def team_directory(ls: DataFrame) -> DataFrame:
    """Distinct (team, league) pairs, by team."""
    return ls.select("team", "league").distinct().orderBy("team", "league")
