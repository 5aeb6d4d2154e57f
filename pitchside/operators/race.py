"""The season as a race: the table after each match day, points that chances
deserved, ratings beside results, and chances of the title.

Team rows are summed per club and day before anything is compared, so the
windows below see one row per club and match day.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import col, finite, nan_to_null
from pitchside.functions.poisson import result_chances
from pitchside.operators.conform import AliasLookup, normalize_team_names

SLICE = ["league", "season"]
TEAM_KEY = ["team", "league", "season"]
#: How often the rest of a season is played out, in blocks that run as separate rows.
#: A chance is then off by 0.0025 at most, as a standard deviation.
DRAWS, BLOCK = 40_000, 1_000


def standings_over_time(tm: DataFrame) -> DataFrame:
    """The league table of each slice after each of its match days.

    Every club of the slice has a row for every date on which the slice has a
    result, with zeros before its first match. Clubs level on points and goal
    difference share a position. Matches without a score or a date don't count.
    """
    days = (tm.where(F.col("goals_scored").isNotNull() & F.col("goals_conceded").isNotNull()
                     & F.col("match_date").isNotNull())
            .groupBy(*SLICE, "match_date", "team")
            .agg(F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"),
                 F.sum("goals_scored").alias("goals_for"),
                 F.sum(F.col("goals_scored") - F.col("goals_conceded")).alias("goal_difference")))
    grid = days.select(*SLICE, "match_date").distinct().join(days.select(*SLICE, "team").distinct(), SLICE)
    so_far = Window.partitionBy(*SLICE, "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
            for c in ("played", "points", "goals_for", "goal_difference")}
    table = grid.join(days, [*SLICE, "match_date", "team"], "left").withColumns(sums)
    day = Window.partitionBy(*SLICE, "match_date")
    return table.select(
        *SLICE, "match_date", "team", *sums,
        F.rank().over(day.orderBy(F.desc("points"), F.desc("goal_difference"))).cast("bigint").alias("position"),
        (F.max("points").over(day) - F.col("points")).alias("points_behind"))


@F.pandas_udf(T.StructType().add("win", "double").add("draw", "double"))
def _chances(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for own, other in batches:
        yield pd.DataFrame(dict(zip(("win", "draw"), result_chances(own.to_numpy(), other.to_numpy()), strict=True)))


def expected_points_table(tm: DataFrame) -> DataFrame:
    """Points of each club and season beside those that its chances deserved.

    The goals of both sides are independent Poisson variables with their xG as
    means. Matches without a score or an xG of both sides are left out.
    """
    known = tm.where(F.col("goals_scored").isNotNull() & F.col("goals_conceded").isNotNull()
                     & nan_to_null("xg_for").isNotNull() & nan_to_null("xg_against").isNotNull())
    rows = known.select(*TEAM_KEY, "points", _chances("xg_for", "xg_against").alias("chance"))
    sums = rows.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points"),
        F.sum("chance.win").alias("expected_wins"), F.sum("chance.draw").alias("expected_draws"))
    deserved = F.col("expected_wins") * 3 + F.col("expected_draws")
    return sums.select("*", deserved.alias("expected_points"),
                       (F.col("points") - deserved).alias("points_above_expected"))


def season_of(date: str) -> Column:
    """Start year, as text, of the season that a date from August to June lies in; NULL in July."""
    year, month = F.year(col(date)), F.month(col(date))
    return F.when(month >= 8, year).when(month <= 6, year - 1).cast("string")


def rating_vs_form(standings: DataFrame, ratings: DataFrame, aliases: DataFrame | AliasLookup) -> DataFrame:
    """Each standings row with the club's latest rating of that season.

    A rating belongs to the one season in which its period begins, so each
    club and season has a single latest rating and no range has to be searched.
    Of ratings from the same day, the highest counts. Clubs without a rating
    have NULL.
    """
    rated = normalize_team_names(ratings.select("team", "elo", F.col("rating_from").cast("date").alias("rating_from")),
                                 ["team"], aliases)
    latest = (rated.withColumn("season", season_of("rating_from")).groupBy("team", "season")
              .agg(F.max(F.struct("rating_from", "elo")).alias("last")))
    return standings.join(latest, ["team", "season"], "left").select(
        *TEAM_KEY, "last.elo", "last.rating_from", "matches_played", "win_rate", "total_xg_difference")


def _sides(matches: DataFrame) -> DataFrame:
    """Both sides of each match with goals and usable xG; those of matches without a result are NULL."""
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()

    def side(own: str, other: str):
        def xg(name: str):
            return F.when(played & finite(name), F.greatest(F.col(name), F.lit(0.0)))

        return F.struct(F.col(f"{own}_team").alias("team"), F.when(played, F.col(f"{own}_goals")).alias("scored"),
                        F.when(played, F.col(f"{other}_goals")).alias("conceded"),
                        xg(f"{own}_xg").alias("xg"), xg(f"{other}_xg").alias("xg_against"))

    return matches.select(*SLICE, F.inline(F.array(side("home", "away"), side("away", "home"))))


def _play_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each club's share of first places when the fixtures left are drawn BLOCK times."""
    for batch in batches:
        for league, block, clubs, fixtures in batch[["league", "block", "clubs", "fixtures"]].itertuples(index=False):
            # A task that runs again draws the same numbers.
            random = np.random.default_rng([zlib.crc32(league.encode()), block])
            place = {c["team"]: i for i, c in enumerate(clubs)}
            points, difference, goals = (np.repeat(np.array([c[k] for c in clubs], np.int64)[:, None], BLOCK, axis=1)
                                         for k in ("points", "goal_difference", "goals_for"))
            for f in fixtures if fixtures is not None else ():
                home, away = place[f["home_team"]], place[f["away_team"]]
                h, a = random.poisson(f["home_mean"], BLOCK), random.poisson(f["away_mean"], BLOCK)
                for club, own, other in ((home, h, a), (away, a, h)):
                    points[club] += 3 * (own > other) + (own == other)
                    difference[club] += own - other
                    goals[club] += own
            first = np.ones(points.shape, bool)
            for measure in (points, difference, goals):
                seen = np.where(first, measure, np.iinfo(np.int64).min)
                first &= seen == seen.max(axis=0)
            yield pd.DataFrame({"league": league, "team": list(place), "title_chance": (first / first.sum(axis=0)).mean(axis=1)})


def title_race(matches: DataFrame) -> DataFrame:
    """Expected final points and chance of the title of each club, for one season's matches.

    Goals in the fixtures left are independent Poisson variables. A side's mean lies
    midway between its own mean xG and what its opponent concedes. Expected points are
    exact. Title chances come from playing the rest of the season out DRAWS times;
    clubs level on points, goal difference and goals share the title. Leagues without
    any xG are left out. A league's clubs and fixtures of one season are held in a row.
    """
    sides = _sides(matches)
    usual = sides.groupBy("league").agg(F.avg("xg").alias("usual")).where("usual is not null")
    won = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    clubs = (sides.groupBy(*SLICE, "team").agg(
        F.sum(won).alias("points"), F.count_if(F.col("scored").isNull()).alias("matches_left"),
        F.coalesce(F.sum(F.col("scored") - F.col("conceded")), F.lit(0)).alias("goal_difference"),
        F.coalesce(F.sum("scored"), F.lit(0)).alias("goals_for"), F.avg("xg").alias("attack"), F.avg("xg_against").alias("leak"))
        .join(usual, "league").withColumns({c: F.coalesce(c, "usual") for c in ("attack", "leak")}))

    def of(side: str) -> DataFrame:
        return clubs.select("league", F.col("team").alias(f"{side}_team"), F.col("attack").alias(f"{side}_attack"),
                            F.col("leak").alias(f"{side}_leak"))

    fixtures = (matches.where(F.col("home_goals").isNull() | F.col("away_goals").isNull())
                .join(of("home"), ["league", "home_team"]).join(of("away"), ["league", "away_team"])
                .select("league", "game_id", "home_team", "away_team",
                        ((F.col("home_attack") + F.col("away_leak")) / 2).alias("home_mean"),
                        ((F.col("away_attack") + F.col("home_leak")) / 2).alias("away_mean")))
    to_come = (fixtures.select("league", F.inline(F.array(*[
        F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_mean").alias("own"), F.col(f"{other}_mean").alias("other"))
        for own, other in (("home", "away"), ("away", "home"))])))
        .select("league", "team", _chances("own", "other").alias("chance"))
        .groupBy("league", "team").agg(F.sum(F.col("chance.win") * 3 + F.col("chance.draw")).alias("to_come")))
    seasons = (clubs.groupBy("league").agg(F.sort_array(F.collect_list(
        F.struct("team", "points", "goal_difference", "goals_for"))).alias("clubs"))
        .join(fixtures.groupBy("league").agg(F.sort_array(F.collect_list(
            F.struct("game_id", "home_team", "away_team", "home_mean", "away_mean"))).alias("fixtures")), "league", "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(DRAWS // BLOCK - 1)))))
    titles = (seasons.repartition("league", "block").mapInPandas(_play_out, "league string, team string, title_chance double")
              .groupBy("league", "team").agg(F.avg("title_chance").alias("title_chance")))
    return (clubs.join(to_come, ["league", "team"], "left").join(titles, ["league", "team"])
            .select(*SLICE, "team", "points", "matches_left",
                    (F.col("points") + F.coalesce("to_come", F.lit(0.0))).alias("expected_points"), "title_chance"))
