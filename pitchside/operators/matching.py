"""Matching the records of different sources: players in a match, matches with
their events, and clubs whose names one source spells in an unknown way.

A link counts only if it is unambiguous on both sides. Both sides are brought
down to one row per key before they meet, so a join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import fold_name, text_to_int
from pitchside.operators.conform import AliasLookup, normalize_team_names
from pitchside.operators.events import COUNT_COLUMNS
from pitchside.operators.linking import lineup_date

#: What a linked lineup row adds to an appearance.
LINEUP_DETAILS = ["is_home", "lineup_position", "formation_place", "sub_in", "sub_out", "shots_on_target",
                  "fouls_committed", "fouls_suffered", "offsides", "saves", "goals_conceded"]
PLAYER_KEY = ["match_date", "team", "name"]


def _day(column) -> Column:
    return F.try_to_date(column, "yyyy-MM-dd")


def player_match_joined(appearances: DataFrame, lineups: DataFrame, aliases: DataFrame | AliasLookup) -> DataFrame:
    """Each appearance with the lineup source's record of the same player in the
    same match.

    Date, club and player name have to agree; names are compared without
    accents, case and surrounding space. ``linked`` is false, and the lineup's
    columns are NULL, if no lineup row fits, if different ones do, or if the row
    also fits another player. ``appearances`` are raw rows of one fetch per
    slice, and copies count once.
    """
    own = normalize_team_names(
        appearances.dropDuplicates(["league", "season", "game_id", "player_id"])
        .select("game_id", "player_id", "league", "season", _day(F.substring("game", 1, 10)).alias("match_date"),
                F.col("player").alias("player_name"), "team", "position", "minutes", "goals", "assists", "xg", "xa",
                fold_name("player").alias("name")), ["team"], aliases)
    numbers = [F.col(c) if c == "is_home" else text_to_int(c).alias(c) for c in LINEUP_DETAILS if c != "lineup_position"]
    records = normalize_team_names(
        lineups.select(_day(lineup_date()).alias("match_date"), "team", fold_name("player").alias("name"),
                       F.col("position").alias("lineup_position"), *numbers), ["team"], aliases)
    one_record = (records.distinct().groupBy(*PLAYER_KEY)
                  .agg(F.count(F.lit(1)).alias("records"), F.first(F.struct(*LINEUP_DETAILS)).alias("record"))
                  .where("records = 1"))
    one_player = own.groupBy(*PLAYER_KEY).agg(F.min("player_id").alias("a"), F.max("player_id").alias("b")).where("a = b")
    # Lineups compress so well that Spark takes millions of them for a small table and would broadcast them.
    links = one_record.join(one_player.hint("merge"), PLAYER_KEY, "left_semi").select(*PLAYER_KEY, "record")
    return own.join(links.hint("merge"), PLAYER_KEY, "left").select(
        "game_id", "player_id", "league", "season", "match_date", "player_name", "team", "position", "minutes", "goals",
        "assists", "xg", "xa", F.col("record").isNotNull().alias("linked"), *[f"record.{c}" for c in LINEUP_DETAILS])


MATCH_KEY = ["match_date", "home_team", "away_team"]


def matches_with_events(staged: DataFrame, summary: DataFrame) -> DataFrame:
    """Every staged match with its event counts, NULL where the event source has
    none. A match that fits several summary rows gets none of them."""
    counts = [c for c in summary.columns if c.endswith(tuple(COUNT_COLUMNS))]
    one = (summary.withColumn("match_date", _day("match_date")).groupBy(*MATCH_KEY)
           .agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in counts]).where("rows = 1"))
    return staged.join(one.withColumn("covered", F.lit(True)).drop("rows"), MATCH_KEY, "left").select(
        *staged.columns, F.coalesce("covered", F.lit(False)).alias("covered"), *counts)


def winning_event_profiles(matches: DataFrame) -> DataFrame:
    """Per slice, result and venue: matches, those with event data, and over
    these the mean counts of the team and of its opponent. ``matches`` comes
    from :func:`matches_with_events`."""
    def side(own: str, other: str) -> Column:
        gained, allowed = F.col(f"{own}_score"), F.col(f"{other}_score")
        return F.struct(
            F.when(gained > allowed, "win").when(gained < allowed, "loss").otherwise("draw").alias("match_result"),
            F.lit(own == "home").alias("is_home"),
            *[F.col(f"{own}_{c}").alias(c) for c in COUNT_COLUMNS],
            *[F.col(f"{other}_{c}").alias(f"opponent_{c}") for c in COUNT_COLUMNS])

    teams = matches.select("league", "season", "covered", F.inline(F.array(side("home", "away"), side("away", "home"))))
    measures = [*COUNT_COLUMNS, *(f"opponent_{c}" for c in COUNT_COLUMNS)]
    return teams.groupBy("league", "season", "match_result", "is_home").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("covered").alias("covered_matches"),
        *[F.avg(c).alias(f"avg_{c}") for c in measures])


def lineup_matches(lineups: DataFrame, aliases: DataFrame | AliasLookup) -> DataFrame:
    """(id, date, a, b): matches of the lineup source whose rows name exactly two
    clubs, in text order, with the earliest date of the rows."""
    rows = normalize_team_names(lineups.select("game_key", "team", _day(lineup_date()).alias("date")), ["team"], aliases)
    clubs = rows.groupBy("game_key", "team").agg(F.min("date").alias("date"))
    return (clubs.groupBy(F.col("game_key").alias("id"))
            .agg(F.min("date").alias("date"), F.min("team").alias("a"), F.max("team").alias("b"),
                 F.count(F.lit(1)).alias("clubs")).where("clubs = 2").drop("clubs"))


def suggest_aliases(staged: DataFrame, lineups: DataFrame, fixtures: DataFrame,
                    aliases: DataFrame | AliasLookup) -> DataFrame:
    """Club names that no match of ours has, each with the name that it seems to stand for.

    If another source has a match of a known club against an unknown name, and
    we have a single opponent of that club on that date, the unknown name is
    this opponent. Counts say how many matches of each source speak for it.
    Suggestions that contradict each other are all listed.
    """
    sides = (staged.select(F.col("match_date").alias("date"), F.inline(F.array(
        F.struct(F.col("home_team").alias("club"), F.col("away_team").alias("opponent")),
        F.struct(F.col("away_team").alias("club"), F.col("home_team").alias("opponent"))))))
    known = sides.select("club").distinct()
    opponents = (sides.groupBy("date", "club").agg(F.min("opponent").alias("canonical"), F.max("opponent").alias("other"))
                 .where("canonical = other").drop("other"))
    played = normalize_team_names(fixtures.select(
        F.col("match_id").alias("id"), _day("match_date").alias("date"), F.col("home_team").alias("a"),
        F.col("away_team").alias("b")), ["a", "b"], aliases)
    foreign = (lineup_matches(lineups, aliases).withColumn("lineup", F.lit(True))
               .unionByName(played.withColumn("lineup", F.lit(False))))
    pairs = foreign.select("id", "date", "lineup", F.inline(F.array(
        F.struct(F.col("a").alias("club"), F.col("b").alias("alias")),
        F.struct(F.col("b").alias("club"), F.col("a").alias("alias")))))
    unknown = pairs.join(known.withColumnRenamed("club", "alias"), "alias", "left_anti")
    return (unknown.join(opponents, ["date", "club"]).select("alias", "canonical", "lineup", "id").distinct()
            .groupBy("alias", "canonical")
            .agg(F.count_if("lineup").alias("lineup_matches"), F.count_if(~F.col("lineup")).alias("event_matches")))


def match_master(sheets: DataFrame, fixtures: DataFrame, lineups: DataFrame, aliases: DataFrame | AliasLookup) -> DataFrame:
    """One row per match that any source has, with the id that each source gives it.

    Sources agree on a match if they have the same two clubs on the same day,
    whichever is at home. ``ambiguous`` tells that a source has several ids for it.
    ``scores_agree`` is NULL unless match sheets and fixtures both know the score.
    Entries without a date, without a club, or with one club on both sides are left out.
    """
    def entries(df: DataFrame, source: str, key: str, date: Column, scores: tuple[str, str]) -> DataFrame:
        rows = df.select(F.col(key).alias(source), _day(F.substring(date, 1, 10)).alias("match_date"), "home_team", "away_team",
                         *[F.col(c).cast("bigint").alias(n) for c, n in zip(scores, ("home", "away"), strict=True)])
        return normalize_team_names(rows, ["home_team", "away_team"], aliases).withColumn("scored", F.lit(source))

    sides = normalize_team_names(lineups.select("game_key", "team", _day(F.substring(lineup_date(), 1, 10)).alias("match_date")),
                                 ["team"], aliases)
    squads = (sides.groupBy("game_key").agg(F.min("match_date").alias("match_date"), F.min("team").alias("home_team"),
                                            F.max("team").alias("away_team"), F.count_distinct("team").alias("clubs"))
              .where("clubs = 2").drop("clubs"))
    told = (entries(sheets, "game_id", "game_id", F.col("date"), ("home_goals", "away_goals"))
            .unionByName(entries(fixtures, "match_id", "match_id", F.col("match_date"), ("home_score", "away_score")), allowMissingColumns=True)
            .unionByName(squads, allowMissingColumns=True)
            .where("match_date is not null and home_team <> away_team"))
    swapped = F.col("home_team") > F.col("away_team")
    a, b = F.when(swapped, F.col("away")).otherwise(F.col("home")), F.when(swapped, F.col("home")).otherwise(F.col("away"))
    ids = ["game_id", "match_id", "game_key"]
    several = F.lit(False)
    for c in ids:
        several = several | F.coalesce(F.min(c) < F.max(c), F.lit(False))
    unknown = F.max(F.col("scored").isNotNull() & (a.isNull() | b.isNull()))
    return (told.groupBy("match_date", F.least("home_team", "away_team").alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"))
            .agg(*[F.min(c).alias(c) for c in ids], several.alias("ambiguous"),
                 F.when((F.min("scored") < F.max("scored")) & ~unknown, (F.min(a) == F.max(a)) & (F.min(b) == F.max(b))).alias("scores_agree")))
