"""Event-level metrics: progressive carries and per-match pressing counts.

Events are the largest table. They are flagged with column expressions,
filtered to the qualifying rows and reduced by one ``groupBy`` (with
map-side partial counts) before any join, so the join to fixtures sees one
row per match and team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import ratio
from pitchside.operators.conform import normalize_team_names

#: Minimum carry length for a progressive carry, in pitch units (no
#: conversion is applied, as in the source metric).
PROGRESSIVE_CARRY_MIN = 9.11


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def progressive_carry(min_distance: float = PROGRESSIVE_CARRY_MIN) -> Column:
    """True for a ``Carry`` whose end lies ahead of its start by at least
    ``min_distance``; false (never NULL) otherwise, including for missing
    or NaN coordinates."""
    sx, sy = F.get("location", 0), F.get("location", 1)
    ex, ey = F.get("carry_end_location", 0), F.get("carry_end_location", 1)
    dist = F.sqrt((ex - sx) * (ex - sx) + (ey - sy) * (ey - sy))
    cond = ((F.col("type") == "Carry") & _finite(sx) & _finite(sy) & _finite(ex) & _finite(ey)
            & (ex > sx) & (dist >= F.lit(min_distance)))
    return F.coalesce(cond, F.lit(False))


def flag_progressive_carries(events: DataFrame,
                             min_distance: float = PROGRESSIVE_CARRY_MIN) -> DataFrame:
    """Adds ``is_progressive_carry`` to every event row."""
    return events.withColumn("is_progressive_carry", progressive_carry(min_distance))


COUNT_COLUMNS = ["pressures", "under_pressure_passes", "progressive_carries"]


def team_event_counts(events: DataFrame, keys: tuple[str, ...] = (), keep_zeros: bool = False) -> DataFrame:
    """Per (match_id, team, *keys): pressures, passes under pressure and
    progressive carries. Teams with none of the three have no row, unless
    ``keep_zeros`` asks for one."""
    if "is_progressive_carry" not in events.columns:
        events = flag_progressive_carries(events)
    t = F.col("type")
    pressure = t == "Pressure"
    up_pass = (t == "Pass") & F.coalesce(F.col("under_pressure"), F.lit(False))
    carry = F.col("is_progressive_carry")
    return ((events if keep_zeros else events.where(pressure | up_pass | carry))
            .groupBy("match_id", "team", *keys)
            .agg(F.count_if(pressure).alias("pressures"),
                 F.count_if(up_pass).alias("under_pressure_passes"),
                 F.count_if(carry).alias("progressive_carries")))


def _side_sums() -> list[Column]:
    out = []
    for c in COUNT_COLUMNS:
        for side in ("home", "away"):
            hit = F.col("team") == F.col(f"_{side}_raw")
            out.append(F.sum(F.when(hit, F.col(c)).otherwise(F.lit(0))).cast("bigint")
                       .alias(f"{side}_{c}"))
    return out


SUMMARY_COUNTS = [f"{s}_{c}" for c in COUNT_COLUMNS for s in ("home", "away")]


def match_event_summary(counts: DataFrame, fixtures: DataFrame, aliases: DataFrame,
                        extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per match with home and away versions of each count.

    Sides are matched on the fixture's raw names; names are normalised
    afterwards. A count row whose match is not among the fixtures fails the
    job with a clear error rather than being dropped; counts made with
    ``keep_zeros`` extend that to matches without a counted event. A match
    with no counted event has no row.
    """
    fx = fixtures.select(
        "match_id", F.col("match_date").cast("string").alias("_date"),
        F.col("home_team").alias("_home_raw"), F.col("away_team").alias("_away_raw"),
        F.lit(True).alias("_known"),
    ).dropDuplicates(["match_id"])
    # Counts hold a few rows per match and fixtures one, so this join has no
    # hot key and needs no broadcast.
    j = counts.join(fx, "match_id", "left")
    checked = F.when(F.col("_known").isNull(),
                     F.raise_error(F.concat(F.lit("event for unknown match_id "),
                                            F.col("match_id").cast("string")))
                     ).otherwise(F.col("_date"))
    j = j.withColumn("match_date", checked)
    g = j.groupBy("match_id", "match_date", "_home_raw", "_away_raw", *extra_keys).agg(
        *_side_sums(), F.sum(sum(F.col(c) for c in COUNT_COLUMNS)).alias("_counted")).where("_counted > 0")
    g = g.withColumnsRenamed({"_home_raw": "home_team", "_away_raw": "away_team"})
    g = normalize_team_names(g, ["home_team", "away_team"], aliases)
    return g.select("match_id", "match_date", "home_team", "away_team", *extra_keys, *SUMMARY_COUNTS)


REGAINS = ("Ball Recovery", "Interception")


def pressure_regains(events: DataFrame, within: int = 5) -> DataFrame:
    """Per (match_id, team) with a pressure: pressures, those followed by a
    regain of the same team at most ``within`` seconds later, and their share.

    Events are first counted per second of a period, so that the window over
    the next seconds has a few thousand rows at most, whatever the number of
    events. Copies of an event count once.
    """
    pressure = F.col("type") == "Pressure"
    moments = ["match_id", "team", "period", "at"]
    own = (events.where(pressure | F.col("type").isin(*REGAINS))
           .select("event_id", "match_id", "team", "period", (F.col("minute") * 60 + F.col("second")).alias("at"),
                   pressure.alias("pressure")).distinct())
    seconds = own.groupBy(*moments).agg(F.count_if("pressure").alias("n"), F.bool_or(~F.col("pressure")).alias("won"))
    soon = Window.partitionBy("match_id", "team", "period").orderBy("at").rangeBetween(0, within)
    found = seconds.withColumn("regained", F.when(F.bool_or("won").over(soon), F.col("n")).otherwise(F.lit(0)))
    out = found.groupBy("match_id", "team").agg(F.sum("n").alias("pressures"), F.sum("regained").alias("regains"))
    return out.where("pressures > 0").withColumn("regain_rate", ratio("regains", "pressures"))


POSSESSION_TYPES = ("Pass", "Ball Receipt*", "Carry", "Dribble", "Shot")


def possession_outcomes(events: DataFrame) -> DataFrame:
    """Per (match_id, team): possessions with and without a progressive carry,
    and how often each kind ends in a shot.

    A possession is an unbroken run of on-ball events of one team within a
    period; a shot ends it. Copies of an event count once.
    """
    own = (events.where(F.col("type").isin(*POSSESSION_TYPES))
           .select("event_id", "event_index", "match_id", "period", "team", (F.col("type") == "Shot").alias("shot"),
                   progressive_carry().alias("carry")).dropDuplicates(["event_id"]))
    line = Window.partitionBy("match_id", "period").orderBy("event_index", "event_id")
    begins = F.coalesce((F.lag("team").over(line) != F.col("team")) | F.lag("shot").over(line), F.lit(True))
    runs = (own.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(line))
            .groupBy("match_id", "period", "run", "team").agg(F.bool_or("shot").alias("shot"), F.bool_or("carry").alias("carry")))
    shot, carry = F.col("shot"), F.col("carry")
    out = runs.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("possessions"), F.count_if(carry).alias("carried_possessions"),
        F.count_if(shot).alias("shots"), F.count_if(shot & carry).alias("carried_shots"))
    return out.withColumns({
        "carried_shot_rate": ratio("carried_shots", "carried_possessions"),
        "other_shot_rate": ratio(F.col("shots") - F.col("carried_shots"),
                                 F.col("possessions") - F.col("carried_possessions"))})
