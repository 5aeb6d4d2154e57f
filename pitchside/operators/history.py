"""The revision history of matches: one row per version, with the time from
which and until which the source told it.

The fetches of a slice are its distinct fetch times. What a stored history holds
open is what the slice's last fetch told, so later fetches can be added without
looking at earlier ones again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.common import sized_broadcast
from pitchside.operators.conform import AliasLookup, normalize_team_names

SLICE = ["league", "season"]
MATCH = [*SLICE, "game_id"]
CONTENT = ["date", "home_team", "away_team", "home_goals", "away_goals", "home_xg", "away_xg", "home_np_xg",
           "away_np_xg", "home_ppda", "away_ppda", "home_deep", "away_deep"]
COLUMNS = [*MATCH, "valid_from", "valid_to", *CONTENT]


def _versions(told: DataFrame) -> DataFrame:
    """Versions from rows of (match, content, ``at``, ``valid_from``): ``at`` orders the
    fetches, and a version begins at the ``valid_from`` of its first row."""
    by_time = Window.partitionBy(*SLICE).orderBy("at")
    # One row per fetch, so this window stays small however many matches a slice has.
    fetches = (told.select(*SLICE, "at").distinct()
               .select(*SLICE, "at", F.row_number().over(by_time).alias("n"), F.lead("at").over(by_time).alias("next")))
    match = Window.partitionBy(*MATCH).orderBy("n")
    content = F.struct(*CONTENT)
    # Copies of a row share their fetch and go on as well.
    goes_on = (F.lag("n").over(match) >= F.col("n") - 1) & F.lag(content).over(match).eqNullSafe(content)
    return (told.join(sized_broadcast(fetches), [*SLICE, "at"])
            .withColumn("begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("version", F.sum("begins").over(match))
            .groupBy(*MATCH, "version")
            .agg(F.min_by(F.struct("valid_from", *CONTENT), "n").alias("first"), F.max_by("next", "n").alias("valid_to"))
            .select(*MATCH, "first.valid_from", "valid_to", *[f"first.{c}" for c in CONTENT]))


def match_history(sheets: DataFrame, aliases: DataFrame | AliasLookup, history: DataFrame | None = None) -> DataFrame:
    """All versions of the matches in raw ``sheets``, club names normalised.

    A version begins at a fetch that tells something else of the match than the
    slice's fetch before, or has it anew. It ends at the next fetch that tells
    something else or lacks the match; until then ``valid_to`` is NULL. Missing
    values equal each other, and copies of a row count once.

    With a ``history``, the result is the new history of those slices that
    ``sheets`` have later fetches of. A slice's fetches must be added in the order
    of time: rows that aren't later than the last known change are passed over.
    """
    told = (normalize_team_names(sheets.select(*MATCH, "fetched_at", *CONTENT), ["home_team", "away_team"], aliases)
            .withColumnRenamed("fetched_at", "at").withColumn("valid_from", F.col("at")))
    if history is None:
        return _versions(told)
    known = history.groupBy(*SLICE).agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("known"))
    later = told.join(sized_broadcast(known), SLICE, "left").where("known is null or at > known").drop("known")
    grown = sized_broadcast(later.select(*SLICE).distinct().join(known, SLICE))
    past = history.join(grown, SLICE)
    standing = past.where("valid_to is null").withColumnRenamed("known", "at").drop("valid_to")
    return (_versions(later.unionByName(standing))
            .unionByName(past.where("valid_to is not null").drop("known")))


def matches_as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The matches as they stood at ``time``: of each slice, its last fetch by then."""
    at = F.lit(time)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("valid_from", "valid_to"))
