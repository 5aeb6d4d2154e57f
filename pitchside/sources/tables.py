"""Access to the raw source tables of a data folder.

Every raw table is one Parquet dataset ``<root>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import conform as C
from pitchside.operators import models as M
from pitchside.operators.common import pick_fetch

RAW_TABLES = (
    "match_sheets", "player_games", "lineup_entries", "event_fixtures", "match_events",
    "competitions", "source_coverage", "team_ratings", "name_aliases",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The raw tables of one folder plus the current (latest-fetch) views the
    models start from. Attributes are read lazily and reused. ``until`` shows
    the tables as they stood at that time: only rows fetched by then."""

    def __init__(self, spark: SparkSession, root: str, until: datetime | None = None):
        self.spark = spark
        self.root = root
        self.until = until

    def raw(self, name: str) -> DataFrame:
        """Raw table ``name``, read once per instance."""
        if name not in self.__dict__:
            df = read_table(self.spark, self.root, name)
            if self.until is not None and "fetched_at" in df.columns:
                df = df.where(F.col("fetched_at") <= F.lit(self.until))
            self.__dict__[name] = df
        return self.__dict__[name]

    match_sheets = property(lambda self: self.raw("match_sheets"))
    player_games = property(lambda self: self.raw("player_games"))
    lineup_entries = property(lambda self: self.raw("lineup_entries"))
    event_fixtures = property(lambda self: self.raw("event_fixtures"))
    match_events = property(lambda self: self.raw("match_events"))
    competitions = property(lambda self: self.raw("competitions"))
    source_coverage = property(lambda self: self.raw("source_coverage"))
    team_ratings = property(lambda self: self.raw("team_ratings"))
    name_aliases = property(lambda self: self.raw("name_aliases"))

    # Conformed and staged views -------------------------------------------------

    @cached_property
    def aliases(self) -> C.AliasLookup:
        """The alias table, prepared once for every name lookup of these tables."""
        return C.alias_lookup(self.name_aliases)

    @cached_property
    def current_matches(self) -> DataFrame:
        """Conformed match rows of each slice's latest fetch."""
        return C.conform_matches(pick_fetch(self.match_sheets), self.aliases)

    @cached_property
    def stage_matches(self) -> DataFrame:
        return C.stage_matches(self.current_matches)

    @cached_property
    def current_players(self) -> DataFrame:
        """Conformed player rows of each slice's latest fetch."""
        return C.conform_players(pick_fetch(self.player_games), self.aliases)

    @cached_property
    def stage_player_stats(self) -> DataFrame:
        return C.stage_player_stats(self.current_players)

    @cached_property
    def conform_lineups(self) -> DataFrame:
        return C.conform_lineups(self.lineup_entries, self.aliases)

    @cached_property
    def stage_lineups(self) -> DataFrame:
        return C.stage_lineups(self.conform_lineups)

    @cached_property
    def team_matches(self) -> DataFrame:
        return M.team_matches(self.stage_matches)

    @cached_property
    def league_standings(self) -> DataFrame:
        return M.league_standings(self.team_matches)

    @cached_property
    def winning_profiles(self) -> DataFrame:
        return M.winning_profiles(self.team_matches)

    @cached_property
    def player_performance(self) -> DataFrame:
        return M.player_performance(self.stage_player_stats)
