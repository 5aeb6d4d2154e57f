"""Keeping stored models up to date: rebuild what changed, refresh a season.

Every model slice carries a mark: the fetch that its raw slice had when it was
built. A slice is rebuilt only if its raw slice has later rows. The mark is
written after the slice, so a stopped or failed build is done again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators import conform as C
from pitchside.operators import history as H
from pitchside.operators.common import pick_fetch
from pitchside.plans.loads import (
    LINEUP_SCHEMA, LOG, SERVING_KEYS, SOURCES, data_tests, in_dependency_order, stored_path,
)
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables

#: The models that are typed straight from a raw table.
STAGED = {
    "stage_matches": lambda raw, names: C.stage_matches(C.conform_matches(pick_fetch(raw), names)),
    "stage_player_stats": lambda raw, names: C.stage_player_stats(C.conform_players(pick_fetch(raw), names)),
    "stage_lineups": lambda raw, names: C.stage_lineups(C.conform_lineups(raw, names)),
}
#: The raw table whose fetches make a model's slices out of date; match_sheets for all others.
RAW_OF = {"stage_player_stats": "player_games", "player_performance": "player_games", "stage_lineups": "lineup_entries"}
#: Models that can have no rows for a slice that has matches.
MAY_BE_EMPTY = {"winning_matches"}
#: Folder of a model's marks; Spark skips names with an underscore.
MARKS = "_built"
#: A column of each model whose sum tells whether a slice has changed.
CONTROL = {
    "stage_matches": "home_xg", "stage_player_stats": "xg", "stage_lineups": "sub_in", "team_matches": "xg_for",
    "winning_matches": "xg_for", "head_to_head": "team_a_avg_xg", "head_to_head_rates": "team_a_avg_xg",
    "league_standings": "total_xg_for", "winning_profiles": "avg_xg_for", "player_performance": "total_xg",
    "tactical_analysis": "avg_xg_for", "team_comparison": "avg_xg_for",
}


def _marks(t: Tables, path: str) -> DataFrame:
    shape = "league string, season string, fetched_at timestamp"
    try:
        return t.spark.read.schema(shape).parquet(f"{path}/{MARKS}")
    except AnalysisException as err:
        if S._is_missing_path(err):
            return t.spark.createDataFrame([], shape)
        raise


def rebuild_models(t: Tables, store: str, season: str | None = None, parallel: int = 4) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Rebuilds the slices of the stored models whose raw slices have later rows
    than at their last build; in an empty store that is all of them. ``season``
    limits the rebuild. Returns, by model, the stored table and the slices
    that were rebuilt. The result equals a full build."""
    _ = t.aliases
    S.ensure_checkpoint_dir(t.spark)
    latest = {name: t.raw(name).groupBy(*S.SLICE).agg(F.max("fetched_at").alias("fetched_at")).checkpoint()
              for name in {"match_sheets", *RAW_OF.values()}}

    def build_one(name, inputs, build, built):
        path, raw = S.table_path(store, "models", name), RAW_OF.get(name, "match_sheets")
        seen = _marks(t, path).groupBy(*S.SLICE).agg(F.max("fetched_at").alias("seen"))
        stale = (latest[raw].join(seen, S.SLICE, "left")
                 .where(F.col("seen").isNull() | (F.col("fetched_at") > F.col("seen"))).drop("seen"))
        if season is not None:
            stale = stale.where(F.col("season") == str(season))
        stale = stale.checkpoint()

        def changed(df: DataFrame) -> DataFrame:
            # One row per slice, so this is small next to any table of matches.
            return df.join(stale, S.SLICE, "left_semi").select(*df.columns)

        df = build(*[changed(built[i][0]) for i in inputs]) if inputs else STAGED[name](changed(t.raw(raw)), t.aliases)
        if not stale.isEmpty():
            S.overwrite_slices(df, path)
            if name in MAY_BE_EMPTY:
                S.empty_slices(stale.join(df.select(*S.SLICE).distinct(), S.SLICE, "left_anti"), path, df)
            # The mark comes last, so a build that stops before it is done again.
            stale.coalesce(1).write.mode("append").parquet(f"{path}/{MARKS}")
        stored = S.read_stored(t.spark, path, df.schema)
        return (t.spark.createDataFrame([], df.schema) if stored is None else stored), stale.select(*S.SLICE)

    return in_dependency_order(build_one, parallel)


def rebuild_report(models: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per model and stored slice: rows, whether the last run rebuilt it, and a
    control total."""
    def one(name: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
        slices = stored.groupBy(*S.SLICE).agg(F.count(F.lit(1)).alias("rows"),
                                              F.sum(F.col(CONTROL[name]).cast("double")).alias("control_total"))
        return slices.join(rebuilt.withColumn("rebuilt", F.lit(True)), S.SLICE, "left").select(
            F.lit(name).alias("model"), *S.SLICE, "rows", F.coalesce("rebuilt", F.lit(False)).alias("rebuilt"), "control_total")

    return reduce(DataFrame.unionByName, [one(name, *tables) for name, tables in models.items()])


def update_history(t: Tables, store: str) -> DataFrame:
    """Brings the stored revision history of matches up to date, and returns it.

    Only slices with later fetches are written again. If a run was stopped while
    it wrote a slice, the next one builds that slice's history from all fetches.
    """
    S.ensure_checkpoint_dir(t.spark)
    path = S.table_path(store, "history", "matches")
    schema = H.match_history(t.match_sheets, t.aliases).schema
    stored = S.read_stored(t.spark, path, schema)
    if stored is not None:
        stored = stored.join(S.complete_slices(t.spark, path), S.SLICE, "left_semi")
    # The new history is complete before any file that it was read from is replaced.
    S.replace_slices(H.match_history(t.match_sheets, t.aliases, stored).select(*H.COLUMNS).checkpoint(), path)
    return S.read_stored(t.spark, path, schema)


def _played(t: Tables, season: str) -> DataFrame:
    known = F.when(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(), F.col("game_id"))
    return (pick_fetch(t.match_sheets.where(F.col("season") == season))
            .select(*S.SLICE, known.alias("game_id")).distinct())


def refresh_season(t: Tables, store: str, season: str) -> DataFrame:
    """One regular run for the running season, from raw rows to serving tables.

    Brings the season's stored raw slices to their newest fetch, rebuilds its
    models, runs the data tests and upserts its marts into the serving tables.
    Failing tests are logged and stop nothing. Returns a row per league:
    matches_played, new_results since the run before, failing_rows of all tests
    and serving_rows now stored. Running it again changes no table.
    """
    spark, of_season = t.spark, F.col("season") == season
    for table, (raw, conform, schema) in SOURCES.items():
        rows = t.raw(raw).where(of_season)
        # Each fetch of a lineup has other matches, so all of them make up the slice.
        S.replace_slices(conform(rows if schema is LINEUP_SCHEMA else pick_fetch(rows), t.aliases), stored_path(store, table))

    results = S.table_path(store, "serving", "played_matches")
    played = _played(t, season).checkpoint()
    before = S.read_stored(spark, results, played.schema)
    new = played if before is None else played.join(before, played.columns, "left_anti")
    report = (played.groupBy(*S.SLICE).agg(F.count("game_id").alias("matches_played"))
              .join(new.groupBy(*S.SLICE).agg(F.count("game_id").alias("new_results")), S.SLICE, "left")).checkpoint()

    models = {name: stored.where(of_season) for name, (stored, _) in rebuild_models(t, store, season).items()}
    failing = data_tests(models, S.SLICE).where("failing_rows > 0").checkpoint()
    for row in failing.groupBy("test_name").agg(F.sum("failing_rows").alias("n")).collect():
        LOG.warning("data test %s: %s rows of season %s fail", row["test_name"], row["n"], season)

    served = []
    for name, keys in SERVING_KEYS.items():
        mart = S.export_season(models[name], season, models[name].columns)
        served.append(S.upsert(mart, S.table_path(store, "serving", name), keys, mart.schema).where(of_season).select(*S.SLICE))
    # Noted last, so that a stopped run finds its new results again.
    S.replace_slices(played, results)
    sums: Sequence[DataFrame] = (failing.groupBy(*S.SLICE).agg(F.sum("failing_rows").alias("failing_rows")),
                                 reduce(DataFrame.unionByName, served).groupBy(*S.SLICE).agg(F.count(F.lit(1)).alias("serving_rows")))
    for part in sums:
        report = report.join(part, S.SLICE, "left")
    return report.na.fill(0).select(*S.SLICE, "matches_played", "new_results", "failing_rows", "serving_rows").checkpoint()
