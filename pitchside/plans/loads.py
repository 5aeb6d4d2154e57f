"""Loading jobs: ingest raw fetches into stored tables, rebuild the models,
run the data tests and publish serving tables.

Stored tables live under a folder chosen by the caller (the jobs here take
a fresh folder under the session's checkpoint folder, which on a cluster is
shared storage). Every table is partitioned by league and season and each
load is one Spark job over all slices, never a driver-side loop over them.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators import conform as C
from pitchside.operators import models as M
from pitchside.operators import quality as D
from pitchside.operators.common import pick_fetch, sized_broadcast
from pitchside.plans import jobs
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables

LOG = logging.getLogger(__name__)

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "array<double>": T.ArrayType(T.DoubleType()),
}


def _schema(types: dict[str, str], order: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[types[c]]) for c in order])


MATCH_SCHEMA = _schema(C.MATCH_TYPES, C.MATCH_COLUMNS)
PLAYER_SCHEMA = _schema(C.PLAYER_TYPES, C.PLAYER_COLUMNS)
LINEUP_SCHEMA = _schema(C.LINEUP_TYPES, C.LINEUP_COLUMNS)
_EVENT_TYPES = {
    "event_id": "bigint", "match_id": "bigint", "team": "string", "type": "string",
    "under_pressure": "boolean", "location": "array<double>", "carry_end_location": "array<double>",
    "is_progressive_carry": "boolean", "league": "string", "season": "string",
}
EVENT_SCHEMA = _schema(_EVENT_TYPES, list(_EVENT_TYPES))

#: Stored table name → (raw table, conform function, stored schema).
SOURCES: dict[str, tuple[str, Callable, T.StructType]] = {
    "matches": ("match_sheets", C.conform_matches, MATCH_SCHEMA),
    "player_stats": ("player_games", C.conform_players, PLAYER_SCHEMA),
    "lineups": ("lineup_entries", C.conform_lineups, LINEUP_SCHEMA),
}
SOURCE_FOLDER = "raw"


def stored_path(root: str, table: str) -> str:
    return S.table_path(root, SOURCE_FOLDER, table)


def stored_tables(root: str) -> dict[str, tuple[str, T.StructType]]:
    return {name: (stored_path(root, name), schema) for name, (_, _, schema) in SOURCES.items()}


# Ingest ---------------------------------------------------------------------------


def earliest_fetch_conformed(t: Tables, table: str) -> DataFrame:
    raw_name, conform, _ = SOURCES[table]
    return conform(pick_fetch(t.raw(raw_name), latest=False), t.aliases)


def ingest_table(t: Tables, store: str, table: str) -> DataFrame:
    """Appends each slice's earliest fetch of one source to its stored table,
    skipping slices already stored. Returns the per-slice status."""
    df = earliest_fetch_conformed(t, table)
    return S.append_new_slices(df, stored_path(store, table)).withColumn("table_name", F.lit(table))


def fetch_status(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Per (slice, fetch) of a raw table: its rows and whether a backfill
    loads it (the slice's earliest fetch, slice not yet stored) or skips it."""
    counts = raw.groupBy(*S.SLICE, "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
    first = raw.groupBy(*S.SLICE).agg(F.min("fetched_at").alias("_first"))
    seen = existing.select(*S.SLICE, F.lit(True).alias("_seen"))
    j = counts.join(first, S.SLICE, "inner").join(seen, S.SLICE, "left")
    loaded = (F.col("fetched_at") == F.col("_first")) & F.col("_seen").isNull()
    return j.select(*S.SLICE, "fetched_at", "rows",
                    F.when(loaded, "loaded").otherwise("skipped").alias("status"))


def backfill(t: Tables, store: str, tables: Sequence[str] = tuple(SOURCES)) -> DataFrame:
    """Loads every slice of the given sources, resuming where an earlier run
    stopped: stored slices are skipped and each table's write commits as a
    whole, so no slice is written twice or left half-written. Returns one
    status row per (table, slice, fetch); a table whose load fails is
    reported as ``failed`` and the others still load."""
    spark = t.spark
    parts = []
    for table in tables:
        raw_name, _, schema = SOURCES[table]
        raw = t.raw(raw_name)
        path = stored_path(store, table)
        try:
            existing = S.complete_slices(spark, path).checkpoint(eager=True)
            status = fetch_status(raw, existing).checkpoint(eager=True)
            ingest_table(t, store, table)
        except Exception:
            # One failed table must not stop the batch.
            LOG.exception("loading %s failed", table)
            status = (raw.groupBy(*S.SLICE, "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("status", F.lit("failed")))
        parts.append(status.select(F.lit(table).alias("table_name"), *S.SLICE, "fetched_at",
                                   "rows", "status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(t: Tables, store: str, leagues: Sequence[str], seasons: Sequence[str],
           required: Sequence[str] = ("matches",)) -> DataFrame:
    """Loads the chosen slices of all three sources. One status row per table
    and chosen slice: ``loaded``, ``skipped`` (already stored), ``missing``
    (no source rows; an error for required tables, a warning otherwise) or
    ``failed``. One failed item does not stop the rest."""
    spark = t.spark
    chosen = spark.createDataFrame([(lg, str(s)) for lg, s in itertools.product(leagues, seasons)],
                                   "league string, season string")
    parts = []
    for table, (raw_name, conform, schema) in SOURCES.items():
        raw = t.raw(raw_name).join(F.broadcast(chosen), S.SLICE, "left_semi")
        path = stored_path(store, table)
        try:
            df = conform(pick_fetch(raw, latest=False), t.aliases)
            status = S.append_new_slices(df, path)
        except Exception:
            # Report the item and carry on with the others.
            LOG.exception("loading %s failed", table)
            status = chosen.select(*S.SLICE, F.lit(0).cast("bigint").alias("rows"),
                                   F.lit("failed").alias("status"))
        j = chosen.join(status, S.SLICE, "left")
        parts.append(j.select(
            F.lit(table).alias("table_name"), *S.SLICE,
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("status", F.lit("missing")).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    missing = F.col("status") == "missing"
    return out.withColumn("severity", F.when(missing & F.col("table_name").isin(list(required)), "error")
                          .when(missing, "warning"))


def read_back(spark: SparkSession, store: str, table: str) -> DataFrame:
    path, schema = stored_tables(store)[table]
    df = S.read_stored(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


# Jobs ---------------------------------------------------------------------------


def write_bronze(spark: SparkSession, root: str) -> DataFrame:
    """All raw match rows written as one folder per slice, read back."""
    t = Tables(spark, root)
    return S.write_bronze(t.match_sheets, S.fresh_folder(spark, "bronze"), "match_sheets", "matches")


def _ingested(spark: SparkSession, root: str, table: str) -> tuple[Tables, str]:
    t = Tables(spark, root)
    store = S.fresh_folder(spark, "store")
    ingest_table(t, store, table)
    return t, store


def ingest_match_sheets(spark: SparkSession, root: str) -> DataFrame:
    t, store = _ingested(spark, root, "matches")
    return read_back(spark, store, "matches")


def ingest_player_games(spark: SparkSession, root: str) -> DataFrame:
    t, store = _ingested(spark, root, "player_stats")
    return read_back(spark, store, "player_stats")


def ingest_lineups(spark: SparkSession, root: str) -> DataFrame:
    t, store = _ingested(spark, root, "lineups")
    return read_back(spark, store, "lineups")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Covered events, tagged and flagged, stored by slice and read back."""
    t = Tables(spark, root)
    ev = jobs.covered_events(t).select(*EVENT_SCHEMA.fieldNames())
    path = S.table_path(S.fresh_folder(spark, "store"), SOURCE_FOLDER, "events")
    S.replace_table(ev, path, "truncate")
    return S.read_stored(spark, path, EVENT_SCHEMA)


def read_slice(spark: SparkSession, root: str, league: str = "la_liga", season: str = "2023",
               limit: int | None = None) -> DataFrame:
    """One stored match slice, from the table the match ingest builds."""
    _, store = _ingested(spark, root, "matches")
    return S.read_slice(spark, stored_path(store, "matches"), MATCH_SCHEMA, league, season, limit)


def slice_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = S.fresh_folder(spark, "store")
    for table in SOURCES:
        ingest_table(t, store, table)
    return S.slice_inventory(spark, stored_tables(store))


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of a backfill over all fetches into empty stored tables."""
    return backfill(Tables(spark, root), S.fresh_folder(spark, "store"))


def ingest_selected_slices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = ingest(t, S.fresh_folder(spark, "store"), ["la_liga", "continental_cup"], ["2023"])
    return out.select("table_name", "league", "season", "rows", "status")


def reload_slices(spark: SparkSession, root: str) -> DataFrame:
    """Stored match slices replaced by their newest fetch; slices without a
    later fetch are not rewritten at all."""
    t = Tables(spark, root)
    store = S.fresh_folder(spark, "store")
    ingest_table(t, store, "matches")
    raw = t.match_sheets
    first = raw.groupBy(*S.SLICE).agg(F.min("fetched_at").alias("_first"))
    later = (raw.join(sized_broadcast(first), S.SLICE, "inner")
             .where(F.col("fetched_at") > F.col("_first")).drop("_first"))
    newest = C.conform_matches(pick_fetch(later), t.aliases)
    S.replace_slices(newest, stored_path(store, "matches"))
    return read_back(spark, store, "matches")


def replace_table(spark: SparkSession, root: str, mode: str = "truncate") -> DataFrame:
    """The stored match table truncated and loaded with the newest fetch."""
    t = Tables(spark, root)
    store = S.fresh_folder(spark, "store")
    ingest_table(t, store, "matches")
    S.replace_table(t.current_matches, stored_path(store, "matches"), mode)
    return read_back(spark, store, "matches")


SERVING_KEYS = {
    "league_standings": ["team", "league", "season"],
    "winning_profiles": ["league", "season", "match_result", "is_home"],
    "player_performance": ["player_name", "team", "league", "season"],
    "tactical_analysis": ["team", "league", "season"],
    "team_comparison": ["team", "league", "season"],
    "head_to_head_rates": ["team_a", "team_b", "league", "season"],
}


def export_season(spark: SparkSession, root: str, season: str = "2023") -> DataFrame:
    ls = Tables(spark, root).league_standings
    return S.export_season(ls, season, M.STANDINGS_COLUMNS)


def _standings_from(t: Tables, latest: bool) -> DataFrame:
    matches = C.conform_matches(pick_fetch(t.match_sheets, latest=latest), t.aliases)
    return M.league_standings(M.team_matches(C.stage_matches(matches)))


def upsert_serving_standings(spark: SparkSession, root: str, season: str = "2024") -> DataFrame:
    """Serving standings built from each slice's earliest fetch, then merged
    with the running season rebuilt from its latest fetch."""
    t = Tables(spark, root)
    path = S.table_path(S.fresh_folder(spark, "serving"), "serving", "league_standings")
    target = _standings_from(t, latest=False)
    schema = target.schema
    S.replace_table(target, path, "truncate")
    updates = _standings_from(t, latest=True).where(F.col("season") == season)
    return S.upsert(updates, path, SERVING_KEYS["league_standings"], schema)


def _marts(t: Tables) -> dict[str, DataFrame]:
    tm = t.team_matches
    return {
        "league_standings": t.league_standings,
        "winning_profiles": t.winning_profiles,
        "player_performance": t.player_performance,
        "tactical_analysis": M.tactical_analysis(tm),
        "team_comparison": M.team_comparison(tm),
        "head_to_head_rates": M.head_to_head_rates(M.head_to_head(tm)),
    }


def sync_serving_marts(spark: SparkSession, root: str, season: str = "2023") -> DataFrame:
    """Sends one season of the six marts to serving tables by keyed upsert
    and reports per mart the rows sent and the rows then stored."""
    t = Tables(spark, root)
    base = S.fresh_folder(spark, "serving")
    report = []
    for name, mart in _marts(t).items():
        export = S.export_season(mart, season, mart.columns)
        path = S.table_path(base, "serving", name)
        if export.isEmpty():
            continue
        stored = S.upsert(export, path, SERVING_KEYS[name], export.schema)
        report.append(stored.where(F.col("season") == season).agg(F.count(F.lit(1)).alias("rows_stored"))
                      .select(F.lit(name).alias("mart"), F.lit(season).alias("season"), "rows_stored"))
    out = spark.createDataFrame([], "mart string, season string, rows_stored long")
    for r in report:
        out = out.unionByName(r)
    return out


#: The twelve models in dependency order: name → (inputs, builder).
MODEL_ORDER: list[tuple[str, tuple[str, ...], Callable[..., DataFrame]]] = [
    ("stage_matches", (), lambda t: t.stage_matches),
    ("stage_player_stats", (), lambda t: t.stage_player_stats),
    ("stage_lineups", (), lambda t: t.stage_lineups),
    ("team_matches", ("stage_matches",), lambda sm: M.team_matches(sm)),
    ("winning_matches", ("team_matches",), lambda tm: M.winning_matches(tm)),
    ("head_to_head", ("team_matches",), lambda tm: M.head_to_head(tm)),
    ("head_to_head_rates", ("head_to_head",), lambda h: M.head_to_head_rates(h)),
    ("league_standings", ("team_matches",), lambda tm: M.league_standings(tm)),
    ("winning_profiles", ("team_matches",), lambda tm: M.winning_profiles(tm)),
    ("player_performance", ("stage_player_stats",), lambda ps: M.player_performance(ps)),
    ("tactical_analysis", ("team_matches",), lambda tm: M.tactical_analysis(tm)),
    ("team_comparison", ("team_matches",), lambda tm: M.team_comparison(tm)),
]


def in_dependency_order(build_one: Callable, parallel: int = 4, models: Sequence[str] | None = None) -> dict[str, object]:
    """Calls ``build_one(name, inputs, build, built)`` for each model once its
    inputs are built, up to ``parallel`` at a time, and returns the results by
    name. A model that fails stops the models that depend on it. ``models``
    limits the build to these models and what they need."""
    wanted = set(models or [m[0] for m in MODEL_ORDER])
    for name, inputs, _ in reversed(MODEL_ORDER):
        wanted |= set(inputs) if name in wanted else set()
    built: dict[str, object] = {}
    pending = [m for m in MODEL_ORDER if m[0] in wanted]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        while ready := [m for m in pending if all(i in built for i in m[1])]:
            pending = [m for m in pending if m not in ready]
            futures = {m[0]: pool.submit(build_one, *m, dict(built)) for m in ready}
            for name, future in futures.items():
                try:
                    built[name] = future.result()
                except Exception:
                    # Models that depend on this one are never ready; the rest go on.
                    LOG.exception("building %s failed", name)
    return built


def store_models(t: Tables, store: str, parallel: int = 4, models: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Builds models from their stored inputs, each as a full replacement, and
    returns the stored tables by name."""
    _ = t.aliases  # prepared once here, then shared by the build threads

    def build_one(name, inputs, build, built):
        df = build(*[built[i] for i in inputs]) if inputs else build(t)
        path = S.table_path(store, "models", name)
        S.replace_table(df, path, "truncate")
        return S.read_stored(t.spark, path, df.schema)

    return in_dependency_order(build_one, parallel, models)


def build_models(spark: SparkSession, root: str, store: str | None = None,
                 parallel: int = 4) -> DataFrame:
    """Builds and stores the twelve models in dependency order and reports each
    stored row count. Independent models are built side by side."""
    built = store_models(Tables(spark, root), store or S.fresh_folder(spark, "models"), parallel)
    rows = [(name, built[name].count()) for name, _, _ in MODEL_ORDER if name in built]
    return spark.createDataFrame(rows, "model string, rows bigint")


def check_mart_keys(spark: SparkSession, root: str) -> DataFrame:
    """Whether any serving key occurs twice in the six marts, as they are stored."""
    marts = store_models(Tables(spark, root), S.fresh_folder(spark, "models"), models=list(SERVING_KEYS))
    return D.check_keys({name: (marts[name], keys) for name, keys in SERVING_KEYS.items()})


def data_tests(staged: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """The eighteen data tests with their failing row counts, over all rows or
    ``by`` slice. ``staged`` has the three staging tables and team_matches by
    name; each is read once."""
    def long(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
        return (df.groupBy(*by).agg(*[F.count_if(c).alias(name) for name, c in tests.items()])
                .select(*by, F.inline(F.array(*[F.struct(F.lit(name).alias("test_name"), F.col(name).alias("failing_rows"))
                                                for name in tests]))))

    parts = []
    for table, cols in jobs.NOT_NULL_COLUMNS.items():
        short = table.replace("stage_", "stg_")
        tests = {f"not_null_{short}_{c}": F.col(c).isNull() for c in cols}
        if table == "stage_matches":
            tests["accepted_values_stg_matches_result"] = ~F.coalesce(F.col("result").isin(jobs.ACCEPTED_RESULTS), F.lit(False))
            tests["assert_no_negative_xg"] = (F.col("home_xg") < 0) | (F.col("away_xg") < 0)
        parts.append(long(staged[table], tests))
    keys = staged["team_matches"].groupBy(*jobs.TEAM_MATCH_KEY).count()
    parts.append(long(keys, {"assert_match_has_two_teams": F.col("count") > 1}))
    return reduce(DataFrame.unionByName, parts)


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen data tests with their failing row counts."""
    t = Tables(spark, root)
    return data_tests({"stage_matches": t.stage_matches, "stage_player_stats": t.stage_player_stats,
                       "stage_lineups": t.stage_lineups, "team_matches": t.team_matches})


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per covered match, home and away event counts, stored and read back."""
    t = Tables(spark, root)
    summary = jobs.match_summary_frame(t)
    path = S.table_path(S.fresh_folder(spark, "store"), "events", "match_summary")
    schema = summary.schema
    S.replace_table(summary, path, "truncate")
    return S.read_stored(spark, path, schema)
