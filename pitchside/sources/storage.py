"""Stored tables: Parquet datasets partitioned by ``league`` and ``season``.

A slice ``(league, season)`` is the unit of loading. Appends skip slices
that already hold rows (unless a stopped load left them behind), replacements overwrite only the incoming slices
(dynamic partition overwrite), and an upsert checkpoints its merged result
before rewriting the touched slices, so it never overwrites what it reads.
Every write is one Spark job over all slices, committed as a whole.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.common import sized_broadcast

SLICE = ["league", "season"]
SLICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SLICE])
#: Log of loads inside a table's folder; Spark skips names with an underscore.
LOADS = "_loads"
LOAD_MODES = ("truncate", "append-new-slices", "replace-slices")


# Locations -------------------------------------------------------------------


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set, and on shared storage. Only a local-mode
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before storing tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchside-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def table_path(root: str, source: str, table: str) -> str:
    """Folder of stored table ``table`` of ``source`` under ``root``."""
    return f"{root.rstrip('/')}/{source}/{table}"


# Reading ---------------------------------------------------------------------


def _is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cls() if cls else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table at ``path`` with ``schema`` (so ``season`` stays
    text), or None when the table does not exist. Other errors propagate."""
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise
    return df.select(*schema.fieldNames())


def stored_slices(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Distinct (league, season) holding at least one stored row."""
    df = read_stored(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], "league string, season string")
    return df.select(*SLICE).distinct()


def complete_slices(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (league, season) holding stored rows, whoever wrote them,
    except those whose last load was stopped before its end."""
    stored = stored_slices(spark, path, SLICE_SCHEMA)
    try:
        log = spark.read.schema("league string, season string, begun bigint, done boolean").parquet(f"{path}/{LOADS}")
    except AnalysisException as err:
        if _is_missing_path(err):
            return stored
        raise
    stopped = log.groupBy(*SLICE).agg(F.max(F.struct("begun", "done")).alias("last")).where(~F.col("last.done"))
    return stored.join(stopped, SLICE, "left_anti")


def overwrite_slices(df: DataFrame, path: str, files_per_slice: int | None = None) -> None:
    """Writes ``df`` in place of what is stored of its slices."""
    (_writer(df, files_per_slice=files_per_slice).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").save(path))


def _write_slices(df: DataFrame, slices: DataFrame, path: str, files_per_slice: int | None) -> None:
    """Writes whole slices in place of what is stored of them. The log tells
    when each began and that it is done, so that a stopped load is noticed."""
    begun = time.time_ns()

    def log(done: bool) -> None:
        (slices.select(*SLICE, F.lit(begun).alias("begun"), F.lit(done).alias("done")).coalesce(1)
         .write.mode("append").parquet(f"{path}/{LOADS}"))

    log(done=False)
    overwrite_slices(df, path, files_per_slice)
    log(done=True)


def read_slice(spark: SparkSession, path: str, schema: T.StructType, league: str, season: str,
               limit: int | None = None) -> DataFrame:
    """One stored slice with its columns in stored order; a slice with no
    rows raises ``FileNotFoundError``. ``limit`` previews ``n`` rows."""
    df = read_stored(spark, path, schema)
    if df is not None:
        df = df.where((F.col("league") == league) & (F.col("season") == str(season)))
    if df is None or df.isEmpty():
        raise FileNotFoundError(f"no stored slice {league}/{season} under {path}")
    return df.limit(limit) if limit is not None else df


def slice_inventory(spark: SparkSession, tables: dict[str, tuple[str, T.StructType]],
                    league: str | None = None, table: str | None = None,
                    season: str | None = None) -> DataFrame:
    """Row counts per stored table and slice. Each filter applies to its own
    column only; a table that does not exist contributes nothing."""
    parts = []
    for name, (path, schema) in tables.items():
        if table is not None and name != table:
            continue
        df = read_stored(spark, path, schema)
        if df is None:
            continue
        if league is not None:
            df = df.where(F.col("league") == league)
        if season is not None:
            df = df.where(F.col("season") == str(season))
        parts.append(df.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), *SLICE, "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, league string, season string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Writing ---------------------------------------------------------------------


def spread(df: DataFrame, files_per_slice: int | None = None, rows_per_file: int | None = None,
           partition_cols: Sequence[str] = SLICE) -> DataFrame:
    """Repartition rows by slice and a deterministic hash salt before a
    partitioned write, so each slice is written by several tasks and into a
    bounded number of files. ``files_per_slice`` fixes that number;
    ``rows_per_file`` sizes it per slice from the slice's row count (a
    small per-slice aggregate joined back by broadcast), so a slice holding
    a large share of all rows gets proportionally many files and tasks.
    The salt hashes whole rows, so a retried task sends every row to the
    same place."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    cols = list(partition_cols)
    if rows_per_file is not None:
        sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows"))
        buckets = F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(float(rows_per_file))))
        salted = (df.join(sized_broadcast(sizes), cols, "inner")
                  .withColumn("__salt", F.pmod(row_hash, buckets.cast("long"))))
        return salted.repartition(*[F.col(c) for c in cols], F.col("__salt")).select(*df.columns)
    salt = F.pmod(row_hash, F.lit(files_per_slice or 1))
    return df.repartition(*[F.col(c) for c in cols], salt)


def _writer(df: DataFrame, partition_cols: Sequence[str] = SLICE, files_per_slice: int | None = None,
            rows_per_file: int | None = None):
    """A partitioned writer. Rows of a slice come together first, so that it has few
    files; adaptive execution splits large slices and merges small ones."""
    if files_per_slice is not None or rows_per_file is not None:
        df = spread(df, files_per_slice, rows_per_file, partition_cols)
    else:
        df = df.hint("rebalance", *partition_cols)
    return df.write.partitionBy(*partition_cols).format("parquet")


def _require_rows(df: DataFrame) -> None:
    if df.isEmpty():
        raise ValueError("refusing to write an empty input")


def write_bronze(df: DataFrame, root: str, source: str, table: str,
                 overwrite: bool = True) -> DataFrame:
    """Writes raw rows as one folder per (league, season) and returns what
    was stored, in the input's column order. Empty input raises
    ``ValueError``. With ``overwrite`` the incoming slices are replaced;
    without it an existing slice is left as it was."""
    _require_rows(df)
    path = table_path(root, source, table)
    if overwrite:
        replace_slices(df, path)
    else:
        append_new_slices(df, path)
    return read_stored(df.sparkSession, path, df.schema)


def slice_status(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Per incoming slice: its row count and whether an append loads it or
    skips it because the slice is already stored."""
    seen = existing.select(*SLICE, F.lit(True).alias("_seen"))
    counts = df.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows"))
    j = counts.join(sized_broadcast(seen), SLICE, "left")
    skipped = F.coalesce("_seen", F.lit(False))
    return j.select(*SLICE, F.when(skipped, F.lit(0)).otherwise(F.col("rows")).cast("bigint").alias("rows"),
                    F.when(skipped, "skipped").otherwise("loaded").alias("status"))


def append_new_slices(df: DataFrame, path: str, files_per_slice: int | None = None) -> DataFrame:
    """Idempotent append: a slice with stored rows is skipped whole, the rest
    are written. Returns the per-slice status. Running it twice with the same
    input adds nothing. What a stopped load left of a slice is replaced."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    existing = complete_slices(spark, path).checkpoint(eager=True)
    status = slice_status(df, existing).checkpoint(eager=True)
    new = df.join(sized_broadcast(existing), SLICE, "left_anti").select(*df.columns)
    _write_slices(new, status.where("status = 'loaded'"), path, files_per_slice)
    return status


def replace_slices(df: DataFrame, path: str, files_per_slice: int | None = None) -> DataFrame:
    """Deletes the incoming slices and reloads them from ``df``; other slices
    stay byte-for-byte as stored. Returns the rows of each incoming slice."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    _write_slices(df, counts, path, files_per_slice)
    return counts


def empty_slices(slices: DataFrame, path: str, like: DataFrame) -> None:
    """Overwrites stored slices with nothing. A partitioned write can't do this, as
    it leaves alone what it has no rows for, so each folder is written on its own."""
    spark = slices.sparkSession
    stored = read_stored(spark, path, SLICE_SCHEMA)
    if stored is None or slices.isEmpty():
        return
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
    nothing = spark.createDataFrame([], like.drop(*SLICE).schema)
    for row in (spark.read.schema(SLICE_SCHEMA).option("basePath", path).parquet(path)
                .select(*SLICE, folder.alias("folder")).join(slices, SLICE, "left_semi").select("folder").distinct().collect()):
        nothing.write.mode("overwrite").parquet(unquote(row["folder"]))


def replace_table(df: DataFrame, path: str, mode: str = "truncate",
                  rows_per_file: int | None = None) -> DataFrame | None:
    """Loads ``df`` with one of the load modes: ``truncate`` (the table
    becomes exactly ``df``), ``append-new-slices`` or ``replace-slices``.
    An unknown mode raises before anything is written."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {', '.join(LOAD_MODES)}")
    if mode == "append-new-slices":
        return append_new_slices(df, path)
    if mode == "replace-slices":
        return replace_slices(df, path)
    (_writer(df, rows_per_file=rows_per_file).mode("overwrite")
     .option("partitionOverwriteMode", "static").save(path))
    return None


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Every NaN in a floating-point column becomes NULL."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in floats})


def export_season(mart: DataFrame, season: str, columns: Sequence[str]) -> DataFrame:
    """One season of a mart with its fixed serving columns, NaN as NULL."""
    return nan_to_null_columns(mart.where(F.col("season") == str(season)).select(*columns))


def upsert(updates: DataFrame, path: str, keys: Sequence[str], schema: T.StructType,
           partition_cols: Sequence[str] = SLICE, files_per_slice: int | None = None) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path`` by ``keys``.

    Rows whose key is among the updates are replaced, new keys are
    inserted, other rows stay. Only the partitions (by default the slices)
    that the updates touch are rewritten; the merged rows are checkpointed
    first, so the rewrite never reads the files it replaces. Duplicate
    update keys are rejected. Running it twice changes nothing.
    """
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    updates = updates.select(*schema.fieldNames()).checkpoint(eager=True)
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError(f"updates hold a key more than once, e.g. {dup.limit(3).collect()}")
    target = read_stored(spark, path, schema)
    if target is None:
        _writer(updates, partition_cols, files_per_slice).mode("overwrite").save(path)
        return read_stored(spark, path, schema)
    touched = updates.select(*partition_cols).distinct()
    kept = (target.join(sized_broadcast(touched), list(partition_cols), "left_semi")
            .join(updates.select(*keys), list(keys), "left_anti"))
    merged = kept.unionByName(updates).checkpoint(eager=True)
    (_writer(merged, partition_cols, files_per_slice).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").save(path))
    return read_stored(spark, path, schema)
