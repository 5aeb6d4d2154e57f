"""Structured Streaming jobs.

``append_new_slices_stream`` loads match fetches as they arrive and appends a
slice only if it has never been stored. ``match_event_counts_stream`` keeps
per-match home and away event counts current while events arrive.

Both are restartable from their checkpoint folder. Sinks are idempotent, so
a micro-batch that is replayed after a failure (written but not yet marked
done) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchside.operators import events as E
from pitchside.operators.common import pick_fetch, sized_broadcast
from pitchside.sources import storage as S


def append_new_slices_stream(fetches: DataFrame, sink_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Streams raw fetches into a table partitioned by league and season.

    Micro-batches arrive in ``fetched_at`` order. In each one, the earliest
    fetch of every slice is appended unless the slice already holds stored
    rows; raw columns are kept unchanged.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        S.append_new_slices(pick_fetch(batch, latest=False), sink_path)

    w = fetches.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


#: Columns of the running per-match counts.
COUNT_COLUMNS = ["match_id", *E.SUMMARY_COUNTS]


def count_bucket(n: int = 64):
    """Storage bucket of a match: the counts table is partitioned by it, so
    an update rewrites only the buckets of the matches it touches."""
    return F.pmod(F.xxhash64("match_id"), F.lit(n)).cast("int").alias("bucket")


def _qualifying(events: DataFrame) -> DataFrame:
    t = F.col("type")
    up_pass = (t == "Pass") & F.coalesce(F.col("under_pressure"), F.lit(False))
    carry = E.progressive_carry()
    return events.select("match_id", "team", (t == "Pressure").alias("_pr"),
                         up_pass.alias("_up"), carry.alias("_pc")).where(
        F.col("_pr") | F.col("_up") | F.col("_pc"))


def match_event_counts_stream(events: DataFrame, fixtures: DataFrame, sink_path: str,
                              unknown_path: str, checkpoint: str,
                              available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two restartable queries over the event stream.

    The counts query joins each event to its fixture (a static lookup),
    keeps running per-match counts in Spark's state store and upserts the
    changed matches into ``sink_path`` by ``match_id``. The second query
    sets events of unknown matches aside in ``unknown_path`` instead of
    counting them.
    """
    fx = sized_broadcast(fixtures.select(
        "match_id", F.col("home_team").alias("_home_raw"),
        F.col("away_team").alias("_away_raw")).dropDuplicates(["match_id"]))
    q = _qualifying(events)
    known = q.join(fx, "match_id", "inner")
    sums = []
    for flag, name in (("_pr", "pressures"), ("_up", "under_pressure_passes"),
                       ("_pc", "progressive_carries")):
        for side in ("home", "away"):
            hit = F.col(flag) & (F.col("team") == F.col(f"_{side}_raw"))
            sums.append(F.count_if(hit).alias(f"{side}_{name}"))
    counts = known.groupBy("match_id").agg(*sums).select(*COUNT_COLUMNS)
    schema = T.StructType([T.StructField("match_id", T.LongType())]
                          + [T.StructField(c, T.LongType()) for c in E.SUMMARY_COUNTS]
                          + [T.StructField("bucket", T.IntegerType())])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Spark runs streams with state without adaptive execution, which alone would bring a
        # bucket's rows together: every task would write a file into every bucket.
        S.upsert(batch.select(*COUNT_COLUMNS, count_bucket()), sink_path, ["match_id"], schema,
                 partition_cols=["bucket"], files_per_slice=1)

    trig = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    counts_q = (counts.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", f"{checkpoint}/counts").trigger(**trig).start())
    unknown = events.join(fx.select("match_id"), "match_id", "left_anti")
    unknown_q = (unknown.writeStream.format("parquet").option("path", unknown_path)
                 .option("checkpointLocation", f"{checkpoint}/unknown").outputMode("append")
                 .trigger(**trig).start())
    return counts_q, unknown_q


def read_counts(spark, sink_path: str) -> DataFrame:
    """The current per-match counts written by the counts query."""
    schema = T.StructType([T.StructField("match_id", T.LongType())]
                          + [T.StructField(c, T.LongType()) for c in E.SUMMARY_COUNTS]
                          + [T.StructField("bucket", T.IntegerType())])
    df = S.read_stored(spark, sink_path, schema)
    if df is None:
        return spark.createDataFrame([], schema).select(*COUNT_COLUMNS)
    return df.select(*COUNT_COLUMNS)
