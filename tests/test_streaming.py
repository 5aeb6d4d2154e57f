"""Streaming loads: a stopped and restarted stream ends where one run would."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.sources import storage as S
from pitchside.streaming import loads as streams
from tests.builders import EVENT_SCHEMA, FETCH, raw_match, raw_matches


def _feed(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_append_new_slices_stream_restart(spark):
    base = S.fresh_folder(spark, "test-stream")
    src, sink, ckpt = f"{base}/src", f"{base}/sink", f"{base}/ckpt"
    later = FETCH + dt.timedelta(days=7)
    first = raw_matches(spark, [raw_match(1, "2024-08-10", "A", "B", None, None, season="2024"),
                                raw_match(1, "2024-08-10", "A", "B", None, None, season="2024"),
                                raw_match(2, "2023-08-10", "C", "D", 1, 0, season="2023")])
    second = raw_matches(spark, [raw_match(1, "2024-08-10", "A", "B", 2, 1, season="2024", fetched=later),
                                 raw_match(3, "2022-08-10", "E", "F", 0, 0, season="2022", fetched=later)])

    def run():
        stream = spark.readStream.schema(first.schema).option("maxFilesPerTrigger", 1).parquet(src)
        streams.append_new_slices_stream(stream, sink, ckpt).awaitTermination()

    _feed(first, src)
    run()
    _feed(second, src)
    run()
    run()
    out = S.read_stored(spark, sink, first.schema)
    got = sorted((r["game_id"], r["season"], r["home_goals"]) for r in out.collect())
    assert got == [(1, "2024", None), (1, "2024", None), (2, "2023", 1), (3, "2022", 0)]


def test_event_counts_stream_restart_and_unknown_matches(spark):
    base = S.fresh_folder(spark, "test-counts")
    src, sink, unknown, ckpt = (f"{base}/src", f"{base}/sink", f"{base}/unknown", f"{base}/ckpt")
    fixtures = spark.createDataFrame([(10, "Home FC", "Away FC")],
                                     "match_id bigint, home_team string, away_team string")
    part1 = spark.createDataFrame([(1, 10, "Home FC", "Pressure", None, [1.0, 1.0], None),
                                   (2, 10, "Away FC", "Pass", True, [1.0, 1.0], None),
                                   (3, 99, "Ghost", "Pressure", None, [1.0, 1.0], None)], EVENT_SCHEMA)
    part2 = spark.createDataFrame([(4, 10, "Home FC", "Pressure", None, [1.0, 1.0], None),
                                   (5, 10, "Home FC", "Carry", None, [10.0, 10.0], [30.0, 10.0])],
                                  EVENT_SCHEMA)

    def run():
        stream = spark.readStream.schema(part1.schema).option("maxFilesPerTrigger", 1).parquet(src)
        for q in streams.match_event_counts_stream(stream, fixtures, sink, unknown, ckpt):
            q.awaitTermination()

    _feed(part1, src)
    run()
    _feed(part2, src)
    run()
    run()
    rows = streams.read_counts(spark, sink).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["home_pressures"], r["away_under_pressure_passes"], r["home_progressive_carries"]) == (2, 1, 1)
    aside = spark.read.parquet(unknown).where(F.col("match_id") == 99).count()
    assert aside == 1


def test_event_counts_stream_writes_one_file_per_bucket(spark):
    base = S.fresh_folder(spark, "test-count-files")
    src, sink = f"{base}/src", f"{base}/sink"
    fixtures = spark.range(400).selectExpr("id AS match_id", "'Home FC' AS home_team", "'Away FC' AS away_team")
    point = [1.0, 1.0]
    for first in (0, 400):
        _feed(spark.createDataFrame([(first + m, m, "Home FC", "Pressure", None, point, None) for m in range(400)],
                                    EVENT_SCHEMA), src)
    stream = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    for q in streams.match_event_counts_stream(stream, fixtures, sink, f"{base}/unknown", f"{base}/ckpt"):
        q.awaitTermination()
    stored = spark.read.parquet(sink)
    assert len(stored.inputFiles()) == stored.select("bucket").distinct().count()
    assert {r["home_pressures"] for r in streams.read_counts(spark, sink).collect()} == {2}
