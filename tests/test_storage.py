"""Stored tables: reruns change nothing, untouched slices survive."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pitchside.sources import storage as S
from tests.builders import FETCH, RAW_MATCH_SCHEMA, raw_match, raw_matches


@pytest.fixture
def store(spark):
    return S.fresh_folder(spark, "test-store")


def _rows(spark):
    return raw_matches(spark, [raw_match(1, "2023-08-11", "A", "B", 1, 0),
                               raw_match(2, "2023-08-12", "C", "D", 2, 2),
                               raw_match(3, "2022-08-12", "A", "C", 0, 1, season="2022"),
                               raw_match(4, "2022-08-12", "E", "F", 0, 1, league="serie_a", season="2022")])


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _files(path):
    found = {f: os.path.getmtime(f) for f in glob.glob(f"{_local(path)}/**/*.parquet", recursive=True)}
    assert found, f"no files under {path}"
    return found


def test_write_bronze_round_trip_keeps_text_season_and_order(spark, store):
    df = _rows(spark)
    back = S.write_bronze(df, store, "match_sheets", "matches")
    assert back.columns == df.columns and dict(back.dtypes)["season"] == "string"
    assert sorted(back.collect()) == sorted(df.collect())
    assert os.path.isdir(_local(f"{store}/match_sheets/matches/league=la_liga/season=2023"))


def test_write_bronze_rejects_empty_input(spark, store):
    with pytest.raises(ValueError):
        S.write_bronze(spark.createDataFrame([], RAW_MATCH_SCHEMA), store, "s", "t")
    assert not os.path.exists(_local(f"{store}/s/t"))


def test_write_bronze_without_overwrite_keeps_existing_slice(spark, store):
    S.write_bronze(_rows(spark), store, "s", "t")
    again = raw_matches(spark, [raw_match(9, "2023-09-01", "X", "Y", 5, 5)])
    back = S.write_bronze(again, store, "s", "t", overwrite=False)
    assert back.where("season = '2023' AND league = 'la_liga'").count() == 2
    assert back.where("game_id = 9").count() == 0


def test_append_new_slices_is_idempotent(spark, store):
    path = f"{store}/t"
    df = _rows(spark)
    first = {(r["league"], r["season"]): r["status"] for r in S.append_new_slices(df, path).collect()}
    assert set(first.values()) == {"loaded"}
    second = {(r["league"], r["season"]): (r["status"], r["rows"]) for r in
              S.append_new_slices(df, path).collect()}
    assert set(second.values()) == {("skipped", 0)}
    assert S.read_stored(spark, path, df.schema).count() == 4


def test_replace_slices_leaves_other_slices_untouched(spark, store):
    path = f"{store}/t"
    df = _rows(spark)
    S.replace_slices(df, path)
    other = f"{path}/league=serie_a"
    before = _files(other)
    newer = raw_matches(spark, [raw_match(7, "2023-08-11", "A", "B", 3, 3)])
    S.replace_slices(newer, path)
    assert _files(other) == before
    stored = S.read_stored(spark, path, df.schema)
    assert [r["game_id"] for r in stored.where("league = 'la_liga' AND season = '2023'").collect()] == [7]
    assert stored.where("season = '2022'").count() == 2


def test_replace_table_truncates_and_rejects_unknown_mode(spark, store):
    path = f"{store}/t"
    S.replace_table(_rows(spark), path, "truncate")
    with pytest.raises(ValueError):
        S.replace_table(_rows(spark), path, "merge")
    one = raw_matches(spark, [raw_match(8, "2021-08-11", "A", "B", 1, 1, season="2021")])
    S.replace_table(one, path, "truncate")
    assert [r["game_id"] for r in S.read_stored(spark, path, one.schema).collect()] == [8]


def test_read_slice_missing_raises(spark, store):
    path = f"{store}/t"
    S.replace_slices(_rows(spark), path)
    schema = _rows(spark).schema
    assert S.read_slice(spark, path, schema, "la_liga", "2023").count() == 2
    assert S.read_slice(spark, path, schema, "la_liga", "2023", limit=1).count() == 1
    with pytest.raises(FileNotFoundError):
        S.read_slice(spark, path, schema, "la_liga", "1999")
    with pytest.raises(FileNotFoundError):
        S.read_slice(spark, f"{store}/nothing", schema, "la_liga", "2023")


def test_slice_inventory_filters_independently(spark, store):
    df = _rows(spark)
    S.replace_slices(df, f"{store}/m")
    tables = {"matches": (f"{store}/m", df.schema), "absent": (f"{store}/none", df.schema)}
    assert S.slice_inventory(spark, tables).count() == 3
    assert S.slice_inventory(spark, tables, season="2022").count() == 2
    assert S.slice_inventory(spark, tables, league="serie_a", season="2023").count() == 0


KEYED = "team string, league string, season string, points bigint"


def test_upsert_replaces_inserts_and_is_idempotent(spark, store):
    path = f"{store}/serving"
    schema = spark.createDataFrame([], KEYED).schema
    target = spark.createDataFrame([("a", "l", "2023", 10), ("b", "l", "2023", 5), ("a", "l", "2022", 7)], KEYED)
    S.upsert(target, path, ["team", "league", "season"], schema)
    untouched = _files(f"{path}/league=l/season=2022")
    updates = spark.createDataFrame([("a", "l", "2023", 12), ("c", "l", "2023", 1)], KEYED)
    once = sorted(tuple(r) for r in S.upsert(updates, path, ["team", "league", "season"], schema).collect())
    twice = sorted(tuple(r) for r in S.upsert(updates, path, ["team", "league", "season"], schema).collect())
    assert once == twice == [("a", "l", "2022", 7), ("a", "l", "2023", 12), ("b", "l", "2023", 5),
                             ("c", "l", "2023", 1)]
    assert _files(f"{path}/league=l/season=2022") == untouched
    dup = spark.createDataFrame([("a", "l", "2023", 1), ("a", "l", "2023", 2)], KEYED)
    with pytest.raises(ValueError):
        S.upsert(dup, path, ["team", "league", "season"], schema)


def test_export_season_turns_nan_into_null(spark):
    df = spark.createDataFrame([("a", "2023", float("nan")), ("b", "2022", 1.0)],
                               "team string, season string, v double")
    rows = S.export_season(df, "2023", ["team", "season", "v"]).collect()
    assert len(rows) == 1 and rows[0]["v"] is None
    assert S.export_season(df, "1999", ["team", "v"]).count() == 0


def test_fetch_order_does_not_matter_for_earliest_pick(spark):
    from pitchside.operators.common import pick_fetch
    import datetime as dt
    later = FETCH + dt.timedelta(days=3)
    df = raw_matches(spark, [raw_match(1, "2024-08-11", "A", "B", None, None, season="2024", fetched=later),
                             raw_match(1, "2024-08-11", "A", "B", 1, 0, season="2024", fetched=FETCH),
                             raw_match(1, "2024-08-11", "A", "B", 1, 0, season="2024", fetched=FETCH)])
    assert pick_fetch(df, latest=False).count() == 2
    assert pick_fetch(df).where(F.col("home_goals").isNull()).count() == 1


def test_spread_caps_files_per_slice(spark, store):
    rows = [raw_match(i, "2023-08-11", "A", "B", 1, 0) for i in range(40)]
    rows += [raw_match(100 + i, "2022-08-11", "A", "B", 1, 0, season="2022") for i in range(5)]
    df = raw_matches(spark, rows).repartition(8)
    path = f"{store}/spread"
    S.replace_slices(df, path, files_per_slice=2)
    for season in ("2023", "2022"):
        files = glob.glob(f"{_local(path)}/league=la_liga/season={season}/*.parquet")
        assert 1 <= len(files) <= 2
    assert S.read_stored(spark, path, df.schema).count() == 45


def test_rows_per_file_sizes_each_slice(spark, store):
    rows = [raw_match(i, "2023-08-11", "A", "B", 1, 0) for i in range(40)]
    rows += [raw_match(100 + i, "2022-08-11", "A", "B", 1, 0, season="2022") for i in range(5)]
    df = raw_matches(spark, rows).repartition(8)
    path = f"{store}/sized"
    # Adaptive execution merges small shuffle partitions, which is right for
    # real sizes; switch it off so the tiny buckets stay visible here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        S.replace_table(df, path, "truncate", rows_per_file=10)
    finally:
        spark.conf.set(key, old)
    big = glob.glob(f"{_local(path)}/league=la_liga/season=2023/*.parquet")
    small = glob.glob(f"{_local(path)}/league=la_liga/season=2022/*.parquet")
    assert 2 <= len(big) <= 4 and len(small) == 1
    assert sorted(S.read_stored(spark, path, df.schema).collect()) == sorted(df.collect())
