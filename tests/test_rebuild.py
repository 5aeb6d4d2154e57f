"""Rebuilds of changed slices and season refreshes. All matches are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.operators.quality import check_keys, check_unique
from pitchside.plans.loads import store_models
from pitchside.plans.rebuild import rebuild_models, rebuild_report, refresh_season
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables
from tests.builders import RAW_MATCH_SCHEMA, raw_match

FIRST, LATER = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


@pytest.fixture
def folder(spark, tmp_path, data_dir):
    """Three slices of matches; two are fetched again. One of these loses its only win."""
    rows = [raw_match(1, "2022-08-11", "A", "B", 1, 0, season="2022", fetched=FIRST),
            raw_match(2, "2023-08-11", "A", "B", 2, 1, season="2023", fetched=FIRST),
            raw_match(3, "2024-08-11", "A", "B", 3, 1, season="2024", fetched=FIRST),
            raw_match(4, "2024-08-18", "B", "A", None, None, season="2024", fetched=FIRST),
            raw_match(2, "2023-08-11", "A", "B", 1, 1, season="2023", fetched=LATER),
            raw_match(3, "2024-08-11", "A", "B", 3, 1, season="2024", fetched=LATER),
            raw_match(4, "2024-08-18", "B", "A", 0, 2, season="2024", fetched=LATER)]
    spark.createDataFrame(rows, RAW_MATCH_SCHEMA).write.parquet(f"{tmp_path}/match_sheets.parquet")
    for name in ("player_games", "lineup_entries", "name_aliases"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _content(tables):
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def test_only_changed_slices_are_rebuilt(spark, folder):
    store, new = S.fresh_folder(spark, "models"), Tables(spark, folder)
    rebuild_models(Tables(spark, folder, until=FIRST), store)

    def rebuilt(models):
        rows = rebuild_report(models).where("rebuilt").select("model", "season").collect()
        return {season: {r["model"] for r in rows if r["season"] == season} for season in {r["season"] for r in rows}}

    # A season limit leaves other changes for later.
    assert set(rebuilt(rebuild_models(new, store, season="2024"))) == {"2024"}
    models = rebuild_models(new, store)
    assert set(rebuilt(models)) == {"2023"} and "league_standings" in rebuilt(models)["2023"]
    assert rebuilt(rebuild_models(new, store)) == {}
    # The slice without a win any more is empty, as in a full build.
    assert models["winning_matches"][0].where("season = '2023'").count() == 0
    full = store_models(new, S.fresh_folder(spark, "full"))
    assert _content({name: df for name, (df, _) in models.items()}) == _content(full)


def test_refresh_counts_new_results_and_repeats_change_nothing(spark, folder):
    store = S.fresh_folder(spark, "refresh")
    first = refresh_season(Tables(spark, folder, until=FIRST), store, "2024").collect()
    again = refresh_season(Tables(spark, folder), store, "2024").collect()
    assert [tuple(r)[:4] for r in first + again] == [("la_liga", "2024", 1, 1), ("la_liga", "2024", 2, 1)]
    def serving():
        return spark.read.parquet(f"{store}/serving/league_standings")

    before = sorted(map(repr, serving().collect()))
    last = refresh_season(Tables(spark, folder), store, "2024").first()
    assert last["new_results"] == 0 and last["serving_rows"] == again[0]["serving_rows"]
    assert sorted(map(repr, serving().collect())) == before
    assert serving().where("team = 'a'").first()["points"] == 6


def test_repeated_keys_are_counted(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("a", "x"), ("b", "x")], "team string, league string")
    report = check_keys({"some": (df, ["team", "league"]), "none": (df.limit(0), ["team"])}).collect()
    assert [tuple(r) for r in report] == [("some", 5, 1, 2, False), ("none", 0, 0, 0, True)]
    assert [tuple(r) for r in check_unique(df, ["team", "league"]).select("team", F.col("appearances")).collect()] == [("a", 3)]
