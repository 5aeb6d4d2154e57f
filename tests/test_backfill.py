"""A backfill stopped after some slices and started again equals one run."""

from pyspark.sql import functions as F

from pitchside.plans import loads
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables


def _inventory(spark, store):
    return sorted(tuple(r) for r in S.slice_inventory(spark, loads.stored_tables(store)).collect())


def test_resumed_backfill_equals_clean_run(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    clean = S.fresh_folder(spark, "clean")
    loads.backfill(t, clean)
    stopped = S.fresh_folder(spark, "stopped")
    loads.backfill(t, stopped, tables=["matches"])
    players = loads.earliest_fetch_conformed(t, "player_stats")
    one = players.agg(F.min("league")).first()[0]
    S.append_new_slices(players.where(F.col("league") == one), loads.stored_path(stopped, "player_stats"))
    status = loads.backfill(t, stopped)
    assert _inventory(spark, stopped) == _inventory(spark, clean)
    reloaded = status.where((F.col("table_name") == "matches") & (F.col("status") == "loaded")).count()
    assert reloaded == 0
    again = loads.backfill(t, stopped)
    assert again.where(F.col("status") == "loaded").count() == 0
    assert _inventory(spark, stopped) == _inventory(spark, clean)


def test_ingest_reports_missing_and_skipped(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    store = S.fresh_folder(spark, "selected")
    first = {(r["table_name"], r["league"]): r["status"] for r in
             loads.ingest(t, store, ["la_liga", "nowhere"], ["2023"]).collect()}
    assert first[("matches", "la_liga")] == "loaded" and first[("matches", "nowhere")] == "missing"
    second = {(r["table_name"], r["league"]): r["status"] for r in
              loads.ingest(t, store, ["la_liga"], ["2023"]).collect()}
    assert set(second.values()) == {"skipped"}


def test_failed_model_stops_only_its_dependants(spark, data_dir, monkeypatch):
    def broken(_staged):
        raise RuntimeError("model failed on purpose for the test")

    order = [(n, i, broken if n == "team_matches" else b) for n, i, b in loads.MODEL_ORDER]
    monkeypatch.setattr(loads, "MODEL_ORDER", order)
    built = {r["model"] for r in loads.build_models(spark, f"{data_dir}/sf0.001").collect()}
    assert built == {"stage_matches", "stage_player_stats", "stage_lineups", "player_performance"}
