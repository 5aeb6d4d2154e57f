"""With every lookup too large to broadcast, the shuffle-join plans give
the same rows."""

import pytest

from pitchside.operators import common
from pitchside.plans import jobs, loads
from pitchside.plans import oracles as O
from tests.compare import compare, duck

CASES = {
    "league_standings": (jobs.league_standings, O.LEAGUE_STANDINGS_SQL),
    "player_performance": (jobs.player_performance, O.PLAYER_PERFORMANCE_SQL),
    "match_event_summary": (jobs.match_event_summary, O.MATCH_EVENT_SUMMARY_SQL),
    "covered_slices": (jobs.covered_slices, O.COVERED_SLICES_SQL),
    "player_link_rate": (jobs.player_link_rate, O.PLAYER_LINK_RATE_SQL),
    "orphan_player_rows": (jobs.orphan_player_rows, O.ORPHAN_PLAYER_ROWS_SQL),
    "ingest_match_sheets": (loads.ingest_match_sheets, O.INGEST_MATCH_SHEETS_SQL),
    "upsert_serving_standings": (loads.upsert_serving_standings, O.UPSERT_SERVING_STANDINGS_SQL),
}


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_MAX_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffle_join_fallback(spark, data_dir, no_broadcast, name):
    folder = f"{data_dir}/odd"
    job, sql = CASES[name]
    df = job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    problems = compare(df, duck(folder), sql)
    assert not problems, "\n".join(problems)
    if name in ("league_standings", "player_performance"):
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
