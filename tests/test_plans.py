"""Plan checks: no Python in the plans, one scan for the unpivot, partition
pruning under a scope filter."""

from pitchside.operators import conform as C
from pitchside.plans import jobs
from pitchside.sources import storage as S
from tests.builders import raw_match, raw_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_job_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.league_standings, jobs.player_performance, jobs.match_event_summary,
                jobs.team_comparison, jobs.match_link_rate, jobs.top_accumulators):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_team_matches_scans_matches_once(spark, data_dir):
    plan = _plan(jobs.team_matches(spark, f"{data_dir}/sf0.001"))
    assert "Generate" in plan and "Union" not in plan


def test_scope_prunes_stored_slices(spark):
    store = S.fresh_folder(spark, "prune")
    rows = [raw_match(i, "2023-08-11", "A", "B", 1, 0, season=s, league=lg)
            for i, (lg, s) in enumerate([("la_liga", "2023"), ("la_liga", "2018"), ("serie_a", "2023")])]
    df = raw_matches(spark, rows)
    S.replace_slices(df, f"{store}/m")
    stored = S.read_stored(spark, f"{store}/m", df.schema)
    scoped = C.scope(stored, ["la_liga"], last_five=True)
    plan = _plan(scoped)
    assert "PartitionFilters: [" in plan and "season" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert scoped.count() == 1


def test_scope_filters_reach_the_raw_scan(spark, data_dir):
    plan = _plan(jobs.scope_filter(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "match_sheets" in line]
    assert scans and all("In(league" in s for s in scans)


def test_event_summary_reads_only_needed_event_columns(spark, data_dir):
    plan = _plan(jobs.match_event_summary(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "match_events" in line and "FileScan" in line)
    assert "player" not in scan.split("ReadSchema")[1] and "event_index" not in scan
