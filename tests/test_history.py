"""The revision history of matches, and what it takes to win."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.operators import history, matching, odds
from pitchside.operators.conform import normalize_team_names
from pitchside.plans.rebuild import update_history
from pitchside.sources import storage as S
from pitchside.sources.tables import Tables
from tests.builders import aliases, raw_match, raw_matches

DAYS = [dt.datetime(2025, 1, d) for d in range(1, 6)]


def _versions(df):
    return sorted((r.game_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.home_xg) for r in df.collect())


def _sheets(spark):
    nan = float("nan")
    # Made up for the test: match 1 is revised and revised back, 2 goes missing for a fetch, 3 has NaN throughout.
    told = {0: {1: 1.0, 2: 0.0, 3: nan}, 1: {1: 2.0, 2: -0.0, 3: nan}, 2: {1: 1.0, 3: nan}, 3: {1: 1.0, 2: 0.0, 3: nan}}
    rows = [raw_match(i, "2024-08-01", " A", "b", 1, None, hx=x, fetched=DAYS[d]) for d, m in told.items() for i, x in m.items()]
    return raw_matches(spark, [*rows, rows[0], raw_match(9, "2024-08-01", "c", "d", 1, 1, league="other", fetched=DAYS[4])])


def test_versions_begin_and_end_with_fetches(spark):
    found = _versions(history.match_history(_sheets(spark), aliases(spark)).where("game_id < 3"))
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 2.0), (1, 3, None, 1.0), (2, 1, 3, 0.0), (2, 4, None, 0.0)]
    rest = history.match_history(_sheets(spark), aliases(spark)).where("game_id >= 3").select("valid_from", "valid_to").collect()
    assert sorted((r.valid_from.day, r.valid_to) for r in rest) == [(1, None), (5, None)]


def test_fetches_can_be_added_one_by_one(spark):
    sheets, names = _sheets(spark), aliases(spark)
    stored = history.match_history(sheets.where(F.col("fetched_at") <= DAYS[0]), names)
    for day in DAYS[1:]:
        new = history.match_history(sheets.where(F.col("fetched_at") <= day), names, stored)
        stored = new.unionByName(stored.join(new.select("league").distinct(), "league", "left_anti"))
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    assert repr(_versions(stored)) == repr(_versions(history.match_history(sheets, names)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_history_tells_every_fetch(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    store = S.fresh_folder(spark, "history")
    times = [r[0] for r in t.match_sheets.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    update_history(Tables(spark, t.root, until=times[len(times) // 2]), store)
    found = update_history(t, store).checkpoint()
    named = normalize_team_names(t.match_sheets, ["home_team", "away_team"], t.aliases).checkpoint()
    for time in (times[0], times[len(times) // 2], times[-1]):
        past = named.where(F.col("fetched_at") <= time)
        last = past.join(past.groupBy(*history.SLICE).agg(F.max("fetched_at").alias("fetched_at")), [*history.SLICE, "fetched_at"])
        stood = history.matches_as_of(found, time)
        expected = last.select(*stood.columns).distinct()
        assert stood.count() == expected.count() > 0 and stood.exceptAll(expected).isEmpty()


def test_master_list_joins_sources_whoever_is_at_home(spark):
    sheets = raw_matches(spark, [raw_match(5, "2024-08-01", "B", "a", 2, 1), raw_match(4, "2024-08-02", "a", "b", 0, 0),
                                 raw_match(7, "2024-08-03", "a", "b", 1, None), raw_match(8, "2024-08-04", "a", "A ", 1, 1)])
    fixtures = spark.createDataFrame([(1, "2024-08-01", "a", "b", 1, 2), (2, "2024-08-02", "a", "b", 0, 1), (3, "2024-08-02", "a", "b", 0, 0),
                                      (6, "2024-08-03", "a", "b", 1, 0)],
                                     "match_id long, match_date string, home_team string, away_team string, home_score long, away_score long")
    lineups = spark.createDataFrame([(1, "2024-08-01 B-A", None, "b"), (1, "2024-08-01 B-A", None, "a"), (2, None, "2024-08-05", "a"),
                                     (2, None, "2024-08-05", "c"), (3, None, "2024-08-06", "a")], "game_key long, game string, date string, team string")
    found = {r.match_date.day: tuple(r)[1:] for r in matching.match_master(sheets, fixtures, lineups, aliases(spark)).collect()}
    assert found == {1: ("a", "b", 5, 1, 1, False, True), 2: ("a", "b", 4, 2, None, True, False),
                     3: ("a", "b", 7, 6, None, False, None), 5: ("a", "c", None, None, 2, False, None)}


def test_win_drivers_are_where_the_likelihood_is_highest(spark, data_dir):
    rows = odds.factor_rows(Tables(spark, f"{data_dir}/odd").team_matches).checkpoint()
    found = odds.win_drivers(rows).toPandas().pivot(index="league", columns="factor", values="coefficient")
    data = rows.toPandas()
    assert set(found.index) == set(data.league)
    for league, part in data.groupby("league"):
        x, b = part[odds.FACTORS].to_numpy(), found.loc[league, odds.FACTORS].to_numpy()
        # At the only optimum the gradient of the penalised likelihood is zero.
        slope = x.T @ (part.won.to_numpy() - 1 / (1 + np.exp(-x @ b))) - b * (np.array(odds.FACTORS) != "intercept")
        assert np.abs(slope).max() < 1e-5


def test_win_drivers_of_small_leagues(spark):
    shape = "league string, is_home boolean, goals_scored long, goals_conceded long, " + ", ".join(f"{c} double" for c in odds.MEASURES)
    # Made up for the test: xG alone tells who wins in league a, nobody wins in b, and a measure is unknown in c.
    rows = [("a", home, own, 1 - own, float(own), 1.0 - own, 9.0, 9.0, 1.0, 1.0) for own in (0, 1) for home in (True, False)]
    rows += [("b", True, 1, 1, 1.0, 2.0, 9.0, 9.0, 1.0, 1.0), ("c", True, 2, 1, float("inf"), 2.0, 9.0, 9.0, 1.0, 1.0)]
    found = {(r.league, r.factor): r for r in odds.win_drivers(odds.factor_rows(spark.createDataFrame(rows, shape)).checkpoint()).collect()}
    assert {k[0] for k in found} == {"a"} and len(found) == len(odds.FACTORS)
    assert found["a", "ppda"].coefficient == 0 and abs(found["a", "is_home"].coefficient) < 1e-6
    assert found["a", "xg_for"].coefficient == pytest.approx(-found["a", "xg_against"].coefficient) and found["a", "xg_for"].odds_ratio > 1
