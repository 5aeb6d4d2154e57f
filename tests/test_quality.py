"""Each check finds a planted defect and passes clean input."""

from pyspark.sql import functions as F

from pitchside.operators import linking as L
from pitchside.operators import quality as D
from tests.builders import aliases


def test_not_null_and_accepted_values(spark):
    df = spark.createDataFrame([("a", "home_win"), (None, "draw"), ("b", None), ("c", "walkover")],
                               "team string, result string")
    nn = {r["column_name"]: (r["null_rows"], r["passed"]) for r in
          D.check_not_null({"t": (df, ["team", "result"])}).collect()}
    assert nn == {"team": (1, False), "result": (1, False)}
    bad = {r["result"]: r["rows"] for r in
           D.check_accepted_values(df, "result", ["home_win", "away_win", "draw"]).collect()}
    assert bad == {None: 1, "walkover": 1}


def test_negative_xg_ignores_negative_zero(spark):
    df = spark.createDataFrame([(-0.0, 1.0), (-0.1, 1.0), (None, 2.0)],
                               "home_xg double, away_xg double").select(
        F.lit(None).cast("date").alias("match_date"), F.lit("a").alias("home_team"),
        F.lit("b").alias("away_team"), F.lit("l").alias("league"), F.lit("2023").alias("season"),
        "home_xg", "away_xg")
    assert D.check_negative_xg(df).count() == 1


def test_unique_counts_exact_repeats_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 3), ("b", 4)], "k string, v int")
    out = {r["k"]: r["appearances"] for r in D.check_unique(df, ["k"]).collect()}
    assert out == {"a": 2, None: 2}


def test_column_profile_flags_absent_and_nan(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "y")], "XG double, name string")
    out = {r["column_name"]: r for r in
           D.column_profile({"t": df}, {"t": ["xg", "name", "missing"]}).collect()}
    assert out["xg"]["present"] and out["xg"]["null_rows"] == 2 and out["xg"]["warning"]
    assert out["xg"]["data_type"] == "double" and out["name"]["null_pct"] == 33.3
    assert not out["missing"]["present"] and out["missing"]["null_rows"] is None
    assert out["missing"]["warning"] is False


def test_source_health_statuses(spark):
    m = spark.createDataFrame([("x", "2023")] * 3, "league string, season string")
    p = spark.createDataFrame([], "league string, season string")
    lu = spark.createDataFrame([("y", "2023")], "league string, season string")
    out = {(r["league"], r["source"]): r["status"] for r in D.source_health(
        {"matches": m, "players": p, "lineups": lu}, {}, minimums={"matches": 3}).collect()}
    assert out[("x", "matches")] == "PASS" and out[("y", "matches")] == "FAIL"
    assert out[("x", "players")] == "WARN" and out[("x", "lineups")] == "FAIL"
    assert out[("y", "lineups")] == "WARN"


def test_starter_counts_null_position_is_a_starter(spark):
    df = spark.createDataFrame([("l", "2023", "Substitute"), ("l", "2023", None), ("l", "2023", "Forward")],
                               "league string, season string, position string")
    r = D.starter_counts(df).first()
    assert (r["starters"], r["substitutes"]) == (2, 1)


def test_latest_season_per_competition_by_start_year(spark):
    inv = spark.createDataFrame([(1, 10, "Cup", "2019/2020", 5), (1, 11, "Cup", " 2021/2022", 0),
                                 (1, 12, "Cup", "2009/2010", 9)],
                                "competition_id bigint, season_id bigint, competition_name string, "
                                "season_name string, matches bigint")
    r = D.latest_season_per_competition(inv).first()
    assert r["season_id"] == 11 and r["matches"] == 0


def test_season_coverage_sets(spark):
    comps = spark.createDataFrame([(1, "2012/2013"), (1, "2015/2016"), (1, "2015/2016")],
                                  "competition_id bigint, season_name string")
    cov = spark.createDataFrame([("cup", 1)], "league string, competition_id bigint")
    r = D.season_coverage(comps, cov).first()
    assert r["offered"] == ["2012", "2015"] and r["shared"] == ["2015"]
    assert r["offered_only"] == ["2012"] and r["wanted_count"] == 11


def test_latest_rating_window(spark):
    import datetime as dt
    df = spark.createDataFrame([("A", 1500.0, dt.date(2022, 9, 1)), ("A", 1510.0, dt.date(2023, 6, 30)),
                                ("A", 1600.0, dt.date(2023, 7, 1)), ("B", 1400.0, dt.date(2021, 1, 1))],
                               "team string, elo double, rating_from date")
    out = D.latest_rating(df).collect()
    assert [(r["team"], r["elo"]) for r in out] == [("A", 1510.0)]


def test_links_find_missing_side_and_candidates(spark):
    matches = spark.createDataFrame([("2023-08-11", "home club", "away club", "l", "2023"),
                                     ("2023-08-12", "home club", "other", "l", "2023")],
                                    "date string, home_team string, away_team string, league string, season string")
    lineups = spark.createDataFrame([("2023-08-11 Home-Away", None, "Home Club"),
                                     (None, "2023-08-11", "Away Club"),
                                     ("2023-08-12 Home-Other", None, "Home Club"),
                                     ("2023-08-12 Home-Other", None, "Otherwise FC")],
                                    "game string, date string, team string")
    sides = L.lineup_sides(lineups, aliases(spark))
    flagged = L.flag_links(matches, sides)
    rate = L.match_link_rate(flagged).first()
    assert (rate["matches"], rate["linked"], rate["link_pct"]) == (2, 1, 50.0)
    miss = L.unmatched_matches(flagged, sides).first()
    assert miss["missing_side"] == "away" and miss["candidates"] == ["home club", "otherwise fc"]


def test_each_plausibility_rule_counts_its_violations(spark):
    matches = spark.createDataFrame([("a", "b", -0.1, 1.0), ("A", "B", 10.0, -1.0), ("a", None, 9.9, None), (None, "C", None, 0.0)],
                                    "home_team string, away_team string, home_xg double, away_xg double")
    players = spark.createDataFrame([("a", -1), ("B", 0), (None, None)], "team string, minutes long")
    lineups = spark.createDataFrame([("a", None)] * 4 + [("B", 1)], "team string, saves long")
    summary = spark.createDataFrame([(0, 1), (-1, None)], "home_progressive_carries long, away_progressive_carries long")

    def found(*tables):
        return {r.rule: (r.violations, r.passed) for r in D.check_plausibility(*tables).collect()}

    clean = dict.fromkeys(("xg_non_negative", "home_xg_below_10", "minutes_non_negative", "carries_non_negative",
                           "team_names_lowercase", "saves_mostly_null"), (0, True))
    assert found(matches, players, lineups, summary) == {
        "xg_non_negative": (2, False), "home_xg_below_10": (1, False), "minutes_non_negative": (1, False),
        "carries_non_negative": (1, False), "team_names_lowercase": (4, False), "saves_mostly_null": (1, False)}
    assert found(*(t.limit(0) for t in (matches, players, lineups, summary))) == clean
    assert found(matches.limit(0), players.limit(0), lineups.limit(4), summary.limit(0)) == clean
