"""Conforming raw rows: renames, lenient numbers, absent columns, staging."""

import pytest
from pyspark.sql import functions as F

from pitchside.functions.columns import text_to_int
from pitchside.operators import conform as C
from tests.builders import aliases, raw_match, raw_matches


@pytest.mark.parametrize("text,expected", [
    ("45", 45), ("45.0", 45), (" 45 ", 45), ("start", None), ("--", None), ("", None),
    (None, None), ("45.5", None), ("-3", -3), ("1e2", 100),
])
def test_text_to_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_to_int("t").alias("v")).first()["v"] == expected


def test_conform_matches_renames_and_cuts_date(spark):
    raw = raw_matches(spark, [raw_match(1, "2023-08-11", " Real Madríd", "Sevilla\t", 2, 0)])
    out = C.conform_matches(raw, aliases(spark)).first()
    assert out["date"] == "2023-08-11"
    assert (out["home_team"], out["away_team"]) == ("real madrid", "sevilla")
    assert (out["home_score"], out["away_score"]) == (2, 0)
    assert out["home_deep_completions"] == 5
    assert C.conform_matches(raw, aliases(spark)).columns == C.MATCH_COLUMNS


def test_absent_columns_become_typed_nulls(spark):
    # The two-column sample shape of a bare match list, made up for the test.
    raw = spark.createDataFrame([("2024-08-10", "A", "B", 2, 0, "la_liga", "2024")],
                                "date string, home_team string, away_team string, "
                                "home_goals bigint, away_goals bigint, league string, season string")
    out = C.conform_matches(raw, aliases(spark))
    row = out.first()
    assert row["home_xg"] is None and row["home_ppda"] is None
    assert dict(out.dtypes)["home_xg"] == "double"


def test_stage_null_score_is_a_draw(spark):
    raw = raw_matches(spark, [raw_match(1, "2023-08-11", "A", "B", None, None)])
    st = C.stage_matches(C.conform_matches(raw, aliases(spark))).first()
    assert st["result"] == "draw" and st["score_diff"] is None


def test_stage_lineups_defaults_numbers_to_zero(spark):
    raw = spark.createDataFrame(
        [("P1", "Club", True, "Defender", "1", "start", None, "--", "2", "45.0")],
        "player string, team string, is_home boolean, position string, formation_place string, "
        "sub_in string, sub_out string, shots_on_target string, fouls_committed string, "
        "saves string")
    conformed = C.conform_lineups(raw.withColumn("league", F.lit("x")).withColumn("season", F.lit("2023")),
                                  aliases(spark))
    row = conformed.first()
    assert row["sub_in"] is None and row["saves"] == 45 and row["shots_on_target"] is None
    staged = C.stage_lineups(conformed).first()
    assert staged["sub_in"] == 0 and staged["sub_out"] == 0 and staged["goals_conceded"] == 0


def test_scope_rejects_bad_arguments(spark):
    df = spark.createDataFrame([("la_liga", "2020")], "league string, season string")
    with pytest.raises(ValueError):
        C.scope(df, [], last_five=True)
    with pytest.raises(ValueError):
        C.scope(df, ["la_liga"], seasons=("2023", "2019"))
    assert C.scope(df, ["la_liga"], last_five=True).count() == 1
    assert C.scope(df, ["la_liga"], season="2021").count() == 0
