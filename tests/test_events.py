"""Progressive carries and per-match counts on hand-built events."""

import pytest

from pitchside.operators import events as E
from tests.builders import EVENT_SCHEMA, aliases

NAN = float("nan")


@pytest.mark.parametrize("start,end,expected", [
    ([0.0, 40.0], [9.11, 40.0], True),
    ([50.0, 40.0], [40.0, 40.0], False),
    ([50.0, 40.0], [55.0, 41.0], False),
    ([NAN, 40.0], [70.0, 40.0], False),
    (None, [70.0, 40.0], False),
    ([10.0, 40.0], None, False),
    ([10.0, None], [30.0, 40.0], False),
])
def test_progressive_carry(spark, start, end, expected):
    df = spark.createDataFrame([(1, 1, "A", "Carry", None, start, end)], EVENT_SCHEMA)
    assert E.flag_progressive_carries(df).first()["is_progressive_carry"] is expected


def test_only_carries_qualify(spark):
    df = spark.createDataFrame([(1, 1, "A", "carry", None, [0.0, 0.0], [30.0, 0.0])], EVENT_SCHEMA)
    assert E.flag_progressive_carries(df).first()["is_progressive_carry"] is False


def _events(spark):
    rows = [
        (1, 10, "Home FC", "Pressure", None, [1.0, 1.0], None),
        (2, 10, "Home FC", "Pass", True, [1.0, 1.0], None),
        (3, 10, "Home FC", "Pass", None, [1.0, 1.0], None),
        (4, 10, "Home FC", "Carry", None, [10.0, 10.0], [30.0, 10.0]),
        (4, 10, "Home FC", "Carry", None, [10.0, 10.0], [30.0, 10.0]),
        (5, 11, "Other", "Shot", None, [1.0, 1.0], None),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_team_event_counts(spark):
    counts = E.team_event_counts(_events(spark)).collect()
    assert len(counts) == 1
    r = counts[0]
    assert (r["pressures"], r["under_pressure_passes"], r["progressive_carries"]) == (1, 1, 2)


def test_summary_fills_missing_side_with_zero(spark):
    fixtures = spark.createDataFrame([(10, "2023-08-11", "Home FC", "Away Club"),
                                      (11, "2023-08-12", "X", "Y")],
                                     "match_id bigint, match_date string, home_team string, away_team string")
    s = E.match_event_summary(E.team_event_counts(_events(spark)), fixtures, aliases(spark)).collect()
    assert len(s) == 1
    r = s[0]
    assert r["home_team"] == "home fc" and r["away_pressures"] == 0 and r["home_progressive_carries"] == 2


def test_summary_fails_on_unknown_match(spark):
    fixtures = spark.createDataFrame([(99, "2023-08-11", "Home FC", "Away Club")],
                                     "match_id bigint, match_date string, home_team string, away_team string")
    with pytest.raises(Exception, match="unknown match_id"):
        E.match_event_summary(E.team_event_counts(_events(spark)), fixtures, aliases(spark)).collect()
