"""Small hand-built inputs for the operator tests. All club and player
names and figures here are made up for the tests."""

from __future__ import annotations

import datetime as dt

RAW_MATCH_SCHEMA = (
    "game_id bigint, date string, home_team string, away_team string, home_goals bigint, "
    "away_goals bigint, home_xg double, away_xg double, home_np_xg double, away_np_xg double, "
    "home_ppda double, away_ppda double, home_deep bigint, away_deep bigint, league string, "
    "season string, fetched_at timestamp")

FETCH = dt.datetime(2025, 1, 1, 12, 0)


def raw_match(gid, date, home, away, hg, ag, hx=1.0, ax=1.0, league="la_liga", season="2023",
              fetched=FETCH, hp=10.0, ap=12.0, hd=5, ad=4):
    return (gid, f"{date} 20:00:00", home, away, hg, ag, hx, ax, hx, ax, hp, ap, hd, ad, league,
            season, fetched)


def raw_matches(spark, rows):
    return spark.createDataFrame(rows, RAW_MATCH_SCHEMA)


def aliases(spark, pairs=()):
    return spark.createDataFrame(list(pairs), "alias string, canonical string")


PLAYER_SCHEMA = (
    "player_name string, team string, minutes bigint, goals bigint, assists bigint, shots bigint, "
    "xg double, xa double, xg_chain double, xg_buildup double, key_passes bigint, "
    "yellow_card bigint, red_card bigint, own_goals bigint, position string, position_id bigint, "
    "league string, season string")


def player(name, team, minutes=90, goals=0, xg=0.1, position="FW", league="la_liga", season="2023"):
    return (name, team, minutes, goals, 0, 1, xg, 0.0, 0.2, 0.1, 0, 0, 0, 0, position, 1, league,
            season)


EVENT_SCHEMA = ("event_id bigint, match_id bigint, team string, type string, "
                "under_pressure boolean, location array<double>, carry_end_location array<double>")
