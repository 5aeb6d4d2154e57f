"""Hand-worked cases of interrupted loads, exotic names and numbers, unknown matches and ties."""

import pytest

from pitchside.functions.columns import fold_name, text_to_int
from pitchside.operators import events, teams
from pitchside.sources import storage


def test_half_written_slice_is_completed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "matches")
    rows = spark.range(40).selectExpr("id", "'cup' as league", "'2020' as season")
    monkeypatch.setattr(storage, "_writer", lambda df, **kwargs: _Stopped(df, path))
    with pytest.raises(KeyboardInterrupt):
        storage.append_new_slices(rows, path)
    monkeypatch.undo()
    assert storage.read_stored(spark, path, rows.schema).count() == 10
    assert [r.status for r in storage.append_new_slices(rows, path).collect()] == ["loaded"]
    assert storage.read_stored(spark, path, rows.schema).count() == 40
    assert [r.status for r in storage.append_new_slices(rows, path).collect()] == ["skipped"]
    assert storage.read_stored(spark, path, rows.schema).count() == 40


class _Stopped:
    """Made for the test: a writer that dies when a part of the slice is stored."""

    def __init__(self, df, path):
        self.df, self.path = df, path

    def mode(self, _):
        return self

    def option(self, *_):
        return self

    def save(self, path):
        self.df.limit(10).write.partitionBy("league", "season").mode("append").parquet(path)
        raise KeyboardInterrupt


@pytest.mark.parametrize("write", ["plain", "upsert", "truncate"])
def test_stored_slice_survives_an_append(spark, tmp_path, write):
    path = str(tmp_path / "matches")
    rows = spark.range(2).selectExpr("id", "'cup' as league", "'2020' as season")
    if write == "plain":
        rows.write.partitionBy("league", "season").parquet(path)
    elif write == "upsert":
        storage.upsert(rows, path, ["id"], rows.schema)
    else:
        storage.replace_table(rows, path)
    more = spark.range(5, 8).selectExpr("id", "'cup' as league", "cast(2020 + id % 2 as string) as season")
    status = {r.season: r.status for r in storage.append_new_slices(more, path).collect()}
    assert status == {"2020": "skipped", "2021": "loaded"}
    assert sorted((r.id, r.season) for r in storage.read_stored(spark, path, rows.schema).collect()) == [
        (0, "2020"), (1, "2020"), (5, "2021"), (7, "2021")]


@pytest.mark.parametrize("name", ["ガンバ大阪", "한국 축구", "Škoda Plzeň", "Ḁlpha"])
def test_composed_and_decomposed_names_share_a_key(spark, name):
    import unicodedata
    df = spark.createDataFrame([(unicodedata.normalize("NFC", name), unicodedata.normalize("NFD", name))], "a string, b string")
    row = df.select(fold_name("a"), fold_name("b")).first()
    assert row[0] == row[1]


def test_only_whole_numbers_are_read(spark):
    texts = {"45": 45, "45.0": 45, "45d": None, "0x1p3": None, "45.5": None, "9007199254740993": 9007199254740993,
             "99999999999999999999": None, " 7 ": 7, "1e2": 100, "1e-20": None, "12.5e1": 125, "1e40": None, "e2": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", text_to_int("t").alias("v")).collect()} == texts


def test_unknown_match_fails_without_a_counted_event(spark):
    shots = spark.createDataFrame([(9, "A", "Shot", None, False)],
                                  "match_id long, team string, type string, under_pressure boolean, is_progressive_carry boolean")
    fixtures = spark.createDataFrame([(1, "2020-01-01", "A", "B")], "match_id long, match_date string, home_team string, away_team string")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    with pytest.raises(Exception, match="unknown match_id 9"):
        events.match_event_summary(events.team_event_counts(shots, keep_zeros=True), fixtures, aliases).collect()


def test_fits_of_an_empty_season_have_no_line(spark):
    nothing = spark.createDataFrame([], "total_xg_for double, conversion_rate double, win_rate_pct double")
    fits = teams.win_rate_fits(nothing).collect()
    assert sorted(f.fit_name for f in fits) == ["conversion", "xg_volume"]
    assert all(f.pairs == 0 and f.slope is None for f in fits)


def test_ranking_by_difference_of_means_counts_every_season(spark):
    # Hand-worked: A has means 40 and 25 although one season lacks the xG against, so its difference is 15; B's is 20.
    shape = ("team string, league string, season string, total_xg_for double, total_xg_against double, avg_ppda double, "
             "goals_for long, win_rate double, points long")
    ls = spark.createDataFrame([("A", "l", "2020", 50.0, 25.0, 9.0, 1, 0.5, 1), ("A", "l", "2021", 30.0, None, 9.0, 1, 0.5, 1),
                                ("B", "l", "2020", 30.0, 10.0, 8.0, 1, 0.5, 1)], shape)
    ranked = {r.team: (r.xg_diff, r.rank_xg_diff) for r in teams.three_pillar_ranking(ls).collect()}
    assert ranked == {"A": (15.0, 2), "B": (20.0, 1)}
