"""Conforming and staging of the three raw sources.

``conform_*`` turn a source's raw rows into the stored schema (renames,
normalised club names, date only); ``stage_*`` type the stored rows and add
derived columns. Everything is a narrow transformation: the only joins are
against the small alias and fetch-mark lookups, which are broadcast when
their size allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import fold_name, text_to_int
from pitchside.operators.common import sized_broadcast

MATCH_COLUMNS = [
    "date", "home_team", "away_team", "home_score", "away_score", "home_xg", "away_xg",
    "home_ppda", "away_ppda", "home_np_xg", "away_np_xg", "home_deep_completions",
    "away_deep_completions", "league", "season",
]
MATCH_TYPES = {
    "date": "string", "home_team": "string", "away_team": "string", "home_score": "bigint",
    "away_score": "bigint", "home_xg": "double", "away_xg": "double", "home_ppda": "double",
    "away_ppda": "double", "home_np_xg": "double", "away_np_xg": "double",
    "home_deep_completions": "bigint", "away_deep_completions": "bigint",
    "league": "string", "season": "string",
}
PLAYER_COLUMNS = [
    "player_name", "team", "minutes", "goals", "assists", "shots", "xg", "xa", "xg_chain",
    "xg_buildup", "key_passes", "yellow_card", "red_card", "own_goals", "position",
    "position_id", "league", "season",
]
PLAYER_TYPES = {
    "player_name": "string", "team": "string", "minutes": "bigint", "goals": "bigint",
    "assists": "bigint", "shots": "bigint", "xg": "double", "xa": "double",
    "xg_chain": "double", "xg_buildup": "double", "key_passes": "bigint",
    "yellow_card": "bigint", "red_card": "bigint", "own_goals": "bigint",
    "position": "string", "position_id": "bigint", "league": "string", "season": "string",
}
LINEUP_NUMBERS = [
    "formation_place", "sub_in", "sub_out", "shots_on_target", "fouls_committed",
    "fouls_suffered", "offsides", "saves", "goals_conceded", "shots_faced", "goal_assists",
]
LINEUP_COLUMNS = ["player_name", "team", "is_home", "position", *LINEUP_NUMBERS, "league", "season"]
LINEUP_TYPES = {
    "player_name": "string", "team": "string", "is_home": "boolean", "position": "string",
    **{c: "bigint" for c in LINEUP_NUMBERS}, "league": "string", "season": "string",
}
STAGED_MATCH_COLUMNS = [
    "match_date", "home_team", "away_team", "home_score", "away_score", "home_xg", "away_xg",
    "home_np_xg", "away_np_xg", "home_ppda", "away_ppda", "home_deep_completions",
    "away_deep_completions", "league", "season", "result", "xg_diff", "score_diff",
]


def _with_defaults(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add absent columns as typed NULLs, so a source that omits optional
    columns still yields the full stored schema."""
    present = {c.lower() for c in df.columns}
    missing = {c: F.lit(None).cast(t) for c, t in types.items() if c.lower() not in present}
    return df.withColumns(missing) if missing else df


def _lower_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def alias_table(aliases: DataFrame) -> DataFrame:
    """One canonical name per alias (the lowest if an alias were listed twice)."""
    return aliases.groupBy("alias").agg(F.min("canonical").alias("canonical"))


@dataclass(frozen=True)
class AliasLookup:
    """An alias table prepared once for many lookups: deduplicated and,
    when its size allows, marked for broadcast."""

    table: DataFrame


def alias_lookup(aliases: DataFrame | AliasLookup) -> AliasLookup:
    if isinstance(aliases, AliasLookup):
        return aliases
    return AliasLookup(sized_broadcast(alias_table(aliases)))


def normalize_team_names(df: DataFrame, cols: Iterable[str],
                         aliases: DataFrame | AliasLookup) -> DataFrame:
    """Normalise club-name columns in place.

    In order: fold accents, strip surrounding white space, lower-case, then
    replace a whole-name match in ``aliases`` by its canonical name. NULL
    stays NULL; inner spaces, digits and punctuation are kept. Idempotent,
    since no canonical name is itself an alias.
    """
    cols = list(cols)
    lookup = alias_lookup(aliases).table
    keys = {c: f"__key_{c}" for c in cols}
    out = df.select("*", *[fold_name(c).alias(k) for c, k in keys.items()])
    for c, k in keys.items():
        side = lookup.select(F.col("alias").alias(f"__alias_{c}"), F.col("canonical").alias(f"__canon_{c}"))
        out = out.join(side, F.col(k) == F.col(f"__alias_{c}"), "left")
    named = {c: F.coalesce(F.col(f"__canon_{c}"), F.col(k)).alias(c) for c, k in keys.items()}
    return out.select(*[named.get(c, F.col(f"`{c}`")) for c in df.columns])


def name_lookup(names: DataFrame, aliases: DataFrame, raw: str = "raw_name",
                out: str = "normalized") -> DataFrame:
    """Pair each raw name with its normalised form."""
    return normalize_team_names(names.withColumn(out, F.col(raw)), [out], aliases)


def distinct_team_names(frames: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct non-NULL raw club names over several tables and columns."""
    parts = [df.select(F.col(c).alias("raw_name")) for df, cols in frames for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_name").isNotNull()).distinct()


def conform_matches(raw: DataFrame, aliases: DataFrame, league: str | None = None,
                    season: str | None = None) -> DataFrame:
    """Raw match rows to the 15 stored match columns.

    ``*_goals`` become ``*_score`` and ``*_deep`` become
    ``*_deep_completions``; both club names are normalised; the date keeps
    its ``YYYY-MM-DD`` part. ``league``/``season`` tag the slice when the
    source does not carry them.
    """
    df = _lower_headers(raw).withColumnsRenamed({
        "home_goals": "home_score", "away_goals": "away_score",
        "home_deep": "home_deep_completions", "away_deep": "away_deep_completions",
    })
    if league is not None:
        df = df.withColumn("league", F.lit(league))
    if season is not None:
        df = df.withColumn("season", F.lit(str(season)))
    df = _with_defaults(df, MATCH_TYPES)
    df = df.withColumn("date", F.substring(F.col("date").cast("string"), 1, 10))
    df = df.select(*[F.col(c).cast(MATCH_TYPES[c]) for c in MATCH_COLUMNS])
    return normalize_team_names(df, ["home_team", "away_team"], aliases).select(*MATCH_COLUMNS)


def conform_players(raw: DataFrame, aliases: DataFrame, league: str | None = None,
                    season: str | None = None) -> DataFrame:
    """Raw player appearances to the 18 stored player columns; only the
    club name is normalised, player names are kept as written."""
    df = _lower_headers(raw).withColumnsRenamed({
        "player": "player_name", "yellow_cards": "yellow_card", "red_cards": "red_card",
    })
    if league is not None:
        df = df.withColumn("league", F.lit(league))
    if season is not None:
        df = df.withColumn("season", F.lit(str(season)))
    df = _with_defaults(df, PLAYER_TYPES)
    df = df.select(*[F.col(c).cast(PLAYER_TYPES[c]) for c in PLAYER_COLUMNS])
    return normalize_team_names(df, ["team"], aliases).select(*PLAYER_COLUMNS)


def conform_lineups(raw: DataFrame, aliases: DataFrame, league: str | None = None,
                    season: str | None = None) -> DataFrame:
    """Raw lineup entries to the 17 stored lineup columns; the eleven
    number columns go from mixed text to nullable integers."""
    df = _lower_headers(raw).withColumnsRenamed({"player": "player_name"})
    if league is not None:
        df = df.withColumn("league", F.lit(league))
    if season is not None:
        df = df.withColumn("season", F.lit(str(season)))
    df = _with_defaults(df, {c: "string" for c in LINEUP_NUMBERS})
    df = _with_defaults(df, LINEUP_TYPES)
    df = df.withColumns({c: text_to_int(c) for c in LINEUP_NUMBERS})
    df = df.select(*[F.col(c).cast(LINEUP_TYPES[c]) for c in LINEUP_COLUMNS])
    return normalize_team_names(df, ["team"], aliases).select(*LINEUP_COLUMNS)


def covered_slices(events: DataFrame, coverage: DataFrame,
                   keys: Sequence[str] = ("competition_id", "season_id")) -> DataFrame:
    """Keep rows whose source keys appear in ``coverage`` and tag them with
    the coverage row's league, season and season name. Uncovered input
    simply yields no rows."""
    cov = coverage.select(*keys, "league", "season", "season_name").dropDuplicates(list(keys))
    return events.join(sized_broadcast(cov), list(keys), "inner")


def stage_matches(matches: DataFrame) -> DataFrame:
    """Typed match rows with ``result`` and home-minus-away differences.

    A NULL score is a draw, as in the source models. A date that does not
    parse becomes NULL (and shows up in the not-null checks) rather than
    failing the whole job.
    """
    hs, as_ = F.col("home_score").cast("bigint"), F.col("away_score").cast("bigint")
    return matches.select(
        F.try_to_date(F.col("date").cast("string"), "yyyy-MM-dd").alias("match_date"),
        F.col("home_team").cast("string"), F.col("away_team").cast("string"),
        hs.alias("home_score"), as_.alias("away_score"),
        F.col("home_xg").cast("double"), F.col("away_xg").cast("double"),
        F.col("home_np_xg").cast("double"), F.col("away_np_xg").cast("double"),
        F.col("home_ppda").cast("double"), F.col("away_ppda").cast("double"),
        F.col("home_deep_completions").cast("bigint"),
        F.col("away_deep_completions").cast("bigint"),
        F.col("league").cast("string"), F.col("season").cast("string"),
        F.when(hs > as_, "home_win").when(as_ > hs, "away_win").otherwise("draw").alias("result"),
        (F.col("home_xg").cast("double") - F.col("away_xg").cast("double")).alias("xg_diff"),
        (hs - as_).alias("score_diff"),
    )


def stage_player_stats(players: DataFrame) -> DataFrame:
    """Typed player rows; only ``own_goals`` defaults to 0."""
    out = players.select(*[F.col(c).cast(PLAYER_TYPES[c]) for c in PLAYER_COLUMNS])
    return out.withColumn("own_goals", F.coalesce("own_goals", F.lit(0).cast("bigint")))


def stage_lineups(lineups: DataFrame) -> DataFrame:
    """Typed lineup rows; the eleven integers default to 0, so ``sub_in = 0``
    means the player did not come on."""
    out = lineups.select(*[F.col(c).cast(LINEUP_TYPES[c]) for c in LINEUP_COLUMNS])
    return out.withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in LINEUP_NUMBERS})


LAST_FIVE = ("2019", "2023")


def scope(df: DataFrame, leagues: Sequence[str], season: str | None = None,
          seasons: tuple[str, str] | None = None, last_five: bool = False) -> DataFrame:
    """Restrict to a list of leagues and a season choice: one ``season``, an
    inclusive ``seasons`` range compared as text, or the ``last_five``.
    With a partitioned table the predicates prune whole slices."""
    leagues = list(leagues)
    if not leagues:
        raise ValueError("scope needs at least one league")
    choices = sum(x is not None and x is not False for x in (season, seasons, last_five))
    if choices > 1:
        raise ValueError("choose one of season, seasons or last_five")
    cond = F.col("league").isin(leagues)
    if last_five:
        seasons = LAST_FIVE
    if seasons is not None:
        lo, hi = (str(s) for s in seasons)
        if lo > hi:
            raise ValueError(f"season range {lo!r} to {hi!r} is reversed")
        cond = cond & F.col("season").between(lo, hi)
    elif season is not None:
        cond = cond & (F.col("season") == str(season))
    return df.where(cond)
