"""Data-quality checks and source inventories.

Each check is a job that returns a report or the violating rows rather than
printing or asserting. Every rule is a conditional count inside one
aggregation per table, so a check reads its table once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import count_pct, ratio


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL count of each listed column, one aggregation per table:
    ``(table_name, column_name, null_rows, passed)``."""
    parts = []
    for name, (df, cols) in tables.items():
        g = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = g.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows")) for c in cols])))
        parts.append(long)
    return _union_all(parts).withColumn("passed", F.col("null_rows") == 0)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each value of ``column`` outside ``values`` (NULL included) with its
    row count."""
    c = F.col(column)
    return (df.where(c.isNull() | ~c.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def check_negative_xg(staged: DataFrame) -> DataFrame:
    """Staged matches where either side has negative xG."""
    return staged.where((F.col("home_xg") < 0) | (F.col("away_xg") < 0)).select(
        "match_date", "home_team", "away_team", "league", "season", "home_xg", "away_xg")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with ``appearances``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("appearances"))
            .where(F.col("appearances") > 1))


def check_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: rows, key values found on more than one row, rows beyond the
    first of each key, and whether there are none. A NULL in a key is a value
    of its own. :func:`check_unique` lists the repeated keys of a table."""
    n = F.col("n")
    return _union_all([
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(name).alias("mart"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count_if(n > 1).alias("repeated_keys"), F.coalesce(F.sum(n - 1), F.lit(0)).alias("surplus_rows"),
            (F.count_if(n > 1) == 0).alias("passed"))
        for name, (df, keys) in tables.items()])


def _violations(df: DataFrame, **rules: Column) -> DataFrame:
    """(rule, violations) for each rule, in one pass over the table."""
    return df.agg(F.array(*[F.struct(F.lit(name).alias("rule"), n.cast("bigint").alias("violations"))
                            for name, n in rules.items()]).alias("found")).select(F.inline("found"))


def check_plausibility(matches: DataFrame, players: DataFrame, lineups: DataFrame, summary: DataFrame,
                       max_home_xg: float = 10.0, max_null_saves: float = 0.8) -> DataFrame:
    """Violation count per plausibility rule; NULL values break no rule.

    ``lineups`` are conformed but not staged, as staging fills in missing saves.
    Each table is read once.
    """
    def upper_case(*names: str) -> Column:
        return F.count_if(reduce(or_, [F.col(c) != F.lower(c) for c in names]))

    null_share = ratio(F.count_if(F.col("saves").isNull()), F.count(F.lit(1)))
    parts = [
        _violations(matches, xg_non_negative=F.count_if((F.col("home_xg") < 0) | (F.col("away_xg") < 0)),
                    home_xg_below_10=F.count_if(F.col("home_xg") >= max_home_xg),
                    team_names_lowercase=upper_case("home_team", "away_team")),
        _violations(players, minutes_non_negative=F.count_if(F.col("minutes") < 0), team_names_lowercase=upper_case("team")),
        _violations(lineups, team_names_lowercase=upper_case("team"),
                    saves_mostly_null=F.when(null_share <= max_null_saves, 1).otherwise(0)),
        _violations(summary, carries_non_negative=F.count_if((F.col("home_progressive_carries") < 0)
                                                             | (F.col("away_progressive_carries") < 0))),
    ]
    return (_union_all(parts).groupBy("rule").agg(F.sum("violations").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def _is_numeric_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def column_profile(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]],
                   warn_pct: float = 5.0) -> DataFrame:
    """Per required column: present or not (names compared case-insensitively),
    Spark type, NULL (or NaN) count and share, and a warning at
    ``warn_pct`` percent or more."""
    parts = []
    for name, cols in required.items():
        df = tables[name]
        by_lower = {f.name.lower(): f for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("__rows")]
        structs = []
        for c in cols:
            f = by_lower.get(c.lower())
            if f is None:
                structs.append(F.struct(
                    F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                    F.lit(False).alias("present"), F.lit(None).cast("string").alias("data_type"),
                    F.lit(None).cast("bigint").alias("null_rows")))
                continue
            ref = F.col(f"`{f.name}`")
            missing = ref.isNull() | F.isnan(ref) if _is_numeric_float(f.dataType) else ref.isNull()
            aggs.append(F.count_if(missing).alias(f"__n_{c}"))
            structs.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(True).alias("present"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__n_{c}").cast("bigint").alias("null_rows")))
        g = df.agg(*aggs)
        parts.append(g.select("__rows", F.inline(F.array(*structs))))
    out = _union_all(parts)
    pct = count_pct("null_rows", "__rows", 1)
    return out.select("table_name", "column_name", "present", "data_type", "null_rows",
                      pct.alias("null_pct"),
                      F.coalesce(pct >= warn_pct, F.lit(False)).alias("warning"))


#: Minimum rows per league and season for a healthy source.
HEALTH_MINIMUMS = {"matches": 100, "players": 3000, "lineups": 5000}
#: Status of a source that delivered no rows at all.
HEALTH_EMPTY_STATUS = {"matches": "FAIL", "players": "WARN", "lineups": "FAIL"}


def source_health(sources: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]],
                  season: str = "2023", minimums: Mapping[str, int] | None = None,
                  empty_status: Mapping[str, str] | None = None) -> DataFrame:
    """League × source health for one season: PASS with enough rows and the
    required columns, WARN when short, FAIL or WARN when empty."""
    minimums = {**HEALTH_MINIMUMS, **(minimums or {})}
    empty_status = {**HEALTH_EMPTY_STATUS, **(empty_status or {})}
    scoped = {k: df.where(F.col("season") == str(season)) for k, df in sources.items()}
    leagues = _union_all([df.select("league") for df in scoped.values()]).distinct()
    parts = []
    for src, df in scoped.items():
        lower = {c.lower() for c in df.columns}
        has_cols = all(c.lower() in lower for c in required.get(src, ()))
        counts = df.groupBy("league").agg(F.count(F.lit(1)).alias("rows"))
        rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
        status = (F.when(rows == 0, F.lit(empty_status[src]))
                  .when((rows >= minimums[src]) & F.lit(has_cols), F.lit("PASS"))
                  .otherwise(F.lit("WARN")))
        parts.append(leagues.join(counts, "league", "left")
                     .select("league", F.lit(src).alias("source"), rows.alias("rows"),
                             status.alias("status")))
    return _union_all(parts)


def starter_counts(lineups: DataFrame) -> DataFrame:
    """Starters and substitutes per slice; a NULL position counts as a
    starter."""
    sub = F.col("position").eqNullSafe(F.lit("Substitute"))
    return lineups.groupBy("league", "season").agg(
        (F.count(F.lit(1)) - F.count_if(sub)).alias("starters"),
        F.count_if(sub).alias("substitutes"))


def competition_inventory(competitions: DataFrame, fixtures: DataFrame,
                          competition_ids: Sequence[int] | None = None) -> DataFrame:
    """Event-source match count for every offered competition season, 0
    when none are covered."""
    comps = competitions.select("competition_id", "season_id", "competition_name",
                                "season_name").dropDuplicates(["competition_id", "season_id"])
    if competition_ids is not None:
        comps = comps.where(F.col("competition_id").isin(list(competition_ids)))
    counts = fixtures.groupBy("competition_id", "season_id").agg(F.count(F.lit(1)).alias("matches"))
    return comps.join(counts, ["competition_id", "season_id"], "left").select(
        "competition_id", "season_id", "competition_name", "season_name",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def start_year(season_name: str = "season_name") -> Column:
    """The start year of a season name such as ``2015/2016``, as text."""
    return F.trim(F.substring_index(F.col(season_name), "/", 1))


def latest_season_per_competition(inventory: DataFrame) -> DataFrame:
    """Per competition, the season with the greatest start year (ties to the
    greater season id), in one aggregation."""
    order = F.struct(start_year().try_cast("bigint").alias("y"), F.col("season_id").alias("s"))
    best = F.max_by(F.struct("competition_name", "season_name", "season_id", "matches"), order)
    return inventory.groupBy("competition_id").agg(best.alias("b")).select(
        "competition_id", "b.competition_name", "b.season_name", "b.season_id", "b.matches")


WANTED_SEASONS = tuple(str(y) for y in range(2014, 2025))


def season_coverage(competitions: DataFrame, coverage: DataFrame,
                    wanted: Sequence[str] = WANTED_SEASONS) -> DataFrame:
    """Per league of the coverage table: seasons offered by the event source,
    shared with the wanted seasons, and offered only (sorted arrays)."""
    links = coverage.select("league", "competition_id").distinct()
    years = competitions.select("competition_id", start_year().alias("year")).distinct()
    offered = (links.join(years, "competition_id", "left").groupBy("league")
               .agg(F.sort_array(F.collect_set("year")).alias("offered")))
    want = F.array(*[F.lit(str(w)) for w in wanted])
    return offered.select(
        "league", "offered", F.lit(len(set(wanted))).cast("bigint").alias("wanted_count"),
        F.sort_array(F.array_intersect("offered", want)).alias("shared"),
        F.sort_array(F.array_except("offered", want)).alias("offered_only"))


def latest_rating(ratings: DataFrame, start: str = "2022-08-01", end: str = "2023-06-30") -> DataFrame:
    """Each club's rating with the latest start date inside the window."""
    d = F.col("rating_from").cast("date")
    return (ratings.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy("team").agg(F.max_by("elo", d).alias("elo"), F.max(d).alias("rating_from")))

