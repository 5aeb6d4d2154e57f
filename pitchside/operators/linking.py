"""Cross-source reconciliation: can matches, player rows and lineups of
different sources be linked on (date, club)?

The link keys are distinct (date, team) sides, a table with one row per club
and match day. Every report is a set of semi/anti or flag joins against
those sides followed by one aggregation per slice, so no report ever holds a
slice or a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import count_pct, strip_space
from pitchside.operators.common import sized_broadcast
from pitchside.operators.conform import normalize_team_names


def _pct(num: str, den: str) -> Column:
    return count_pct(num, den, 1)


def lineup_date(game: str = "game", date: str = "date") -> Column:
    """Lineup match date: the first word of ``game``, else ``date``."""
    return F.coalesce(F.substring_index(F.col(game), " ", 1), F.col(date).cast("string"))


def link_matches(current_matches: DataFrame) -> DataFrame:
    """Distinct (date, home_team, away_team, league, season) of conformed
    match rows."""
    return current_matches.select("date", "home_team", "away_team", "league", "season").distinct()


def lineup_sides(lineups_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (date, team) of the lineup source, club names normalised."""
    sides = lineups_raw.select(lineup_date().alias("date"), F.col("team"))
    return normalize_team_names(sides, ["team"], aliases).distinct()


def flag_links(matches: DataFrame, sides: DataFrame) -> DataFrame:
    """Adds ``home_linked`` and ``away_linked``: whether each side's
    (date, team) appears among the lineup sides. Both inputs are distinct on
    the join keys, so the join cannot be skewed by a busy club or day."""
    hit = sides.select("date", "team", F.lit(True).alias("_hit"))
    out = matches
    for side in ("home", "away"):
        s = hit.select("date", F.col("team").alias(f"{side}_team"), F.col("_hit").alias(f"_{side}"))
        out = out.join(s, ["date", f"{side}_team"], "left")
    return out.select(*matches.columns,
                      F.coalesce("_home", F.lit(False)).alias("home_linked"),
                      F.coalesce("_away", F.lit(False)).alias("away_linked"))


def match_link_rate(flagged: DataFrame) -> DataFrame:
    """Per slice: matches, per-side links, matches linked on both sides and
    the linked percentage."""
    g = flagged.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("home_linked").alias("home_linked"),
        F.count_if("away_linked").alias("away_linked"),
        F.count_if(F.col("home_linked") & F.col("away_linked")).alias("linked"),
    )
    return g.withColumn("link_pct", _pct("linked", "matches"))


def unmatched_matches(flagged: DataFrame, sides: DataFrame) -> DataFrame:
    """Matches not linked on both sides, the missing side, and the lineup
    clubs seen that day (sorted) as alias candidates."""
    bad = flagged.where(~(F.col("home_linked") & F.col("away_linked")))
    missing = (F.when(~F.col("home_linked") & ~F.col("away_linked"), "both")
               .when(~F.col("home_linked"), "home").otherwise("away"))
    days = bad.select("date").distinct()
    cands = (sides.join(days, "date", "left_semi").groupBy("date")
             .agg(F.sort_array(F.collect_set("team")).alias("candidates")))
    # One candidate row per date: broadcast it, so a busy match day is not one task.
    out = bad.withColumn("missing_side", missing).join(sized_broadcast(cands), "date", "left")
    return out.select("date", "home_team", "away_team", "league", "season", "missing_side",
                      F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))


def linked_sides(flagged: DataFrame) -> DataFrame:
    """Distinct (date, team) sides of the matches linked on both sides."""
    ok = flagged.where(F.col("home_linked") & F.col("away_linked"))
    return (ok.select("date", F.col("home_team").alias("team"))
            .unionByName(ok.select("date", F.col("away_team").alias("team"))).distinct())


def player_rows(players_current: DataFrame, aliases: DataFrame) -> DataFrame:
    """Player appearance rows with a link date (first 10 characters of
    ``game``) and a normalised team."""
    rows = players_current.withColumn("date", F.substring(F.col("game"), 1, 10))
    return normalize_team_names(rows, ["team"], aliases)


def flag_player_links(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Adds ``linked`` to player rows. The linked sides are broadcast when
    their size allows, so a club-day with very many rows never lands in one
    shuffle partition."""
    hit = sized_broadcast(linked.select("date", "team", F.lit(True).alias("_hit")))
    j = rows.join(hit, ["date", "team"], "left")
    return j.select(*rows.columns, F.coalesce("_hit", F.lit(False)).alias("linked"))


def player_link_rate(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Per slice: player rows, rows on a linked side, and the percentage.

    Rows are first counted per (slice, date, club), so the join to the linked
    sides has unique keys on both sides whatever the skew of the rows.
    """
    per_side = rows.groupBy("league", "season", "date", "team").agg(F.count(F.lit(1)).alias("_n"))
    hit = linked.select("date", "team", F.lit(True).alias("_hit"))
    flagged = per_side.join(hit, ["date", "team"], "left").withColumn(
        "linked", F.coalesce("_hit", F.lit(False)))
    g = flagged.groupBy("league", "season").agg(
        F.sum("_n").alias("player_rows"),
        F.sum(F.when(F.col("linked"), F.col("_n")).otherwise(F.lit(0))).alias("linked_rows"))
    return g.withColumn("link_pct", _pct("linked_rows", "player_rows"))


def orphan_player_rows(flagged_rows: DataFrame) -> DataFrame:
    """Player rows whose (date, team) is not a side of a linked match."""
    return flagged_rows.where(~F.col("linked")).drop("linked")


def link_name(c: str) -> Column:
    """Player name as compared across sources: stripped and lower-cased,
    accents kept."""
    return F.lower(strip_space(F.col(c)))


def name_sets(lineups_raw: DataFrame, aliases: DataFrame, linked: DataFrame,
               rows: DataFrame) -> DataFrame:
    """Distinct (league, name) of lineup and player rows on linked sides.

    Names are made distinct per (date, club) before the join to the linked
    sides, so repeated rows of one club-day never meet in one task.
    """
    lu = lineups_raw.select("league", lineup_date().alias("date"), "team", link_name("player").alias("name"))
    lu = normalize_team_names(lu, ["team"], aliases).distinct()
    lu = lu.join(linked, ["date", "team"], "left_semi").select("league", "name").distinct()
    pl = rows.select("league", "date", "team", link_name("player").alias("name")).distinct()
    pl = pl.join(linked, ["date", "team"], "left_semi").select("league", "name").distinct()
    return (lu.withColumn("_l", F.lit(True))
            .join(pl.withColumn("_p", F.lit(True)), ["league", "name"], "full_outer")
            .select("league", "name", F.coalesce("_l", F.lit(False)).alias("in_lineups"),
                    F.coalesce("_p", F.lit(False)).alias("in_players")))


def player_name_overlap(names: DataFrame) -> DataFrame:
    """Per league: distinct lineup and player names on linked matches, names
    in both, and the overlap as a share of lineup names."""
    g = names.groupBy("league").agg(
        F.count_if("in_lineups").alias("lineup_names"),
        F.count_if("in_players").alias("player_names"),
        F.count_if(F.col("in_lineups") & F.col("in_players")).alias("overlap"))
    return g.withColumn("overlap_pct", _pct("overlap", "lineup_names"))


def lineup_only_names(names: DataFrame) -> DataFrame:
    """Lineup names on linked matches that the player source lacks."""
    return names.where(F.col("in_lineups") & ~F.col("in_players")).select("league", "name")


def link_scorecard(match_rates: DataFrame, player_rates: DataFrame, overlap: DataFrame,
                   match_bar: float = 95.0, player_bar: float = 90.0,
                   overlap_bar: float = 50.0) -> DataFrame:
    """Per league: pass when the match and player link rates reach their
    bars; a weak name overlap only warns. A rate without input rows is 0."""
    m = match_rates.groupBy("league").agg(F.sum("linked").alias("_ml"), F.sum("matches").alias("_mn"))
    p = player_rates.groupBy("league").agg(F.sum("linked_rows").alias("_pl"),
                                           F.sum("player_rows").alias("_pn"))
    j = m.join(p, "league", "left").join(overlap.select("league", "overlap_pct"), "league", "left")
    zero = F.lit(0.0)
    out = j.select(
        "league",
        F.coalesce(_pct("_ml", "_mn"), zero).alias("match_rate"),
        F.coalesce(_pct("_pl", "_pn"), zero).alias("player_rate"),
        F.coalesce(F.col("overlap_pct"), zero).alias("name_overlap"),
    )
    return out.withColumns({
        "passed": (F.col("match_rate") >= match_bar) & (F.col("player_rate") >= player_bar),
        "name_warning": F.col("name_overlap") < overlap_bar,
    })


def date_overlap(current_matches: DataFrame, lineups_raw: DataFrame,
                 viable: float = 90.0, partial: float = 70.0) -> DataFrame:
    """Per slice: match dates also in the lineups, in one source only, the
    overlap as a share of match dates and a viability verdict."""
    md = (current_matches.select("league", "season", "date").where(F.col("date").isNotNull())
          .distinct().withColumn("_m", F.lit(True)))
    ld = (lineups_raw.select("league", "season", lineup_date().alias("date"))
          .where(F.col("date").isNotNull()).distinct().withColumn("_l", F.lit(True)))
    j = md.join(ld, ["league", "season", "date"], "full_outer")
    m, lu = F.coalesce("_m", F.lit(False)), F.coalesce("_l", F.lit(False))
    g = j.groupBy("league", "season").agg(
        F.count_if(m & lu).alias("both"), F.count_if(m & ~lu).alias("match_only"),
        F.count_if(~m & lu).alias("lineup_only"))
    pct = F.coalesce(count_pct("both", F.col("both") + F.col("match_only"), 1), F.lit(0.0))
    g = g.withColumn("overlap_pct", pct)
    verdict = (F.when(F.col("overlap_pct") >= viable, "VIABLE")
               .when(F.col("overlap_pct") >= partial, "PARTIAL").otherwise("PROBLEMATIC"))
    return g.withColumn("verdict", verdict)


def team_name_overlap(matches_raw: DataFrame, lineups_raw: DataFrame, aliases: DataFrame,
                      low_pct: float = 80.0, sample: int = 10) -> DataFrame:
    """Per slice: share of raw match club names (as spelled, unnormalised)
    found among the normalised lineup club names, with the first missing
    names in byte order when the share is low."""
    mn = (matches_raw.select("league", "season", F.col("home_team").alias("name"))
          .unionByName(matches_raw.select("league", "season", F.col("away_team").alias("name")))
          .where(F.col("name").isNotNull()).distinct())
    ln = normalize_team_names(lineups_raw.select("league", "season", F.col("team").alias("name")),
                              ["name"], aliases).distinct().withColumn("_hit", F.lit(True))
    j = mn.join(ln, ["league", "season", "name"], "left")
    found = F.coalesce("_hit", F.lit(False))
    g = j.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("match_names"), F.count_if(found).alias("found"),
        F.sort_array(F.collect_list(F.when(~found, F.col("name")))).alias("_missing"))
    g = g.withColumn("found_pct", _pct("found", "match_names"))
    return g.select("league", "season", "match_names", "found", "found_pct",
                    F.when(F.col("found_pct") < low_pct, F.slice("_missing", 1, sample))
                    .alias("missing_sample"))
