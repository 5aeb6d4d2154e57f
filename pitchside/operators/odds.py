"""What it takes to win: how much each measure of a match raises the odds of a win
when all others stay equal.

One logistic regression per league, all fitted at once by Newton's method. Each
step is one aggregation of all rows to a few sums per league. Only these sums
reach the driver, which solves a system of eight equations for each league.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import finite

MEASURES = ["xg_for", "xg_against", "ppda", "opponent_ppda", "deep_completions", "opponent_deep_completions"]
FACTORS = ["intercept", "is_home", *MEASURES]
#: Steps below this size end the search; STEPS is far above what a fit needs.
CLOSE, STEPS = 1e-8, 200


def factor_rows(tm: DataFrame) -> DataFrame:
    """Team rows whose scores and measures are all known, as ``won`` (1 or 0) and one
    column per factor. Measures are standardised over the league; a constant one is 0."""
    known = tm.where(F.col("goals_scored").isNotNull() & F.col("goals_conceded").isNotNull())
    for column in MEASURES:
        known = known.where(finite(column))
    spread = known.groupBy("league").agg(
        F.count(F.lit(1)).alias("team_matches"),
        F.max((F.col("goals_scored") > F.col("goals_conceded")).cast("int")).alias("any_win"),
        *[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("deviation"), (F.min(c) == F.max(c)).alias("constant")).alias(f"{c}_")
          for c in MEASURES])
    # One row per league, which is far below what a broadcast may hold.
    rows = known.join(F.broadcast(spread.where("any_win = 1")), "league")
    return rows.select(
        "league", "team_matches", (F.col("goals_scored") > F.col("goals_conceded")).cast("double").alias("won"),
        F.lit(1.0).alias("intercept"), F.col("is_home").cast("double").alias("is_home"),
        *[F.when(F.col(f"{c}_.constant"), 0.0).otherwise((F.col(c) - F.col(f"{c}_.mean")) / F.col(f"{c}_.deviation")).alias(c)
          for c in MEASURES])


def _sums(rows: DataFrame, coefficients: dict[str, np.ndarray]) -> dict[str, tuple[float, np.ndarray, np.ndarray]]:
    """Per league: the negative log-likelihood, its gradient and its curvature."""
    table = rows.sparkSession.createDataFrame([(k, v.tolist()) for k, v in coefficients.items()], "league string, b array<double>")
    size = len(FACTORS)
    score = sum((F.col("b")[i] * F.col(f) for i, f in enumerate(FACTORS)), F.lit(0.0))
    chance = 1 / (1 + F.exp(-F.col("score")))
    loss = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score"))) - F.col("won") * F.col("score")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = (rows.join(F.broadcast(table), "league").withColumn("score", score).withColumn("chance", chance)
             .withColumn("weight", F.col("chance") * (1 - F.col("chance")))
             .groupBy("league").agg(
                 F.sum(loss).alias("loss"),
                 F.array(*[F.sum((F.col("chance") - F.col("won")) * F.col(f)) for f in FACTORS]).alias("gradient"),
                 F.array(*[F.sum(F.col("weight") * F.col(FACTORS[i]) * F.col(FACTORS[j])) for i, j in pairs]).alias("curvature")))
    out = {}
    for row in found.collect():
        curvature = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["curvature"], strict=True):
            curvature[i, j] = curvature[j, i] = value
        out[row["league"]] = row["loss"], np.array(row["gradient"]), curvature
    return out


def win_drivers(rows: DataFrame) -> DataFrame:
    """Coefficient and odds ratio of each factor, per league, from :func:`factor_rows`.

    The coefficients maximise the log-likelihood minus half the sum of their squares,
    that of the intercept excepted. ``rows`` are read once per step, so they should be
    stored or checkpointed.
    """
    counts = {r["league"]: r["team_matches"] for r in rows.select("league", "team_matches").distinct().collect()}
    penalty = np.array([0.0] + [1.0] * (len(FACTORS) - 1))
    best = {league: (np.inf, np.zeros(len(FACTORS))) for league in counts}
    step = {league: np.zeros(len(FACTORS)) for league in counts}
    open_ = set(counts)
    for _ in range(STEPS):
        if not open_:
            break
        for league, (loss, gradient, curvature) in _sums(rows, {k: best[k][1] + step[k] for k in open_}).items():
            at = best[league][1] + step[league]
            loss += (penalty * at * at).sum() / 2
            if loss <= best[league][0] + 1e-12 * abs(loss):
                best[league] = loss, at
                step[league] = -np.linalg.solve(curvature + np.diag(penalty), gradient + penalty * at)
            else:
                # Too far: the likelihood fell, so half the way is tried.
                step[league] = step[league] / 2
            if np.abs(step[league]).max() < CLOSE:
                open_.discard(league)
    else:
        raise RuntimeError(f"no solution for {sorted(open_)}")
    found = [(league, f, counts[league], float(b)) for league, (_, at) in best.items() for f, b in zip(FACTORS, at, strict=True)]
    return (rows.sparkSession.createDataFrame(found, "league string, factor string, team_matches bigint, coefficient double")
            .withColumn("odds_ratio", F.exp("coefficient")))
