"""Chances of home win, draw and away win, learned from earlier seasons.

A match is described by how much better one side did than the other in the year
before it: the mean xG difference of each club, drawn towards 0 while it has
played little. Only earlier dates count, so a forecast never sees its own result.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import nan_to_null

#: Days that a club's form looks back, and matches without difference that are added to it.
FORM_DAYS, CAUTION = 365, 6
RESULTS = ["home_win", "draw", "away_win"]
FEATURES = ["edge", "closeness"]


def with_form(matches: DataFrame) -> DataFrame:
    """Adds ``edge``, the home side's form above that of the away side, and its
    square as ``closeness``. Clubs without earlier matches have a form of 0."""
    margin = F.coalesce(nan_to_null("home_xg") - nan_to_null("away_xg"),
                        (F.col("home_goals") - F.col("away_goals")).cast("double"))
    margin = F.greatest(F.lit(-5.0), F.least(F.lit(5.0), margin))
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    day = F.unix_date("match_date")
    key = ["league", "season", "game_id"]
    sides = matches.select(*key, day.alias("day"), F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(1).alias("side"), F.when(played, margin).alias("margin")),
        F.struct(F.col("away_team").alias("team"), F.lit(-1).alias("side"), F.when(played, -margin).alias("margin")))))
    year = Window.partitionBy("team").orderBy("day").rangeBetween(-FORM_DAYS, -1)
    form = F.coalesce(F.sum("margin").over(year), F.lit(0.0)) / (F.count("margin").over(year) + CAUTION)
    edges = sides.withColumn("form", form * F.col("side")).groupBy(*key).agg(F.sum("form").alias("edge"))
    return matches.join(edges, key).withColumn("closeness", F.col("edge") * F.col("edge"))


def _vectors(matches: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(matches)


def train_forecast(matches: DataFrame) -> LogisticRegressionModel:
    """Learns from matches :func:`with_form` whose scores are known. One even
    match of each result is added, so that every result has a chance."""
    h, a = F.col("home_goals"), F.col("away_goals")
    label = F.when(h > a, 0.0).when(h == a, 1.0).when(h < a, 2.0).alias("label")
    even = matches.sparkSession.range(3).select(F.lit(0.0).alias("edge"), F.lit(0.0).alias("closeness"),
                                                F.col("id").cast("double").alias("label"))
    known = matches.select(*FEATURES, label).where("label is not null").unionByName(even)
    return LogisticRegression(family="multinomial", regParam=0.002).fit(_vectors(known))


def forecast(matches: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Adds p_home_win, p_draw and p_away_win to matches :func:`with_form`."""
    p = vector_to_array("probability")
    return (model.transform(_vectors(matches))
            .select(*matches.columns, *[p[i].alias(f"p_{name}") for i, name in enumerate(RESULTS)]))


def forecast_quality(forecasts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Over played matches: their number, the mean -ln of the chance given to the
    actual result, and the same if each match gets the shares of earlier ones."""
    h, a = F.col("home_goals"), F.col("away_goals")
    shares = earlier.where(h.isNotNull() & a.isNotNull()).agg(
        F.avg((h > a).cast("int")).alias("s0"), F.avg((h == a).cast("int")).alias("s1"), F.avg((h < a).cast("int")).alias("s2"))

    def loss(*chances: str):
        return F.avg(-F.ln(F.when(h > a, F.col(chances[0])).when(h == a, F.col(chances[1])).otherwise(F.col(chances[2]))))

    return (forecasts.where(h.isNotNull() & a.isNotNull()).join(F.broadcast(shares))
            .agg(F.count(F.lit(1)).alias("matches"), loss(*[f"p_{r}" for r in RESULTS]).alias("log_loss"),
                 loss("s0", "s1", "s2").alias("baseline_log_loss")))
