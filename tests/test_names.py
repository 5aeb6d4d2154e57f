"""Club-name normalisation: spelling pairs, fixed outputs, idempotence."""

import pytest
from pyspark.sql import functions as F

from pitchside.operators.conform import normalize_team_names
from tests.builders import aliases

# Alias pairs made up for these tests, in the folded form the table holds.
ALIASES = [("brighton & hove albion", "brighton"), ("vfl wolfsburg", "wolfsburg"),
           ("1. fc heidenheim 1846", "heidenheim"), ("fc heidenheim", "heidenheim"),
           ("borussia m.gladbach", "borussia mgladbach"),
           ("borussia monchengladbach", "borussia mgladbach"),
           ("rasenballsport leipzig", "rb leipzig"), ("internazionale", "inter"),
           ("deportivo alaves", "alaves"), ("paris saint-germain", "paris saint germain")]

CASES = [
    ("Atlético Madrid", "atletico madrid"), ("Atletico Madrid", "atletico madrid"),
    ("Deportivo Alavés", "alaves"), ("Alavés", "alaves"),
    ("Brighton & Hove Albion", "brighton"), ("Brighton", "brighton"),
    ("VfL Wolfsburg", "wolfsburg"), ("Wolfsburg", "wolfsburg"),
    ("1. FC Heidenheim 1846", "heidenheim"), ("FC Heidenheim", "heidenheim"),
    ("Borussia M.Gladbach", "borussia mgladbach"), ("Borussia Mönchengladbach", "borussia mgladbach"),
    ("RasenBallsport Leipzig", "rb leipzig"), ("RB Leipzig", "rb leipzig"),
    ("FC Cologne", "fc cologne"), ("VfB Stuttgart", "vfb stuttgart"),
    ("Internazionale", "inter"), ("Inter", "inter"),
    ("Paris Saint-Germain", "paris saint germain"),
    ("\t  São Paulo FC \t", "sao paulo fc"), ("ÉCIJA", "ecija"), ("Nuñez  United", "nunez  united"),
    ("Café Club", "cafe club"),
]


@pytest.fixture(scope="module")
def normalised(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in CASES] + [(None,)], "name string")
    out = normalize_team_names(df.withColumn("raw", F.col("name")), ["name"], aliases(spark, ALIASES))
    return {r["raw"]: r["name"] for r in out.collect()}


@pytest.mark.parametrize("raw,expected", CASES)
def test_spelling(normalised, raw, expected):
    assert normalised[raw] == expected


def test_null_passes_through(normalised):
    assert normalised[None] is None


def test_idempotent(spark, normalised):
    once = spark.createDataFrame([(v,) for v in set(normalised.values()) if v], "name string")
    twice = normalize_team_names(once.withColumn("first", F.col("name")), ["name"],
                                 aliases(spark, ALIASES))
    assert all(r["name"] == r["first"] for r in twice.collect())


def test_duplicate_alias_rows_do_not_duplicate_data(spark):
    df = spark.createDataFrame([("Inter",)], "name string")
    dup = aliases(spark, [("inter", "internazionale"), ("inter", "internazionale")])
    assert normalize_team_names(df, ["name"], dup).count() == 1
