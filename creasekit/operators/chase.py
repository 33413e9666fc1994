"""Win probability of a chase after every over."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import col0
from creasekit.operators.grains import first_innings_totals
from creasekit.operators.models import _materialize, _standardized, _standardizer, classification_metrics, train_test_split
from creasekit.sources.cleaning import NO_RESULT

FEATURES = ("runs_needed", "overs_left", "wickets_lost", "required_rate")


def chase_states(m: DataFrame, d: DataFrame) -> DataFrame:
    """What the chasing side needs after each over in which it still needs runs, and whether it won.

    Balls are totalled per over first, so the running totals order a few rows
    per match. Matches without a first innings or a winner are left out.
    """
    decided = m.where(F.col("winner") != NO_RESULT).select("match_id", "winner").distinct()
    overs = d.where(F.col("inning") == 2).groupBy("match_id", "over", "batting_team").agg(
        F.sum("total_runs").alias("runs"), F.sum(col0("is_wicket")).alias("wickets"))
    overs = overs.join(decided, "match_id").groupBy("match_id", "over").agg(
        F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"),
        F.max((F.col("batting_team") == F.col("winner")).cast("int")).alias("won"))
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("over")
    needed = F.col("first") + 1 - F.sum("runs").over(so_far)
    states = overs.join(first_innings_totals(d), "match_id").select(
        "match_id", "over", needed.cast("bigint").alias("runs_needed"), (20 - F.col("over")).cast("int").alias("overs_left"),
        F.sum("wickets").over(so_far).cast("bigint").alias("wickets_lost"),
        F.coalesce(F.max("won").over(match), F.lit(0)).alias("win"))
    states = states.where((F.col("over") < 20) & (F.col("runs_needed") > 0))
    rate = F.col("runs_needed").cast("double") / F.col("overs_left")
    return states.select("match_id", "over", "runs_needed", "overs_left", "wickets_lost", rate.alias("required_rate"), "win")


@dataclass(frozen=True)
class ChaseModel:
    """Scored chase states with their split, and the accuracy and ROC-AUC on test matches."""

    scored: DataFrame
    metrics: DataFrame


def fit_chase_model(states: DataFrame, max_iter: int = 1000) -> ChaseModel:
    """Logistic regression with L2 penalty on standardized features, trained on three quarters of the matches.

    All overs of a match are on one side of the split. If every training row
    has the same outcome, so has every prediction; without training
    rows there is none.
    """
    matches = train_test_split(states.select("match_id").distinct(), keys=("match_id",))
    rows = _materialize(states.join(matches, "match_id"))
    train = rows.where(F.col("split") == "train")
    n, wins = train.agg(F.count("win"), F.sum("win")).first()
    if not n or wins in (0, n):
        outcome = F.lit(float(wins // n) if n else None).cast("double")
        scored = rows.withColumn("win_probability", outcome)
    else:
        scaling = _standardizer(train, FEATURES)
        model = LogisticRegression(
            regParam=1.0 / n, elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-12, labelCol="label",
        ).fit(_standardized(train, scaling).withColumn("label", F.col("win").cast("double")))
        scored = model.transform(_standardized(rows, scaling)).withColumn(
            "win_probability", vector_to_array("probability")[1])
    scored = scored.select("match_id", "over", *FEATURES, "win", "split", "win_probability")
    tested = scored.where((F.col("split") == "test") & F.col("win_probability").isNotNull()).select(
        "win", F.col("win_probability").alias("predicted_prob"),
        (F.col("win_probability") >= 0.5).cast("int").alias("predicted_class"))
    return ChaseModel(scored, classification_metrics(tested))
