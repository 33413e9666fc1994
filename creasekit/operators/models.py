"""Feature tables and MLlib models: batter styles, win probability, final score.

Feature tables are exact DataFrame aggregations. Fitting uses MLlib
estimators, which train on the executors; only model parameters (a handful
of numbers) ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import count_if, ratio, sum_if
from creasekit.operators.grains import batter_innings
from creasekit.operators.teams import venue_first_innings_average

def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Model fitting passes over its input many times; a reliable checkpoint
    computes the feature pipeline once and cuts the lineage, so a lost
    executor re-reads files instead of recomputing the whole pipeline.
    """
    from creasekit.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


WIN_FEATURES = ("powerplay_score", "pp_wickets_lost", "toss_won", "batting_first", "venue_avg_score")
SCORE_FEATURES = ("runs_at_over10", "wickets_at_over10", "venue_avg")
STYLE_FEATURES = ("avg_runs", "strike_rate", "dot_ball_pct", "boundary_pct")
INNINGS_KEY = ("match_id", "inning", "batting_team")


# Batter styles ---------------------------------------------------------------

def batter_style_features(d: DataFrame, min_innings: int = 50) -> DataFrame:
    """Scoring, tempo, dot share and boundary share of established batters (NULL as 0)."""
    inn = batter_innings(d)
    agg = inn.groupBy("batsman").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("runs").alias("avg_runs"),
        F.sum("runs").alias("runs"),
        F.sum("legal").alias("legal"),
        F.sum("legal_bat_dots").alias("dots"),
        F.sum("boundary_runs").alias("boundary_runs"),
    ).where(F.col("innings") >= min_innings)
    return agg.select(
        "batsman", "innings",
        F.coalesce(F.col("avg_runs"), F.lit(0.0)).alias("avg_runs"),
        ratio(F.col("runs"), F.col("legal"), 100.0, zero=0.0).alias("strike_rate"),
        ratio(F.col("dots"), F.col("legal"), 100.0, zero=0.0).alias("dot_ball_pct"),
        ratio(F.col("boundary_runs"), F.col("runs"), 100.0, zero=0.0).alias("boundary_pct"),
    )


def _standardizer(df: DataFrame, cols, where: Column | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (one small aggregate)."""
    src = df if where is None else df.where(where)
    row = src.agg(*(F.avg(c).alias(f"m_{c}") for c in cols), *(F.stddev_pop(c).alias(f"s_{c}") for c in cols)).first()
    out = {}
    for c in cols:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        std = row[f"s_{c}"] if row[f"s_{c}"] else 1.0
        out[c] = (float(mean), float(std))
    return out


def _standardized(df: DataFrame, stats: dict[str, tuple[float, float]], out_col: str = "features") -> DataFrame:
    scaled = [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{c}") for c, (m, s) in stats.items()]
    x = df.select("*", *scaled)
    return VectorAssembler(inputCols=[f"z_{c}" for c in stats], outputCol=out_col).transform(x)


def cluster_batters(features: DataFrame, k: int = 2, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Anchors and aggressors by two-cluster k-means on standardized style features.

    Runs ``restarts`` k-means fits with seeds ``seed, seed+1, ...`` and keeps
    the one with the lowest within-cluster sum of squares. The cluster whose
    centroid has the higher standardized strike rate is ``Aggressor``. Fewer
    than ``k`` batters can't be told apart and are all ``Anchor``.
    """
    cols = ["batsman", "cluster", "avg_runs", "strike_rate", "innings", "dot_ball_pct", "boundary_pct"]
    x = _materialize(features)
    if x.limit(k).count() < k:
        return x.select("batsman", F.lit("Anchor").alias("cluster"), *cols[2:])
    x = _standardized(x, _standardizer(x, STYLE_FEATURES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit(i):
            model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-9, featuresCol="features").fit(x)
            return model.summary.trainingCost, i, model

        # The restarts are independent Spark jobs; submitting them together
        # lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=min(restarts, 8)) as pool:
            fits = list(pool.map(fit, range(restarts)))
        model = min(fits, key=lambda f: (f[0], f[1]))[2]
        centers = model.clusterCenters()
        sr = STYLE_FEATURES.index("strike_rate")
        aggressor = max(range(len(centers)), key=lambda j: (centers[j][sr], -j))
        return model.transform(x).select(
            "batsman",
            F.when(F.col("prediction") == aggressor, "Aggressor").otherwise("Anchor").alias("cluster"),
            *cols[2:],
        )
    finally:
        x.unpersist(blocking=False)


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Cluster means in original units, with medians over all clustered batters."""
    means = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("batters"), *(F.avg(c).alias(c) for c in STYLE_FEATURES)
    )
    return means.select(
        "*",
        clustered.agg(F.median("avg_runs")).scalar().alias("median_avg_runs"),
        clustered.agg(F.median("strike_rate")).scalar().alias("median_strike_rate"),
    )


def cluster_top_scorers(clustered: DataFrame, d: DataFrame, top: int = 15) -> DataFrame:
    """The clustered batters with most career runs, for labelling a style chart."""
    runs = d.groupBy("batsman").agg(F.sum("batsman_runs").alias("total_runs"))
    x = clustered.join(runs, "batsman")
    best = x.orderBy(F.col("total_runs").desc(), F.col("batsman").asc()).limit(top)
    return best.select("batsman", "cluster", "avg_runs", "strike_rate", "total_runs")


# Win probability ---------------------------------------------------------------

def powerplay_rows(d: DataFrame) -> DataFrame:
    """Per innings over overs 1-6: runs, wickets and the sheet fields.

    The sheet fields are the same on all balls of a match. As grouping columns
    they need no sorted aggregation of texts.
    """
    return d.where(F.col("over").between(1, 6)).groupBy(*INNINGS_KEY, "venue", "toss_winner", "match_winner").agg(
        F.sum("total_runs").alias("powerplay_score"), F.sum("is_wicket").cast("bigint").alias("pp_wickets_lost"))


def win_features(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per-innings powerplay, toss and ground features with the win label."""
    pp = powerplay_rows(d).join(venue_first_innings_average(m, d), "venue", "left")
    return pp.where(F.col("venue_avg_score").isNotNull()).select(
        *INNINGS_KEY, "powerplay_score", "pp_wickets_lost",
        (F.col("batting_team") == F.coalesce(F.col("toss_winner"), F.lit(""))).cast("int").alias("toss_won"),
        (F.col("inning") == 1).cast("int").alias("batting_first"),
        "venue_avg_score",
        (F.col("batting_team") == F.col("match_winner")).cast("int").alias("win"),
    )


def train_test_split(df: DataFrame, keys=INNINGS_KEY, test_share: float = 0.25, stratify: str | None = None,
                     seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Assign each row to ``train`` or ``test``; ``ceil(share * n)`` test rows per stratum.

    The assignment depends only on the key values and the seed. Rows are
    ordered by a seeded 64-bit hash of their key; the hash range is cut into
    ``buckets`` equal buckets whose sizes form a small table (cumulative
    counts per stratum), and rows are ranked only within their bucket, so no
    window ever holds a whole stratum.
    """
    keys = list(keys)
    h = F.xxhash64(F.lit(seed), *keys)
    unit = h.cast("double") / F.lit(float(2 ** 64)) + F.lit(0.5)
    bucket = F.least(F.floor(unit * buckets), F.lit(buckets - 1)).cast("int")
    stratum = F.col(stratify) if stratify else F.lit(0)
    x = df.select(*keys, stratum.alias("_s"), h.alias("_h"), bucket.alias("_b"))
    sizes = x.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy("_s").orderBy("_b")
    sizes = sizes.select(
        "_s", "_b",
        F.coalesce(F.sum("_c").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.ceil(F.sum("_c").over(Window.partitionBy("_s")) * F.lit(test_share)).alias("_k"),
    )
    # Rank inside each bucket (about n / buckets rows per window partition).
    rank = F.row_number().over(Window.partitionBy("_s", "_b").orderBy("_h", *keys))
    ranked = x.select(*keys, "_s", "_b", rank.alias("_r")).join(sizes, ["_s", "_b"])
    return ranked.select(
        *keys, F.when(F.col("_before") + F.col("_r") <= F.col("_k"), "test").otherwise("train").alias("split")
    )


@dataclass
class Scorer:
    """An MLlib model with the standardization it was trained on: all that scoring needs."""

    model: object
    scaling: dict[str, tuple[float, float]]


@dataclass
class FittedModel(Scorer):
    """A model that was just trained, with its predictions for the test rows."""

    predictions: DataFrame
    train_rows: int


def save_model(fitted: Scorer, path: str) -> None:
    """Save the model and its standardization to the new folder ``path``."""
    fitted.model.save(f"{path}/model")
    rows = [(i, name, mean, std) for i, (name, (mean, std)) in enumerate(fitted.scaling.items())]
    spark = SparkSession.active()
    spark.createDataFrame(rows, "place int, feature string, mean double, std double").coalesce(1).write.parquet(f"{path}/scaling")


def load_win_model(spark: SparkSession, path: str) -> Scorer:
    """A win model saved by ``save_model``; the standardization has one row per feature."""
    rows = spark.read.parquet(f"{path}/scaling").orderBy("place").collect()
    return Scorer(LogisticRegressionModel.load(f"{path}/model"), {r.feature: (r["mean"], r["std"]) for r in rows})


def _with_split(features: DataFrame, split: DataFrame, keys) -> DataFrame:
    return features.join(split, list(keys))


def fit_win_model(features: DataFrame, split: DataFrame, max_iter: int = 1000) -> FittedModel:
    """L2 logistic regression (C = 1) on standardized features; scores the test rows.

    The objective is the training log-loss plus half the squared weight norm,
    with the intercept unpenalized: in MLlib's averaged form that is
    ``regParam = 1 / n_train`` on pre-standardized features.
    """
    x = _materialize(_with_split(features, split, INNINGS_KEY))
    train = x.where(F.col("split") == "train")
    n_train = train.count()
    scaling = _standardizer(train, WIN_FEATURES)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12,
    )
    model = lr.fit(_standardized(train, scaling).withColumn("label", F.col("win").cast("double")))
    test = _standardized(x.where(F.col("split") == "test"), scaling)
    prob = vector_to_array(F.col("probability"))[1]
    preds = model.transform(test).select(
        *INNINGS_KEY, "win", prob.alias("predicted_prob"), (prob >= 0.5).cast("int").alias("predicted_class")
    )
    return FittedModel(model=model, scaling=scaling, predictions=preds, train_rows=n_train)


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Test rows, accuracy and exact ROC-AUC (ties count one half).

    The AUC comes from MLlib's evaluator without binning, which sorts the
    scores with a distributed sort.
    """
    spark = predictions.sparkSession
    row = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_class") == F.col("win")).cast("double")).alias("acc"),
        count_if(F.col("win") == 1).alias("pos"),
        count_if(F.col("win") == 0).alias("neg"),
    ).first()
    auc = None
    if row["pos"] and row["neg"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="predicted_prob", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(predictions.withColumn("label", F.col("win").cast("double"))))
    return spark.createDataFrame(
        [(int(row["n"]), row["acc"], auc)], "test_rows bigint, accuracy double, roc_auc double"
    )


def win_factors(fitted: FittedModel, top: int | None = None) -> DataFrame:
    """Standardized coefficients, labelled as helping or hurting the chance of winning."""
    spark = fitted.predictions.sparkSession
    coefs = list(zip(WIN_FEATURES, [float(v) for v in fitted.model.coefficients]))
    ranked = sorted(coefs, key=lambda kv: (-abs(kv[1]), kv[0]))
    rows = [(f, c, "Helps" if c >= 0 else "Hurts", i + 1) for i, (f, c) in enumerate(ranked)]
    if top is not None:
        rows = rows[:top]
    return spark.createDataFrame(rows, "feature string, coefficient double, effect string, rank int")


# Final score ----------------------------------------------------------------

def score_features(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per innings: state at ten overs, the ground's average and the final score.

    The ground comes from the sheet once the balls are summed, so only innings are joined.
    """
    at10 = F.col("over") <= 10
    per = d.groupBy(*INNINGS_KEY).agg(
        sum_if(at10, F.col("total_runs")).alias("runs_at_over10"),
        sum_if(at10, F.col("is_wicket")).alias("wickets_at_over10"),
        F.sum("total_runs").alias("final_score"),
        count_if(at10).alias("_rows10"),
    ).where(F.col("_rows10") > 0)
    avg = venue_first_innings_average(m, d).withColumnRenamed("venue_avg_score", "venue_avg")
    grounds = m.select("match_id", "venue").dropDuplicates(["match_id"])
    x = per.join(grounds, "match_id").join(avg, "venue").where(F.col("venue_avg").isNotNull())
    return x.select(*INNINGS_KEY, "venue", "runs_at_over10", "wickets_at_over10", "venue_avg", "final_score")


@dataclass
class ScoreModel(FittedModel):
    r2: float | None = None


def fit_score_model(features: DataFrame, split: DataFrame) -> ScoreModel:
    """Ordinary least squares of the final score on the ten-over state and ground average."""
    x = _materialize(_with_split(features, split, INNINGS_KEY))
    assembler = VectorAssembler(inputCols=list(SCORE_FEATURES), outputCol="features")
    train = assembler.transform(x.where(F.col("split") == "train"))
    n_train = train.count()
    model = LinearRegression(
        featuresCol="features", labelCol="final_score", solver="normal", regParam=0.0, fitIntercept=True,
        standardization=False,
    ).fit(train)
    test = assembler.transform(x.where(F.col("split") == "test"))
    preds = model.transform(test).select(
        *INNINGS_KEY, "venue", "final_score", F.col("prediction").alias("predicted_score")
    )
    fit = preds.agg(
        F.sum((F.col("final_score") - F.col("predicted_score")) ** 2).alias("rss"),
        F.var_pop("final_score").alias("var"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    r2 = None
    if fit["n"] and fit["var"]:
        r2 = 1.0 - fit["rss"] / (fit["var"] * fit["n"])
    return ScoreModel(model=model, scaling={}, predictions=preds, train_rows=n_train, r2=r2)


def predictions_by_venue(predictions: DataFrame, top: int = 8) -> DataFrame:
    """Label each prediction with its ground if among the ``top`` most frequent, else ``Other``."""
    freq = predictions.groupBy("venue").agg(F.count(F.lit(1)).alias("n"))
    best = freq.orderBy(F.col("n").desc(), F.col("venue").asc()).limit(top).select("venue", F.lit(True).alias("_top"))
    x = predictions.join(F.broadcast(best), "venue", "left")
    return x.select(
        *INNINGS_KEY,
        F.when(F.col("_top"), F.col("venue")).otherwise(F.lit("Other")).alias("venue_label"),
        "final_score", "predicted_score",
    )


# Fixtures ---------------------------------------------------------------

def score_fixtures(fitted: Scorer, fixtures: DataFrame, m: DataFrame, d: DataFrame) -> DataFrame:
    """Win probability of ``team_a`` for each upcoming fixture.

    Features: team A's mean powerplay runs and wickets over all its innings,
    toss and batting-first flags, and the ground's first-innings average (the
    mean over grounds when the ground has none). No history gives NULL.
    """
    history = powerplay_rows(d).groupBy(F.col("batting_team").alias("team_a")).agg(
        F.avg("powerplay_score").alias("powerplay_score"), F.avg("pp_wickets_lost").alias("pp_wickets_lost")
    )
    venues = venue_first_innings_average(m, d)
    overall = venues.agg(F.avg("venue_avg_score")).scalar()
    played = m.groupBy("venue").agg(F.count(F.lit(1)).alias("matches_at_venue"))
    bat_first = F.when(
        F.col("toss_decision") == "bat", F.col("toss_winner") == F.col("team_a")
    ).otherwise(F.col("toss_winner") == F.col("team_b"))
    x = (
        fixtures.join(history, "team_a", "left")
        .join(venues, "venue", "left")
        .join(played, "venue", "left")
        .select(
            "fixture_id", "team_a", "team_b", "powerplay_score", "pp_wickets_lost",
            (F.col("toss_winner") == F.col("team_a")).cast("int").alias("toss_won"),
            bat_first.cast("int").alias("batting_first"),
            F.coalesce(F.col("venue_avg_score"), overall).alias("venue_avg_score"),
            F.coalesce(F.col("matches_at_venue"), F.lit(0)).cast("bigint").alias("matches_at_venue"),
        )
    )
    known = x.where(F.col("powerplay_score").isNotNull() & F.col("venue_avg_score").isNotNull())
    scored = fitted.model.transform(_standardized(known, fitted.scaling)).select(
        "fixture_id", vector_to_array(F.col("probability"))[1].alias("win_probability")
    )
    return x.join(scored, "fixture_id", "left").select(
        "fixture_id", "team_a", "team_b", "win_probability", "matches_at_venue"
    )
