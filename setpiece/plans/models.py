"""Learned models: shot goal probability (xG) and corner-to-shot probability.

Both are Spark ML pipelines (indexing, one-hot encoding, logistic
regression); training runs distributed, and scoring is a projection. The
split holds out every fifth match (match_id % 5 == 0), so no match
contributes to both training and scoring.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.plans.corners import analysis_for
from setpiece.session import shared_dir
from setpiece.sources.tables import read_events

HOLDOUT_EVERY = 5
MAX_ITERATIONS = 200
# Centre of the goal the attacking side shoots at, and the goal width, in metres.
GOAL_X, GOAL_Y, GOAL_HALF_WIDTH = 120.0, 40.0, 4.0


def is_holdout(match_id) -> F.Column:
    return F.col(match_id) % HOLDOUT_EVERY == 0


def fit_and_score(rows: DataFrame, categorical: list[str], numeric: list[str], reg: float) -> DataFrame:
    """Fit a logistic regression (label column 'label') and add 'prob' to the held-out rows.

    The rows are written to the shared folder first, as every pass of the fit
    reads them. A fit that has not settled after MAX_ITERATIONS is an error.
    """
    path = f"{shared_dir(rows.sparkSession)}/setpiece-work/model-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    indexed, encoded = [f"{c}_idx" for c in categorical], [f"{c}_vec" for c in categorical]
    model = Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, *encoded], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           standardization=True, maxIter=MAX_ITERATIONS),
    ]).fit(rows.where(~is_holdout("match_id")))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the regression has not settled after {MAX_ITERATIONS} iterations")
    return model.transform(rows.where(is_holdout("match_id"))).withColumn("prob", vector_to_array("probability")[1])


def shot_features(df: DataFrame) -> DataFrame:
    """Distance and opening angle to the goal from the shot location, plus text labels."""
    dx = F.lit(GOAL_X) - F.col("location_x")
    dy = F.abs(F.col("location_y") - F.lit(GOAL_Y))
    angle = F.abs(
        F.atan2(dy + F.lit(GOAL_HALF_WIDTH), dx) - F.atan2(dy - F.lit(GOAL_HALF_WIDTH), dx)
    )
    return df.select(
        "*",
        F.sqrt(dx * dx + dy * dy).alias("distance"),
        F.log1p(F.sqrt(dx * dx + dy * dy)).alias("log_distance"),
        angle.alias("angle"),
        F.coalesce("shot_body_part_name", F.lit("Unknown")).alias("body_part"),
        F.coalesce("play_pattern_name", F.lit("Unknown")).alias("pattern"),
    )


def xg_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal probability of held-out shots from location, body part and play pattern only."""
    shots = (
        read_events(spark, tables_dir)
        .where((F.col("type_name") == "Shot") & F.col("location_x").isNotNull() & F.col("location_y").isNotNull())
        .select("id", "match_id", "location_x", "location_y", "shot_body_part_name", "play_pattern_name",
                (F.col("shot_outcome_name") == "Goal").cast("double").alias("label"))
        .distinct()
        .na.fill({"label": 0.0})
    )
    feats = shot_features(shots)
    scored = fit_and_score(
        feats,
        ["body_part", "pattern"], ["distance", "log_distance", "angle", "location_x", "location_y"], reg=0.001,
    )
    return scored.select(F.col("id").alias("shot_id"), "match_id", F.col("prob").alias("goal_prob"))


def corner_shot_model(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Chance that a corner's possession ends in a shot, from how the corner was delivered."""
    facts = analysis_for(spark, tables_dir, focal).corner_facts
    df = facts.select(
        "corner_id", "match_id",
        (F.col("possession_outcome") == "Shot").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in ["side", "technique", "foot", "length_class", "phase"]],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in
          ["end_x", "end_y", "zone_x", "zone_y", "focal_in_box", "opponents_in_box"]],
        F.col("focal_in_box").isNull().cast("double").alias("no_box_count"),
    )
    scored = fit_and_score(
        df,
        ["side", "technique", "foot", "length_class", "phase"],
        ["end_x", "end_y", "zone_x", "zone_y", "focal_in_box", "opponents_in_box", "no_box_count"], reg=1.0,
    )
    return scored.select("corner_id", "match_id", F.col("prob").alias("shot_prob"))


def mean_log_loss(scored: DataFrame, prob: str, label: str) -> float:
    """Mean log loss of scored rows (helper for evaluating the models)."""
    eps = 1e-15
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    value = scored.agg(F.avg(ll)).first()[0]
    return float("nan") if value is None else value


def constant_log_loss(rate: float, positives: int, n: int) -> float:
    rate = min(max(rate, 1e-15), 1 - 1e-15)
    return -(positives * math.log(rate) + (n - positives) * math.log(1 - rate)) / n
