"""The learned models against always predicting the training matches' rate."""

import pytest
from pyspark.sql import functions as F

from setpiece.plans import corners, models
from setpiece.sources.tables import read_events


@pytest.mark.parametrize(("model", "chance", "most"), [("xg_model", "goal_prob", 0.98), ("corner_shot_model", "shot_prob", 1.01)])
def test_model_is_calibrated_and_no_worse_than_the_base_rate(spark, data_root, model, chance, most):
    tables = f"{data_root}/sf0.1"
    if model == "xg_model":
        truth = read_events(spark, tables).where("type_name = 'Shot' and location_x is not null and location_y is not null").select(
            F.col("id").alias("shot_id"), "match_id", F.coalesce(F.col("shot_outcome_name") == "Goal", F.lit(False)).cast("int").alias("label")).distinct()
    else:
        truth = corners.corner_facts(spark, tables).select("corner_id", "match_id", (F.col("possession_outcome") == "Shot").cast("int").alias("label"))
    truth = truth.cache()
    base = truth.where("match_id % 5 <> 0").agg(F.avg("label")).first()[0]
    scored = getattr(models, model)(spark, tables).join(truth.drop("match_id"), truth.columns[0]).cache()
    assert scored.count() == truth.where("match_id % 5 = 0").count() > 0
    rate, mean, positives, n = scored.agg(F.avg("label"), F.avg(chance), F.sum("label"), F.count("label")).first()
    assert models.mean_log_loss(scored, chance, "label") <= most * models.constant_log_loss(base, positives, n)
    assert abs(mean - rate) <= 0.03
