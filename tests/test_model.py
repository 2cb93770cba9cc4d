"""The inactivity model: features equal an exact recomputation; scores cover every renter."""

from __future__ import annotations

import os

from roomreel import jobs
from roomreel.plans.model import renter_features
from roomreel.sources.tables import Tables
from tests.conftest import assert_same_rows, duck

FEATURES_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, customer_id, rental_date, return_date FROM rental),
p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payment),
h AS (SELECT MAX(rental_date) AS horizon FROM r)
SELECT re.customer_id,
  CAST((SELECT COUNT(*) FROM r WHERE r.customer_id = re.customer_id) AS DOUBLE) AS rentals,
  CAST((SELECT COUNT(DISTINCT i.film_id) FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
        WHERE r.customer_id = re.customer_id) AS DOUBLE) AS films,
  CAST((SELECT COUNT(*) FROM p WHERE p.customer_id = re.customer_id) AS DOUBLE) AS payments,
  COALESCE((SELECT CAST(SUM(amount) AS DOUBLE) FROM p WHERE p.customer_id = re.customer_id), 0) AS total_paid
FROM renter re
"""


def test_features_match_sql(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, d)
    got = renter_features(t.get("renter"), t.get("rental"), t.get("inventory"), t.get("payment")).select(
        "customer_id", "rentals", "films", "payments", "total_paid").collect()
    assert_same_rows(got, duck(d).sql(FEATURES_SQL).fetchall())


def test_every_renter_scored_and_held_out_kept_apart(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.inactive_renter_model(spark, d).collect()
    assert len(scored) == Tables(spark, d).get("renter").count()
    assert all(0.0 <= r.probability_inactive <= 1.0 for r in scored)
    held = [r for r in scored if r.split == "held_out"]
    assert held and all(r.active in (0, 1) for r in held)
    assert all(r.split == "unlabelled" for r in scored if r.active not in (0, 1))


def test_scores_follow_the_fitted_weights(spark):
    import math

    import numpy as np
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.sql import functions as F

    from roomreel.plans import model as m

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, d)
    feats = m.renter_features(t.get("renter"), t.get("rental"), t.get("inventory"), t.get("payment"))
    labelled = feats.where(F.col("active").isin(0, 1)).withColumn(
        "label", F.when(F.col("active") == 0, 1.0).otherwise(0.0))
    train = labelled.where(F.pmod(F.xxhash64("customer_id"), F.lit(100)) >= m.HELD_OUT_PERCENT)
    positives = train.agg(F.avg("label")).first()[0]
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, 1.0 - positives).otherwise(positives))
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=m.FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ]).fit(train)
    std = fitted.stages[1].std.toArray()
    w = fitted.stages[2].coefficients.toArray()
    b = fitted.stages[2].intercept
    rows = labelled.select("customer_id", *m.FEATURES).collect()
    want = {}
    for r in rows:
        x = np.array([r[f] for f in m.FEATURES], dtype=float)
        z = b + float(np.sum(np.where(std > 0, x / np.where(std > 0, std, 1.0), 0.0) * w))
        want[r.customer_id] = 1.0 / (1.0 + math.exp(-z))
    got = {r.customer_id: r.probability_inactive for r in jobs.inactive_renter_model(spark, d).collect()
           if r.customer_id in want}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) < 1e-9 for k, v in want.items())


def test_held_out_ranking_beats_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held = jobs.inactive_renter_model(spark, d).where(F.col("split") == "held_out").withColumn(
        "label", F.when(F.col("active") == 0, 1.0).otherwise(0.0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_inactive", labelCol="label").evaluate(held)
    assert auc > 0.5
