"""A model of renter inactivity learned from rental and payment history.

Each renter becomes one feature row (rentals, distinct films, days since the last rental,
span of activity, unreturned rentals, mean rental hours, payments and total paid), built by
grouped aggregations that collapse a hot account map-side. Renters flagged 0 (inactive) or
1 (active) are split into training and held-out rows by a hash of their id, a Spark ML
pipeline (assembler, scaler, class-weighted logistic regression) is fitted on the training
rows, and every renter is scored with the fitted weights as a Column expression. Renters with any other flag are scored but never trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.dates import MICROS_PER_DAY, elapsed_hours, elapsed_micros
from roomreel.operators.dedup import distinct_payments, distinct_rentals
from roomreel.session import materialize

FEATURES = ["rentals", "films", "days_since_last", "active_days", "unreturned", "mean_hours", "payments",
            "total_paid"]
HELD_OUT_PERCENT = 20


def renter_features(renter: DataFrame, rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per renter: ``customer_id``, ``active`` and the numeric history features (0 when absent)."""
    rentals = distinct_rentals(rental).select("rental_id", "inventory_id", "customer_id", "rental_date",
                                              "return_date")
    horizon = rentals.agg(F.max("rental_date")).scalar()
    per_customer = rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("unreturned"),
        F.avg(elapsed_hours("rental_date", "return_date")).alias("mean_hours"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    films = (
        rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .select("customer_id", "film_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("films"))
    )
    paid = distinct_payments(payment).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("total_paid"))
    joined = (
        renter.select("customer_id", "active")
        .join(per_customer, "customer_id", "left").join(films, "customer_id", "left").join(paid, "customer_id", "left")
    )
    return joined.select(
        "customer_id", "active",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("rentals", "films", "unreturned", "mean_hours", "payments", "total_paid")],
        F.coalesce(F.floor(elapsed_micros(F.col("last_rental"), horizon) / MICROS_PER_DAY).cast("double"),
                   F.lit(-1.0))
        .alias("days_since_last"),
        F.coalesce(F.floor(elapsed_micros("first_rental", "last_rental") / MICROS_PER_DAY).cast("double"),
                   F.lit(0.0))
        .alias("active_days"),
    )


def inactive_renter_model(renter: DataFrame, rental: DataFrame, inventory: DataFrame,
                          payment: DataFrame) -> DataFrame:
    """Score every renter's probability of being inactive; ``split`` tells training from held-out rows."""
    features = renter_features(renter, rental, inventory, payment)
    labelled = features.withColumn(
        "label", F.when(F.col("active") == 0, 1.0).when(F.col("active") == 1, 0.0)
    ).withColumn(
        "split", F.when(F.col("label").isNull(), F.lit("unlabelled"))
        .when(F.pmod(F.xxhash64("customer_id"), F.lit(100)) < HELD_OUT_PERCENT, F.lit("held_out"))
        .otherwise(F.lit("train")))
    labelled = materialize(labelled, "renter_features")
    train = labelled.where(F.col("split") == "train")
    positives = train.agg(F.avg("label")).scalar()
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, 1.0 - positives).otherwise(positives))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(weighted)
    scaler, logistic = fitted.stages[1], fitted.stages[2]
    # Score with plain Column arithmetic: the fitted weights applied to the scaled features.
    margin = F.lit(float(logistic.intercept))
    for name, std, weight in zip(FEATURES, scaler.std.toArray(), logistic.coefficients.toArray()):
        if std > 0:
            margin = margin + F.col(name) * F.lit(float(weight) / float(std))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return labelled.select(
        "customer_id", "active", "split",
        probability.alias("probability_inactive"),
        (probability > F.lit(0.5)).alias("predicted_inactive"),
    )
