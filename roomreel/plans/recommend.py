"""Film recommendations learned from which films are rented by the same renters.

Renters are sorted into groups of similar taste: alternating least squares places every renter near
the films that they and renters like them take, and k-means groups the places. Each group ranks all
films by how many of its renters took them, with the whole store's share as a starting point, so that
a small group isn't led by chance.

A renter gets the first films of their group's list that they haven't rented. Someone who rented n films
finds k others among the first n + k places, so only so many are looked at: all work grows with the
number of rentals, and no films are paired up, not even those of an account that rented nearly all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.operators.dedup import distinct_rentals
from roomreel.session import checkpoint_root, materialize

GROUPS, FACTORS, STEPS, SEED = 16, 12, 6, 7
#: Renters of average taste that every group's counts start with.
PRIOR = 100
#: Places of a group's list that are looked up together.
BLOCK = 50


def _taste_groups(taken: DataFrame) -> DataFrame:
    """``customer_id`` and ``group`` of every renter in ``taken`` (``customer_id``, ``film_id``)."""
    checkpoint_root(taken.sparkSession)  # the factorisation cuts its lineage there
    # The learner wants 32-bit ids; two renters or films that share one only blur each other's taste.
    short = taken.select("customer_id", *[(F.xxhash64(c).bitwiseAND(0x7FFFFFFF)).cast("int").alias(name)
                                          for c, name in (("customer_id", "renter"), ("film_id", "film"))], F.lit(1.0).alias("rented"))
    learner = ALS(rank=FACTORS, maxIter=STEPS, implicitPrefs=True, userCol="renter", itemCol="film", ratingCol="rented", seed=SEED)
    places = learner.fit(short).userFactors
    # Only the direction tells taste; the length grows with the number of rentals.
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    places = places.select(F.col("id").alias("renter"), array_to_vector(
        F.transform("features", lambda x: F.when(length > 0, x / length).otherwise(0.0))).alias("features"))
    places = materialize(places, "renter_places")
    grouped = KMeans(k=GROUPS, seed=SEED, maxIter=10).fit(places).transform(places)
    return short.select("customer_id", "renter").distinct().join(grouped.select("renter", F.col("prediction").alias("group")), "renter").drop("renter")


def film_recommendations(rental: DataFrame, inventory: DataFrame, cutoff: dt.date = dt.date(2024, 10, 1), k: int = 10) -> DataFrame:
    """``customer_id``, ``rank`` (1 is best) and ``film_id``: ``k`` films for every renter before ``cutoff``.

    Only rentals before ``cutoff`` of copies on file count. Recommended are films that somebody rented
    by then, but not this renter; if there are fewer than ``k``, all of them.
    """
    past = distinct_rentals(rental.where(F.col("rental_date") < F.lit(cutoff)).select("rental_id", "inventory_id", "customer_id"))
    taken = past.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()
    taken = materialize(taken.where(F.col("customer_id").isNotNull()), "films_taken")
    if taken.isEmpty():
        return taken.select("customer_id", F.lit(1).cast("long").alias("rank"), "film_id")
    groups = materialize(_taste_groups(taken), "taste_groups")

    renters = groups.count()
    shares = taken.groupBy("film_id").agg((F.count("*") * (PRIOR / renters)).alias("start"))
    liked = taken.join(groups, "customer_id").groupBy("group", "film_id").agg(F.count("*").alias("renters"))
    every = shares.join(groups.select("group").distinct())  # every film in each of the GROUPS lists
    order = Window.partitionBy("group").orderBy((F.col("start") + F.coalesce("renters", F.lit(0))).desc(), "film_id")
    lists = every.join(liked, ["group", "film_id"], "left").select("group", "film_id", F.row_number().over(order).alias("place"))
    lists = lists.groupBy("group", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "film_id"))).alias("films"))  # BLOCK films

    reach = taken.groupBy("customer_id").agg(F.count("*").alias("films")).join(groups, "customer_id")
    wanted = reach.select("customer_id", "group", F.explode(F.sequence(F.lit(0), F.expr(f"(films + {k - 1}) div {BLOCK}"))).alias("block"))
    offered = wanted.join(lists, ["group", "block"]).select("customer_id", F.explode("films").alias("x")).select("customer_id", "x.*")
    fresh = offered.join(taken, ["customer_id", "film_id"], "left_anti")
    best = F.row_number().over(Window.partitionBy("customer_id").orderBy("place")).cast("long")
    return fresh.withColumn("rank", best).where(F.col("rank") <= k).select("customer_id", "rank", "film_id")
