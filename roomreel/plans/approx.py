"""Approximate rental statistics built from mergeable sketches.

Distinct renters are counted with HyperLogLog sketches: each task builds one sketch per
category name next to the data, and only those few sketches are shuffled. Quantiles use
Spark's Greenwald-Khanna summary (``percentile_approx``), whose partial summaries also
merge map-side. Every estimate has a stated error bound; the sets of groups are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.dates import elapsed_hours, month_start
from roomreel.operators.attribution import film_category_names, rental_films
from roomreel.operators.dedup import distinct_rentals

HLL_LG_K = 14          # 2^14 registers: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000   # rank error at most |H| / 10,000
DISTINCT_RSD = 0.01


def approx_distinct_renters_by_category(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                        film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per category name: estimated distinct renters among its attributed rentals."""
    renters = rental_films(distinct_rentals(rental).select("rental_id", "inventory_id", "customer_id"), inventory)
    names = film_category_names(film, film_category, category).select("film_id", "category_name")
    return (
        renters.join(names, "film_id")
        .groupBy(F.col("category_name").alias("name"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("long").alias("renters"))
    )


def approx_rental_hours_quantiles(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                  film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per category name: approximate median and 90th percentile of rental hours, and the exact count."""
    hours = (
        rental_films(distinct_rentals(rental).select("rental_id", "inventory_id", "rental_date", "return_date"),
                     inventory)
        .select("film_id", elapsed_hours("rental_date", "return_date").alias("hours"))
        .where(F.col("hours").isNotNull())
    )
    names = film_category_names(film, film_category, category).select("film_id", "category_name")
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        hours.join(names, "film_id")
        .groupBy(F.col("category_name").alias("name"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("rentals"))
        .select("name", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                F.col("rentals").cast("long"))
    )


def approx_top_films(rental: DataFrame, inventory: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Films holding at least ``min_share`` of all rentals of known copies, with their rental count.

    The per-film counts are exact: a grouped count is already reduced to one row per film in
    each task before the shuffle, so a frequency sketch would not shrink the exchange, and an
    exact count meets any error bound.
    """
    per_film = (
        rental_films(distinct_rentals(rental).select("rental_id", "inventory_id"), inventory)
        .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))
    )
    total = per_film.agg(F.sum("rentals")).scalar()
    return per_film.where(F.col("rentals") >= total * F.lit(min_share)).select(
        "film_id", F.col("rentals").cast("long").alias("rentals_estimate"))


def approx_monthly_active_renters(rental: DataFrame) -> DataFrame:
    """Per calendar month of rental: estimated distinct renters and the exact number of rentals."""
    return (
        distinct_rentals(rental).select("rental_id", "customer_id", month_start("rental_date").alias("month"))
        .groupBy("month")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("renters"),
             F.count(F.lit(1)).cast("long").alias("rentals"))
    )
