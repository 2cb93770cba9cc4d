"""Attribution of rentals and payments to films, categories and cities.

A rental reaches a film through its inventory copy, and a film reaches every category it
is filed under. With join semantics (one joined row per category row), a rental or payment
counts *in full* for every category row of its film: when two category ids share one name,
a film filed under both adds its amount twice to that name's total, while counts of
distinct rentals still count it once. ``film_category_names`` captures this as a weight
(the number of category ids of that name the film is filed under), so sums multiply by the
weight and distinct counts ignore it, and no fan-out row is ever duplicated.

Only rows whose copy, film and category all exist are attributed; anything dangling is
dropped by the inner joins, exactly as the reports require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.dates import elapsed_micros


def film_category_names(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``(film_id, category_name, weight)`` for every existing film and category name it is filed under."""
    pairs = (
        film_category.select("film_id", "category_id").distinct()
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .join(film.select("film_id"), "film_id", "left_semi")
    )
    return pairs.groupBy("film_id", "category_name").agg(F.count(F.lit(1)).alias("weight"))


def rental_films(rentals: DataFrame, inventory: DataFrame, film: DataFrame | None = None) -> DataFrame:
    """Distinct rentals with the ``film_id`` of their copy; rentals of unknown copies (or films) are dropped."""
    out = rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id")
    if film is not None:
        out = out.join(film.select("film_id"), "film_id", "left_semi")
    return out


def film_rental_totals(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, copies, rentals)`` for every film that has at least one copy.

    Rentals are counted per copy first, so the join to ``inventory`` sees one row per copy
    rather than one per rental.
    """
    per_copy = rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("long").alias("rentals"))
    )


def rental_hours_by_customer_film(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per ``(customer_id, film_id)``: exact microseconds rented (NULL if none returned) and rental count.

    Aggregating before the renter and category joins collapses a hot account (one shared
    store account holds a large share of all rentals) into one row per film map-side.
    """
    return (
        rental_films(rentals.select("rental_id", "inventory_id", "customer_id", "rental_date", "return_date"),
                     inventory)
        .groupBy("customer_id", "film_id")
        .agg(
            F.sum(elapsed_micros("rental_date", "return_date").cast("decimal(38,0)")).alias("micros"),
            F.count(F.lit(1)).alias("rentals"),
        )
    )


def payment_totals_by_film(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film: exact sum of payment amounts (NULL if all NULL) and distinct payment count.

    Payments join their rental on ``rental_id`` and are summed per copy, then per film,
    before fanning out to categories.
    """
    per_copy = (
        payments.select("payment_id", "rental_id", "amount")
        .join(rentals.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
    )
