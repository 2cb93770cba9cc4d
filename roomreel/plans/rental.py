"""Film-rental reports.

Every report counts a rental or payment once, whatever number of times the feed delivered
it (``roomreel.operators.dedup``), and attributes it through existing copies, films and
categories (``roomreel.operators.attribution``). Aggregation happens as early as the
semantics allow -- per copy, per film, per renter -- so the fan-out joins to categories and
cities see one row per group instead of one row per event, and a hot renter account
collapses map-side. Money is summed as exact decimals; elapsed time as exact microseconds,
turned into hours only at the end, so equal totals tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomreel.functions.dates import elapsed_hours, elapsed_micros, micros_to_hours, month_start
from roomreel.operators.attribution import (
    film_category_names,
    film_rental_totals,
    payment_totals_by_film,
    rental_hours_by_customer_film,
)
from roomreel.operators.dedup import distinct_payments, distinct_rentals
from roomreel.operators.ranking import dense_rank, dense_rank_within, top_dense_rank

MONEY = "decimal(15,2)"


def films_per_category(category: DataFrame, film_category: DataFrame) -> DataFrame:
    """Film assignments per category name, largest first; names without films show 0."""
    assigned = film_category.groupBy("category_id").agg(F.count("film_id").alias("n"))
    return (
        category.select("category_id", "name")
        .join(assigned, "category_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("film_count"))
        .orderBy(F.col("film_count").desc())
    )


def unstocked_films(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in inventory, in film id order."""
    return (
        film.select("film_id", "title")
        .join(inventory.select("film_id"), "film_id", "left_anti")
        .orderBy("film_id")
    )


def film_rental_counts(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film: ``copies`` held and ``rentals`` of those copies (0 and 0 without copies)."""
    totals = film_rental_totals(distinct_rentals(rental).select("rental_id", "inventory_id"), inventory)
    return film.select("film_id", "title").join(totals, "film_id", "left").select(
        "film_id", "title",
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
    )


def _actor_rentals(actor: DataFrame, film_actor: DataFrame, film: DataFrame, inventory: DataFrame,
                   rental: DataFrame) -> DataFrame:
    per_film = film_rental_totals(distinct_rentals(rental).select("rental_id", "inventory_id"), inventory)
    per_film = per_film.join(film.select("film_id"), "film_id", "left_semi").select("film_id", "rentals")
    per_actor = (
        film_actor.select("actor_id", "film_id").distinct()
        .join(per_film, "film_id")
        .groupBy("actor_id").agg(F.sum("rentals").alias("rentals"))
    )
    return actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left").select(
        "actor_id", "first_name", "last_name",
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals_count"))


def most_rented_actors(actor: DataFrame, film_actor: DataFrame, film: DataFrame, inventory: DataFrame,
                       rental: DataFrame, top: int = 10) -> DataFrame:
    """Actors whose rental count is among the ``top`` largest distinct counts; namesakes stay apart."""
    counts = _actor_rentals(actor, film_actor, film, inventory, rental)
    return top_dense_rank(counts, "rentals_count", top, rank_col="rank").select(
        "first_name", "last_name", "rentals_count")


def actor_rental_ranking(actor: DataFrame, film_actor: DataFrame, film: DataFrame, inventory: DataFrame,
                         rental: DataFrame) -> DataFrame:
    """Every actor's rental count with its dense rank (1 = most rented)."""
    counts = _actor_rentals(actor, film_actor, film, inventory, rental)
    return dense_rank(counts, "rentals_count", rank_col="rentals_rank").select(
        "actor_id", "first_name", "last_name", "rentals_count", "rentals_rank")


def category_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                     film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per category name: exact ``money_spent`` of the distinct payments attributed to it."""
    per_film = payment_totals_by_film(
        distinct_payments(payment), distinct_rentals(rental).select("rental_id", "inventory_id"), inventory)
    names = film_category_names(film, film_category, category)
    return (
        per_film.join(names, "film_id")
        .groupBy(F.col("category_name").alias("name"))
        .agg(F.sum(F.col("amount") * F.col("weight")).cast(MONEY).alias("money_spent"))
    )


def top_revenue_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                         film_category: DataFrame, category: DataFrame) -> DataFrame:
    """The category name (names, on a tie) with the largest total payments; an unknown total ranks first."""
    totals = category_revenue(payment, rental, inventory, film, film_category, category)
    return top_dense_rank(totals, "money_spent", 1, rank_col="rank", nulls_first=True).select("name", "money_spent")


def category_revenue_ranking(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                             film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Every category name with its total payments and dense rank (largest first, NULL last)."""
    totals = category.select("name").distinct().join(
        category_revenue(payment, rental, inventory, film, film_category, category), "name", "left")
    return dense_rank(totals, "money_spent", rank_col="revenue_rank").select("name", "money_spent", "revenue_rank")


def monthly_revenue_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per calendar month of payment and category name: exact ``money_spent`` and distinct ``payments``."""
    rentals = distinct_rentals(rental).select("rental_id", "inventory_id")
    per_film_month = (
        distinct_payments(payment).select("rental_id", "amount", month_start("payment_date").alias("month"))
        .join(rentals, "rental_id")
        .groupBy("inventory_id", "month").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", "month").agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
    )
    names = film_category_names(film, film_category, category)
    return (
        per_film_month.join(names, "film_id")
        .groupBy("month", F.col("category_name").alias("name"))
        .agg(F.sum(F.col("amount") * F.col("weight")).cast(MONEY).alias("money_spent"),
             F.sum("payments").cast("long").alias("payments"))
    )


def _actor_category_films(film_actor: DataFrame, film: DataFrame, film_category: DataFrame,
                          category: DataFrame, category_name: str | None = None) -> DataFrame:
    names = film_category_names(film, film_category, category).select("film_id", "category_name")
    if category_name is not None:
        names = names.where(F.col("category_name") == F.lit(category_name))
    return (
        film_actor.select("actor_id", "film_id").distinct()
        .join(names, "film_id")
        .groupBy("actor_id", "category_name").agg(F.count(F.lit(1)).alias("films"))
    )


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film: DataFrame, film_category: DataFrame,
                           category: DataFrame, category_name: str = "Children", top: int = 3) -> DataFrame:
    """Actors in the ``top`` dense ranks by distinct films filed under ``category_name`` (exact match)."""
    films = _actor_category_films(film_actor, film, film_category, category, category_name)
    per_actor = actor.select("actor_id", "first_name", "last_name").join(
        films.select("actor_id", F.col("films").cast("long").alias("appearance_number")), "actor_id")
    ranked = top_dense_rank(per_actor, "appearance_number", top, rank_col="appearance_number_rank")
    return ranked.select(
        "actor_id", "first_name", "last_name", "appearance_number", "appearance_number_rank",
    ).orderBy(F.col("appearance_number").desc(), F.col("first_name").asc(), F.col("last_name").asc())


def actor_category_appearances(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                               film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per actor and category name: distinct films, with the dense rank among that category's actors."""
    films = _actor_category_films(film_actor, film, film_category, category)
    films = films.join(actor.select("actor_id"), "actor_id", "left_semi").select(
        "actor_id", "category_name", F.col("films").cast("long").alias("films"))
    return dense_rank_within(films, ["category_name"], "films", rank_col="category_rank").select(
        "actor_id", "category_name", "films", "category_rank")


def renter_status_by_city(renter: DataFrame) -> DataFrame:
    """Active (1) and inactive (0) renters per city name, most inactive first."""
    return (
        renter.groupBy("city")
        .agg(F.count_if(F.col("active") == 1).alias("active_customers"),
             F.count_if(F.col("active") == 0).alias("inactive_customers"))
        .select("city", F.col("active_customers").cast("long"), F.col("inactive_customers").cast("long"))
        .orderBy(F.col("inactive_customers").desc())
    )


def selected_city(city: Column) -> Column:
    """Cities picked for the hours report: names starting with upper-case ``A`` or containing ``-``."""
    return city.startswith("A") | city.contains("-")


def city_pattern_filter(renter: DataFrame) -> DataFrame:
    """Distinct ``(city_id, city)`` whose name starts with upper-case ``A`` or contains ``-``."""
    return renter.select("city_id", "city").where(selected_city(F.col("city"))).distinct()


def _city_category_micros(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                          film_category: DataFrame, category: DataFrame,
                          city_filter: Column | None = None) -> DataFrame:
    """Per (renter city name, category name): exact microseconds rented (weighted) and distinct rentals.

    Rentals are first summed per (renter, film): a hot renter account becomes one row per
    film before the renter join, so that join cannot be skewed by it.
    """
    homes = renter.select("customer_id", "city")
    if city_filter is not None:
        homes = homes.where(city_filter)
        # Rentals of other cities are left out before they are deduplicated and grouped.
        rental = rental.join(homes.select("customer_id"), "customer_id", "left_semi")
    per_customer_film = rental_hours_by_customer_film(distinct_rentals(rental), inventory)
    names = film_category_names(film, film_category, category)
    return (
        per_customer_film.join(homes, "customer_id")
        .join(names, "film_id")
        .groupBy("city", "category_name")
        .agg(F.sum(F.col("micros") * F.col("weight")).alias("micros"),
             F.sum("rentals").cast("long").alias("rentals"))
    )


def category_hours_by_city(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                           film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Rental hours and distinct rentals per renter city name and category name."""
    totals = _city_category_micros(renter, rental, inventory, film, film_category, category)
    return totals.select("city", "category_name", micros_to_hours(F.col("micros")).alias("rental_hours"), "rentals")


def top_category_by_city_hours(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                               film_category: DataFrame, category: DataFrame) -> DataFrame:
    """For cities named ``A...`` or holding ``-``, the category (all ties) with the most rental hours.

    A category whose rentals were never returned totals NULL, and NULL ranks above any
    number; ties compare the exact microsecond totals.
    """
    totals = _city_category_micros(renter, rental, inventory, film, film_category, category,
                                   selected_city(F.col("city")))
    w = Window.partitionBy("city").orderBy(F.col("micros").desc_nulls_first())
    return (
        totals.withColumn("rn", F.dense_rank().over(w))
        .where(F.col("rn") == 1)
        .select("city", "category_name", micros_to_hours(F.col("micros")).alias("category_rental_hours"))
        .orderBy("city")
    )


def revenue_by_city(payment: DataFrame, renter: DataFrame) -> DataFrame:
    """Payments per renter city name, with distinct payment count and dense rank (NULL last)."""
    per_customer = distinct_payments(payment).groupBy("customer_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))
    per_city = (
        per_customer.join(renter.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(F.sum("amount").cast(MONEY).alias("money_spent"), F.sum("payments").cast("long").alias("payments"))
    )
    return dense_rank(per_city, "money_spent", rank_col="revenue_rank").select(
        "city", "money_spent", "payments", "revenue_rank")


def renter_activity(renter: DataFrame, rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: rentals, distinct films, first and last rental time, and exact total paid."""
    rentals = distinct_rentals(rental).select("rental_id", "inventory_id", "customer_id", "rental_date")
    # One row for each renter and film; rentals of unknown copies share a null film, which isn't counted.
    per_film = (
        rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
        .groupBy("customer_id", "film_id").agg(
            F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"))
    )
    per_customer = per_film.groupBy("customer_id").agg(
        F.sum("rentals").alias("rentals"), F.count("film_id").alias("films"),
        F.min("first_rental").alias("first_rental"), F.max("last_rental").alias("last_rental"))
    paid = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    return (
        renter.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
            F.coalesce("films", F.lit(0)).cast("long").alias("films"),
            "first_rental", "last_rental",
            F.col("total_paid").cast(MONEY).alias("total_paid"),
        )
    )


def top_renters_by_spend(renter: DataFrame, payment: DataFrame, top: int = 10) -> DataFrame:
    """Renters in the ``top`` dense ranks of exact total payments, ties included."""
    paid = (
        distinct_payments(payment).where(F.col("amount").isNotNull())
        .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("total_paid"))
    )
    spenders = renter.select("customer_id", "first_name", "last_name").join(paid, "customer_id")
    return top_dense_rank(spenders, "total_paid", top, rank_col="spend_rank").select(
        "customer_id", "first_name", "last_name", "total_paid", "spend_rank")


def store_monthly_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and calendar month of rental: rentals, distinct renters, never-returned rentals."""
    rentals = distinct_rentals(rental).select("rental_id", "inventory_id", "customer_id", "rental_date",
                                              "return_date")
    stores = rentals.join(inventory.select("inventory_id", "store_id"), "inventory_id").withColumn(
        "month", month_start("rental_date"))
    per_customer = stores.groupBy("store_id", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("return_date").isNull()).alias("unreturned"))
    return per_customer.groupBy("store_id", "month").agg(
        F.sum("rentals").cast("long").alias("rentals"),
        F.count(F.lit(1)).cast("long").alias("renters"),
        F.sum("unreturned").cast("long").alias("unreturned"),
    )


def film_stock_gaps(film: DataFrame, inventory: DataFrame, rental: DataFrame, top: int = 20) -> DataFrame:
    """Films in the ``top`` dense ranks of rentals per copy, and all films without any copy (unranked)."""
    held = film_rental_counts(film, inventory, rental).where(F.col("copies") > 0).withColumn(
        "rentals_per_copy", F.col("rentals").cast("double") / F.col("copies"))
    ranked = top_dense_rank(held, "rentals_per_copy", top, rank_col="gap_rank").select(
        "film_id", "title", "copies", "rentals", "rentals_per_copy", "gap_rank")
    unstocked = film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")
    return ranked.unionByName(unstocked.select(
        "film_id", "title", F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("rentals"),
        F.lit(None).cast("double").alias("rentals_per_copy"), F.lit(None).cast("long").alias("gap_rank")))


def rental_hours(rental: DataFrame) -> DataFrame:
    """Exact fractional hours of each distinct rental (negative if returned early, NULL if never)."""
    return distinct_rentals(rental).select("rental_id", elapsed_hours("rental_date", "return_date").alias("hours"))




# Expected-result SQL (DuckDB dialect) stating what each report returns, used by the tests.
# Feed copies are removed with DISTINCT, hours are computed from epoch microseconds.
_DISTINCT_FEEDS = """
r AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental),
p AS (SELECT DISTINCT payment_id, customer_id, rental_id, amount, payment_date FROM payment),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category)"""

FILMS_PER_CATEGORY_SQL = """
SELECT c.name, CAST(COUNT(fc.film_id) AS BIGINT) AS film_count
FROM category c LEFT JOIN film_category fc ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY film_count DESC
"""

UNSTOCKED_FILMS_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
ORDER BY f.film_id
"""

FILM_RENTAL_COUNTS_SQL = """
WITH """ + _DISTINCT_FEEDS + """
SELECT f.film_id, f.title,
       CAST((SELECT COUNT(*) FROM inventory i WHERE i.film_id = f.film_id) AS BIGINT) AS copies,
       CAST((SELECT COUNT(*) FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
             WHERE i.film_id = f.film_id) AS BIGINT) AS rentals
FROM film f
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH """ + _DISTINCT_FEEDS + """
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, c.name,
       CAST(SUM(p.amount) AS DECIMAL(15, 2)) AS money_spent, CAST(COUNT(DISTINCT p.payment_id) AS BIGINT) AS payments
FROM p JOIN (SELECT DISTINCT rental_id, inventory_id FROM r) rr ON rr.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = rr.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""

TOP_ACTORS_IN_CATEGORY_SQL = """
WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc
  JOIN category c ON c.category_id = fc.category_id JOIN film f ON f.film_id = fc.film_id
  WHERE c.name = 'Children'),
per AS (
  SELECT a.actor_id, a.first_name, a.last_name, COUNT(DISTINCT fa.film_id) AS appearance_number
  FROM actor a JOIN film_actor fa ON fa.actor_id = a.actor_id JOIN films ON films.film_id = fa.film_id
  GROUP BY a.actor_id, a.first_name, a.last_name),
ranked AS (SELECT *, DENSE_RANK() OVER (ORDER BY appearance_number DESC) AS rk FROM per)
SELECT actor_id, first_name, last_name, CAST(appearance_number AS BIGINT) AS appearance_number,
       CAST(rk AS BIGINT) AS appearance_number_rank
FROM ranked WHERE rk <= 3
ORDER BY appearance_number DESC, first_name, last_name
"""

ACTOR_CATEGORY_APPEARANCES_SQL = """
WITH af AS (
  SELECT fa.actor_id, c.name AS category_name, COUNT(DISTINCT fa.film_id) AS films
  FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
  GROUP BY fa.actor_id, c.name)
SELECT actor_id, category_name, CAST(films AS BIGINT) AS films,
       CAST(DENSE_RANK() OVER (PARTITION BY category_name ORDER BY films DESC) AS BIGINT) AS category_rank
FROM af
"""

RENTER_STATUS_BY_CITY_SQL = """
SELECT city, CAST(COUNT(*) FILTER (WHERE active = 1) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE active = 0) AS BIGINT) AS inactive_customers
FROM renter GROUP BY city
ORDER BY inactive_customers DESC
"""

CITY_PATTERN_FILTER_SQL = """
SELECT DISTINCT city_id, city FROM renter WHERE city LIKE 'A%' OR city LIKE '%-%'
"""

_CITY_CATEGORY_MICROS = """
t AS (
  SELECT re.city, c.name AS category_name,
         SUM(epoch_us(r.return_date) - epoch_us(r.rental_date)) AS micros, COUNT(DISTINCT r.rental_id) AS rentals
  FROM r JOIN renter re ON re.customer_id = r.customer_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
  {where}
  GROUP BY re.city, c.name)"""

TOP_CATEGORY_BY_CITY_HOURS_SQL = """
WITH """ + _DISTINCT_FEEDS + ",\n" + _CITY_CATEGORY_MICROS.replace(
    "{where}", "WHERE re.city LIKE 'A%' OR re.city LIKE '%-%'") + """,
ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY city ORDER BY micros DESC NULLS FIRST) AS rk FROM t)
SELECT city, category_name, CAST(micros / 3600000000.0 AS DOUBLE) AS category_rental_hours
FROM ranked WHERE rk = 1
ORDER BY city
"""

CATEGORY_HOURS_BY_CITY_SQL = """
WITH """ + _DISTINCT_FEEDS + ",\n" + _CITY_CATEGORY_MICROS.replace("{where}", "") + """
SELECT city, category_name, CAST(micros / 3600000000.0 AS DOUBLE) AS rental_hours, CAST(rentals AS BIGINT) AS rentals
FROM t
"""

REVENUE_BY_CITY_SQL = """
WITH """ + _DISTINCT_FEEDS + """,
t AS (SELECT re.city, SUM(p.amount) AS money_spent, COUNT(*) AS payments
      FROM p JOIN renter re ON re.customer_id = p.customer_id GROUP BY re.city)
SELECT city, CAST(money_spent AS DECIMAL(15, 2)) AS money_spent, CAST(payments AS BIGINT) AS payments,
       CAST(DENSE_RANK() OVER (ORDER BY money_spent DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM t
"""

RENTER_ACTIVITY_SQL = """
WITH """ + _DISTINCT_FEEDS + """
SELECT re.customer_id,
       CAST((SELECT COUNT(*) FROM r WHERE r.customer_id = re.customer_id) AS BIGINT) AS rentals,
       CAST((SELECT COUNT(DISTINCT i.film_id) FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
             WHERE r.customer_id = re.customer_id) AS BIGINT) AS films,
       (SELECT MIN(rental_date) FROM r WHERE r.customer_id = re.customer_id) AS first_rental,
       (SELECT MAX(rental_date) FROM r WHERE r.customer_id = re.customer_id) AS last_rental,
       CAST((SELECT SUM(amount) FROM p WHERE p.customer_id = re.customer_id) AS DECIMAL(15, 2)) AS total_paid
FROM renter re
"""

TOP_RENTERS_BY_SPEND_SQL = """
WITH """ + _DISTINCT_FEEDS + """,
t AS (SELECT re.customer_id, re.first_name, re.last_name, SUM(p.amount) AS total_paid
      FROM renter re JOIN p ON p.customer_id = re.customer_id WHERE p.amount IS NOT NULL
      GROUP BY re.customer_id, re.first_name, re.last_name),
ranked AS (SELECT *, DENSE_RANK() OVER (ORDER BY total_paid DESC) AS rk FROM t)
SELECT customer_id, first_name, last_name, CAST(total_paid AS DECIMAL(15, 2)) AS total_paid,
       CAST(rk AS BIGINT) AS spend_rank
FROM ranked WHERE rk <= 10
"""

STORE_MONTHLY_RENTALS_SQL = """
WITH """ + _DISTINCT_FEEDS + """
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rentals,
       CAST(COUNT(DISTINCT r.customer_id) AS BIGINT) AS renters,
       CAST(COUNT(*) FILTER (WHERE r.return_date IS NULL) AS BIGINT) AS unreturned
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""

FILM_STOCK_GAPS_SQL = """
WITH counts AS (""" + FILM_RENTAL_COUNTS_SQL + """),
g AS (SELECT *, CASE WHEN copies > 0 THEN CAST(rentals AS DOUBLE) / copies END AS rentals_per_copy FROM counts),
ranked AS (SELECT *, CASE WHEN copies > 0 THEN DENSE_RANK() OVER (ORDER BY rentals_per_copy DESC NULLS LAST) END AS rk FROM g)
SELECT film_id, title, copies, rentals, rentals_per_copy, CAST(rk AS BIGINT) AS gap_rank
FROM ranked WHERE rk <= 20 OR copies = 0
"""

RENTAL_HOURS_SQL = """
SELECT DISTINCT rental_id, CAST((epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS DOUBLE) AS hours
FROM rental
"""

RENTAL_DEDUP_SQL = """
SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM rental
"""

PAYMENT_DEDUP_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals kept longer than their film's rental duration, with the days overdue."""
    rentals = distinct_rentals(rental).where(F.col("return_date").isNotNull()).select(
        "rental_id", "inventory_id", "customer_id", "rental_date", "return_date")
    with_film = (
        rentals.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(film.select("film_id", "rental_duration"), "film_id")
    )
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return with_film.where(F.col("return_date") > due).select(
        "rental_id", "film_id", "store_id", "customer_id", "rental_date", "return_date", "rental_duration",
        (elapsed_micros(due, F.col("return_date")).cast("double") / F.lit(86_400_000_000.0))
        .alias("days_overdue"))


def film_payback(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per film: copies, their replacement cost, payments taken for them, and revenue over stock cost."""
    revenue = payment_totals_by_film(
        distinct_payments(payment), distinct_rentals(rental).select("rental_id", "inventory_id"), inventory)
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    joined = film.select("film_id", "title", "replacement_cost").join(copies, "film_id", "left").join(
        revenue, "film_id", "left")
    stock_cost = (F.coalesce(F.col("copies"), F.lit(0)) * F.col("replacement_cost")).cast(MONEY)
    return joined.select(
        "film_id", "title",
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
        stock_cost.alias("stock_cost"),
        F.col("amount").cast(MONEY).alias("revenue"),
        F.when(stock_cost > 0, F.col("amount").cast("double") / stock_cost.cast("double")).alias("payback_ratio"),
    )


OVERDUE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, customer_id, rental_date, return_date FROM rental
           WHERE return_date IS NOT NULL)
SELECT r.rental_id, i.film_id, i.store_id, r.customer_id, r.rental_date, r.return_date, f.rental_duration,
       CAST((epoch_us(r.return_date) - epoch_us(r.rental_date + f.rental_duration * INTERVAL 1 DAY))
            / 86400000000.0 AS DOUBLE) AS days_overdue
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY
"""

FILM_PAYBACK_SQL = """
WITH """ + _DISTINCT_FEEDS + """,
rev AS (SELECT i.film_id, SUM(p.amount) AS revenue
        FROM p JOIN (SELECT DISTINCT rental_id, inventory_id FROM r) rr ON rr.rental_id = p.rental_id
        JOIN inventory i ON i.inventory_id = rr.inventory_id GROUP BY i.film_id),
cp AS (SELECT film_id, COUNT(*) AS copies FROM inventory GROUP BY film_id)
SELECT f.film_id, f.title, CAST(COALESCE(cp.copies, 0) AS BIGINT) AS copies,
       CAST(COALESCE(cp.copies, 0) * f.replacement_cost AS DECIMAL(15, 2)) AS stock_cost,
       CAST(rev.revenue AS DECIMAL(15, 2)) AS revenue,
       CASE WHEN COALESCE(cp.copies, 0) * f.replacement_cost > 0
            THEN CAST(rev.revenue AS DOUBLE) / CAST(COALESCE(cp.copies, 0) * f.replacement_cost AS DOUBLE) END
         AS payback_ratio
FROM film f LEFT JOIN cp ON cp.film_id = f.film_id LEFT JOIN rev ON rev.film_id = f.film_id
"""
