"""Reports on how rooms, stores and renters develop: moves, overbooking, counters, returning renters, demand.

Beside each report that SQL can state stands the SQL for the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.functions.dates import month_start
from roomreel.operators.components import connected_components
from roomreel.operators.dedup import distinct_payments, distinct_rentals
from roomreel.plans.rental import MONEY

#: Weeks of the past that a store's level is taken from.
YEAR_WEEKS = 52


def room_overbooking(rooms: DataFrame, students: DataFrame, room_capacity: DataFrame) -> DataFrame:
    """Per room: students, capacity, the share that is taken and the number of students too many.

    A room without a stored capacity has neither share nor excess; a closed room (capacity 0) has no
    share, and all its students are too many.
    """
    taken = students.groupBy(F.col("room").alias("id")).agg(F.count(F.lit(1)).alias("students"))
    count, capacity = F.coalesce("students", F.lit(0)).cast("long"), F.col("capacity")
    return (
        rooms.select("id", "name").join(taken, "id", "left")
        .join(room_capacity.select(F.col("room_id").alias("id"), "capacity"), "id", "left")
        .select("id", "name", count.alias("students_count"), "capacity",
                (count / F.nullif(capacity, F.lit(0))).alias("occupancy_rate"),
                F.when(capacity.isNotNull(), F.greatest(count - capacity, F.lit(0).cast("long"))).alias("overbooked_by"))
    )


ROOM_OVERBOOKING_SQL = """
SELECT r.id, r.name, count(s.id) AS students_count, any_value(c.capacity) AS capacity,
       CASE WHEN any_value(c.capacity) <> 0 THEN count(s.id)::DOUBLE / any_value(c.capacity) END AS occupancy_rate,
       CASE WHEN any_value(c.capacity) IS NULL THEN NULL
            WHEN count(s.id) > any_value(c.capacity) THEN count(s.id) - any_value(c.capacity) ELSE 0 END AS overbooked_by
FROM rooms r LEFT JOIN students s ON s.room = r.id LEFT JOIN room_capacity c ON c.room_id = r.id
GROUP BY r.id, r.name
"""


def room_move_history(student_listings: DataFrame) -> DataFrame:
    """Every listing of a student whose room differs from the same student's previous listing.

    No room (null) counts as a place of its own. A listing that was stored twice follows its own copy
    and so is no move, which saves removing copies first.
    """
    by_student = Window.partitionBy("student_id").orderBy("loaded_at")
    return (
        student_listings.select("student_id", "loaded_at", F.lag("loaded_at").over(by_student).alias("previous_loaded_at"),
                                F.lag("room").over(by_student).alias("from_room"), F.col("room").alias("to_room"))
        .where(F.col("previous_loaded_at").isNotNull() & ~F.col("from_room").eqNullSafe(F.col("to_room")))
    )


ROOM_MOVE_HISTORY_SQL = """
WITH listed AS (SELECT DISTINCT student_id, loaded_at, room FROM student_listings),
latest AS (SELECT b.student_id, b.loaded_at, max(a.loaded_at) AS previous
           FROM listed a JOIN listed b ON a.student_id = b.student_id AND a.loaded_at < b.loaded_at GROUP BY ALL)
SELECT n.student_id, n.loaded_at, l.previous AS previous_loaded_at, o.room AS from_room, n.room AS to_room
FROM latest l JOIN listed n ON n.student_id = l.student_id AND n.loaded_at = l.loaded_at
JOIN listed o ON o.student_id = l.student_id AND o.loaded_at = l.previous
WHERE n.room IS DISTINCT FROM o.room
"""


def store_staff_monthly_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct payments and money taken per store of the rented copy, staff member and month.

    Payments whose rental or copy is unknown stay in, under a null store. They are summed before the
    copies are looked up, so they don't pile up in one task.
    """
    copies = distinct_rentals(rental.select("rental_id", "inventory_id"))
    per_copy = (
        distinct_payments(payment).join(copies, "rental_id", "left")
        .groupBy("inventory_id", "staff_id", month_start("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
        .groupBy("store_id", "staff_id", "month")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").cast(MONEY).alias("money_taken"))
    )


STORE_STAFF_MONTHLY_REVENUE_SQL = """
SELECT i.store_id, p.staff_id, date_trunc('month', p.payment_date)::DATE AS month,
       count(*) AS payments, sum(p.amount)::DECIMAL(15,2) AS money_taken
FROM (SELECT DISTINCT * FROM payment) p
LEFT JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
"""


def renter_retention(rental: DataFrame) -> DataFrame:
    """Per month of the first rental and later month: how many of those who began then rent again.

    Only the distinct (renter, month) pairs are shuffled, so neither copies of a rental nor an account
    with very many rentals weigh anything.
    """
    months = rental.select("customer_id", month_start("rental_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.cast("long").alias("months_later")).agg(F.count(F.lit(1)).alias("renters"))
    )
    # All members rent in the month they start, so that month counts them.
    size = F.max("renters").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("renters") / F.col("cohort_size"))


RENTER_RETENTION_SQL = """
WITH started AS (SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS cohort_month FROM rental GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM started GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, r.rental_date::DATE) AS months_later,
       count(DISTINCT customer_id) AS renters, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size)::DOUBLE AS retention
FROM rental r JOIN started USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
"""


def linked_renter_accounts(renter: DataFrame) -> DataFrame:
    """Renters who share an address or an e-mail with another one, directly or through others.

    Every renter gets one edge to the smallest id at its address and one to that of its e-mail, never
    one to each other member, so a shared address costs no more than its number of accounts.
    """
    email = F.lower("email")
    keys = renter.select("customer_id", F.explode(F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address_id").cast("string").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.nullif(email, F.lit("")).alias("value")))).alias("key"))
    keys = keys.select("customer_id", "key.*").where("value IS NOT NULL")
    least = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("root"))
    edges = keys.join(least, ["kind", "value"]).select(F.col("customer_id").alias("node"), "root")
    members = connected_components(edges)
    sizes = members.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("accounts"))
    everyone = members.unionByName(sizes.select(F.col("root").alias("node"), "root"))
    return everyone.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "accounts")


LINKED_RENTER_ACCOUNTS_SQL = """
WITH RECURSIVE links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM renter a JOIN renter b ON a.address_id = b.address_id
    UNION SELECT a.customer_id, b.customer_id FROM renter a JOIN renter b ON lower(a.email) = lower(b.email) AND a.email <> ''),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a HAVING count(*) > 1
"""


def store_demand_forecast(rental: DataFrame, inventory: DataFrame, cutoff: dt.date = dt.date(2024, 10, 7),
                          weeks: int = 12) -> DataFrame:
    """Expected rentals of every store in each of the ``weeks`` weeks from ``cutoff`` (a Monday) on.

    The forecast is the store's mean week over the year before ``cutoff``, or over the time since its
    first rental if that is shorter. Only rentals before ``cutoff`` are read.
    """
    start, week = F.lit(cutoff), F.trunc(F.to_date("rental_date"), "week")
    past = distinct_rentals(rental.where(F.col("rental_date") < F.lit(cutoff).cast("timestamp_ntz")))
    per_copy = past.groupBy("inventory_id", week.alias("week")).agg(F.count(F.lit(1)).alias("rentals"))
    recent = F.when(F.col("week") >= F.date_sub(start, 7 * YEAR_WEEKS), F.col("rentals")).otherwise(0)
    stores = (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id").agg(F.sum(recent).alias("rentals"), F.min("week").alias("first_week"))
    )
    span = F.least(F.lit(YEAR_WEEKS), F.datediff(start, "first_week") / 7)
    return stores.select("store_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"),
                         (F.col("rentals") / span).alias("rentals_forecast")).select(
        "store_id", F.date_add(start, F.col("ahead") * 7).alias("week_start"), "rentals_forecast")
