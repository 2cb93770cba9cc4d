"""Data-quality checks over the stored tables.

These make the reports' silent choices visible: references that match nothing, copies
of feed rows, rentals returned before they were rented, namesakes that name-only grouping
merges, and rows that an event-time stream would call late. Each returns a DataFrame so the
findings can be exported or joined like any report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.dates import elapsed_hours, MICROS_PER_HOUR
from roomreel.operators.arrival import running_max_before
from roomreel.operators.dedup import distinct_payments, distinct_rentals

INT_MIN, INT_MAX = -2_147_483_648, 2_147_483_647
NAME_LIMIT = 255

# Every id reference between the stored tables, as (child table, child column, parent table, parent column).
REFERENCES = [
    ("students", "room", "rooms", "id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
]


def reference_integrity_report(tables) -> DataFrame:
    """One row per id reference: child rows, those matching no parent row, and distinct such values.

    Each child table is scanned once: its referencing columns are unpivoted into
    ``(reference, value)`` pairs and counted per value (a hot value collapses in the
    partial aggregate). Each parent key column is scanned once and tagged with every
    reference that points at it. One join on ``(reference, value)`` then finds the values
    with no parent, and one small aggregate gives the counts for all references.
    """
    labels = {(c, cc, p, pc): f"{c}.{cc} -> {p}.{pc}" for c, cc, p, pc in REFERENCES}
    child_parts = []
    for child in dict.fromkeys(c for c, _, _, _ in REFERENCES):
        refs = [(r[1], labels[r]) for r in REFERENCES if r[0] == child]
        cols = sorted({cc for cc, _ in refs})
        pairs = F.explode(F.array(*[F.struct(F.lit(label).alias("ref"), F.col(cc).alias("value"))
                                    for cc, label in refs]))
        child_parts.append(tables.get(child, cols).select(pairs.alias("p")).select("p.ref", "p.value"))
    children = reduce(DataFrame.unionByName, child_parts).where(F.col("value").isNotNull())
    counts = children.groupBy("ref", "value").agg(F.count(F.lit(1)).alias("n"))

    parent_parts = []
    for parent in dict.fromkeys((p, pc) for _, _, p, pc in REFERENCES):
        refs = [labels[r] for r in REFERENCES if r[2:] == parent]
        keys = tables.get(parent[0], [parent[1]]).select(F.col(parent[1]).alias("value")).where(
            F.col("value").isNotNull()).distinct()
        parent_parts.append(keys.select(F.explode(F.array(*[F.lit(x) for x in refs])).alias("ref"), "value"))
    parents = reduce(DataFrame.unionByName, parent_parts).withColumn("found", F.lit(True))

    per_ref = counts.join(parents, ["ref", "value"], "left").groupBy("ref").agg(
        F.sum("n").cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing_rows"),
        F.count_if(F.col("found").isNull()).cast("long").alias("missing_values"),
    )
    every = tables.spark.createDataFrame(
        [(labels[r], f"{r[0]}.{r[1]}", f"{r[2]}.{r[3]}") for r in REFERENCES], "ref string, child string, parent string")
    return every.join(per_ref, "ref", "left").select(
        "child", "parent",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("child_rows", "missing_rows", "missing_values")])


def _row_rules(table_name: str, df: DataFrame, rules: dict, extra: dict) -> DataFrame:
    """One ``(table_name, rule, violations)`` row per rule: row-level rules counted in one pass,
    plus already-aggregated counts in ``extra``."""
    counts = df.agg(*[F.count_if(cond).cast("long").alias(rule) for rule, cond in rules.items()])
    for rule, single in extra.items():
        counts = counts.withColumn(rule, single.scalar())
    names = list(rules) + list(extra)
    stack = ", ".join(f"'{rule}', `{rule}`" for rule in names)
    return counts.selectExpr(f"'{table_name}' AS table_name", f"stack({len(names)}, {stack}) AS (rule, violations)")


def _duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows whose id occurs more than once, counted from per-id totals (no self-join)."""
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long"))


def housing_table_audit(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """One count per (table, rule) of rows breaking the declared keys and column limits.

    Every rule is an aggregate: row rules are conditional counts over one scan, duplicate
    ids come from per-id totals, and unknown rooms from per-room totals joined to the room
    ids, so a hot room or a heavily repeated id collapses before any join.
    """
    def row_rules():
        return {
            "id_range": ~F.col("id").between(INT_MIN, INT_MAX),
            "name_null": F.col("name").isNull(),
            "name_length": F.char_length("name") > NAME_LIMIT,
        }

    per_room = students.where(F.col("room").isNotNull()).groupBy("room").agg(F.count(F.lit(1)).alias("n"))
    room_ids = rooms.select(F.col("id").alias("room")).where(F.col("room").isNotNull()).distinct()
    unknown = per_room.join(room_ids, "room", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long"))
    student_rules = row_rules() | {
        "sex_value": F.col("sex").isNotNull() & ~F.col("sex").isin("M", "F"),
        "room_range": ~F.col("room").between(INT_MIN, INT_MAX),
    }
    room_part = _row_rules("rooms", rooms, row_rules(), {"id_duplicate": _duplicate_rows(rooms)})
    student_part = _row_rules("students", students, student_rules,
                              {"id_duplicate": _duplicate_rows(students), "room_unknown": unknown})
    return room_part.unionByName(student_part)


def late_rental_arrivals(rental: DataFrame, allowed_delay_hours: float = 7 * 24) -> DataFrame:
    """Rental rows whose ``rental_date`` trails the largest earlier-arrived one by more than the delay."""
    delay_micros = int(allowed_delay_hours * MICROS_PER_HOUR)
    scanned = running_max_before(
        rental.select("rental_id", "rental_date", "last_update"), "rental_date",
        ["last_update", "rental_id"], out="max_before")
    return (
        scanned.where(F.col("rental_date") < F.timestamp_add("MICROSECOND", F.lit(-delay_micros), F.col("max_before")))
        .select("rental_id", "rental_date", "last_update",
                elapsed_hours("rental_date", "max_before").alias("hours_behind"))
    )


def multi_category_films(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films filed under at least two existing category ids, with their category names sorted."""
    filed = (
        film_category.select("film_id", "category_id").distinct()
        .join(category.select("category_id", "name"), "category_id")
        .join(film.select("film_id"), "film_id", "left_semi")
    )
    per_film = filed.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("categories"), F.array_sort(F.collect_list("name")).alias("category_names"))
    return per_film.where(F.col("categories") >= 2).join(film.select("film_id", "title"), "film_id").select(
        "film_id", "title", F.col("categories").cast("long").alias("categories"), "category_names")


def orphan_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Distinct payments naming a rental that is not in the rental table."""
    return distinct_payments(payment).join(rental.select("rental_id"), "rental_id", "left_anti").select(
        "payment_id", "rental_id", "customer_id", "amount")


def dangling_rental_copies(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct rentals whose inventory copy is not on file."""
    return distinct_rentals(rental).join(inventory.select("inventory_id"), "inventory_id", "left_anti").select(
        "rental_id", "inventory_id", "customer_id", "rental_date")


def rental_time_anomalies(rental: DataFrame) -> DataFrame:
    """Distinct rentals returned before they were rented, with their (negative) hours."""
    return distinct_rentals(rental).where(F.col("return_date") < F.col("rental_date")).select(
        "rental_id", "rental_date", "return_date", elapsed_hours("rental_date", "return_date").alias("hours"))


def unpaid_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Distinct returned rentals that no payment row names (any amount, NULL included, counts as paid)."""
    return (
        distinct_rentals(rental).where(F.col("return_date").isNotNull())
        .join(payment.select("rental_id"), "rental_id", "left_anti")
        .select("rental_id", "customer_id", "rental_date", "return_date")
    )


def namesake_actors(actor: DataFrame) -> DataFrame:
    """Exact (first_name, last_name) pairs held by two or more actor ids, with the sorted ids."""
    return (
        actor.groupBy("first_name", "last_name")
        .agg(F.array_sort(F.collect_set("actor_id")).alias("actor_ids"))
        .where(F.size("actor_ids") >= 2)
        .select("first_name", "last_name", F.size("actor_ids").cast("long").alias("actors"), "actor_ids")
    )


def city_namesakes(renter: DataFrame) -> DataFrame:
    """Exact city names carried by two or more city ids, with the number of renter rows naming them."""
    per_pair = renter.groupBy("city", "city_id").agg(F.count(F.lit(1)).alias("renters"))
    return (
        per_pair.groupBy("city")
        .agg(F.count(F.lit(1)).alias("city_ids"), F.sum("renters").alias("renters"))
        .where(F.col("city_ids") >= 2)
        .select("city", F.col("city_ids").cast("long"), F.col("renters").cast("long"))
    )


def renter_active_anomalies(renter: DataFrame) -> DataFrame:
    """Renters whose active flag is NULL or anything other than 0 and 1."""
    return renter.where(F.col("active").isNull() | ~F.col("active").isin(0, 1)).select("customer_id", "city", "active")


def renter_rental_share(rental: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all distinct rentals."""
    rentals = distinct_rentals(rental).select("rental_id", "customer_id")
    per_customer = rentals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    total = per_customer.agg(F.sum("rentals")).scalar()
    return (
        per_customer.withColumn("share", F.col("rentals").cast("double") / total.cast("double"))
        .where(F.col("share") >= F.lit(min_share))
        .select("customer_id", F.col("rentals").cast("long"), "share")
    )


# Expected-result SQL (DuckDB dialect) stating what each check returns, used by the tests.
REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = c.{cc})) AS BIGINT) AS missing_rows,
       CAST(COUNT(DISTINCT c.{cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = c.{cc})) AS BIGINT)
         AS missing_values
FROM {c} c WHERE c.{cc} IS NOT NULL"""
    for c, cc, p, pc in REFERENCES
)

HOUSING_TABLE_AUDIT_SQL = """
WITH ro AS (SELECT *, COUNT(*) OVER (PARTITION BY id) AS copies FROM rooms),
st AS (SELECT *, COUNT(*) OVER (PARTITION BY id) AS copies FROM students)
SELECT 'rooms' AS table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'id_duplicate' AS rule, COUNT(*) FILTER (WHERE copies > 1) AS violations FROM ro
  UNION ALL SELECT 'id_range', COUNT(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647) FROM ro
  UNION ALL SELECT 'name_null', COUNT(*) FILTER (WHERE name IS NULL) FROM ro
  UNION ALL SELECT 'name_length', COUNT(*) FILTER (WHERE length(name) > 255) FROM ro)
UNION ALL
SELECT 'students', rule, CAST(violations AS BIGINT) FROM (
  SELECT 'id_duplicate' AS rule, COUNT(*) FILTER (WHERE copies > 1) AS violations FROM st
  UNION ALL SELECT 'id_range', COUNT(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647) FROM st
  UNION ALL SELECT 'name_null', COUNT(*) FILTER (WHERE name IS NULL) FROM st
  UNION ALL SELECT 'name_length', COUNT(*) FILTER (WHERE length(name) > 255) FROM st
  UNION ALL SELECT 'sex_value', COUNT(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F')) FROM st
  UNION ALL SELECT 'room_range', COUNT(*) FILTER (WHERE room NOT BETWEEN -2147483648 AND 2147483647) FROM st
  UNION ALL SELECT 'room_unknown', COUNT(*) FILTER (
    WHERE room IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.id = st.room)) FROM st)
"""

LATE_RENTAL_ARRIVALS_SQL = """
WITH o AS (
  SELECT rental_id, rental_date, last_update,
         MAX(rental_date) OVER (ORDER BY last_update, rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM rental)
SELECT rental_id, rental_date, last_update,
       CAST((epoch_us(mx) - epoch_us(rental_date)) / 3600000000.0 AS DOUBLE) AS hours_behind
FROM o WHERE rental_date < mx - INTERVAL 7 DAY
"""

MULTI_CATEGORY_FILMS_SQL = """
SELECT f.film_id, f.title, CAST(COUNT(*) AS BIGINT) AS categories, list(c.name ORDER BY c.name) AS category_names
FROM film f JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY f.film_id, f.title
HAVING COUNT(*) >= 2
"""

ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, rental_id, customer_id, amount FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

DANGLING_RENTAL_COPIES_SQL = """
SELECT DISTINCT rental_id, inventory_id, customer_id, rental_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
"""

RENTAL_TIME_ANOMALIES_SQL = """
SELECT DISTINCT rental_id, rental_date, return_date,
       CAST((epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS DOUBLE) AS hours
FROM rental WHERE return_date < rental_date
"""

UNPAID_RENTALS_SQL = """
SELECT DISTINCT rental_id, customer_id, rental_date, return_date FROM rental r
WHERE return_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

NAMESAKE_ACTORS_SQL = """
SELECT first_name, last_name, CAST(COUNT(DISTINCT actor_id) AS BIGINT) AS actors,
       list(DISTINCT actor_id ORDER BY actor_id) AS actor_ids
FROM actor GROUP BY first_name, last_name HAVING COUNT(DISTINCT actor_id) >= 2
"""

CITY_NAMESAKES_SQL = """
SELECT city, CAST(COUNT(DISTINCT city_id) AS BIGINT) AS city_ids, CAST(COUNT(*) AS BIGINT) AS renters
FROM renter GROUP BY city HAVING COUNT(DISTINCT city_id) >= 2
"""

RENTER_ACTIVE_ANOMALIES_SQL = """
SELECT customer_id, city, active FROM renter WHERE active IS NULL OR active NOT IN (0, 1)
"""

RENTER_RENTAL_SHARE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id FROM rental),
c AS (SELECT customer_id, COUNT(*) AS n FROM r GROUP BY customer_id)
SELECT customer_id, CAST(n AS BIGINT) AS rentals, CAST(n AS DOUBLE) / (SELECT COUNT(*) FROM r) AS share
FROM c WHERE CAST(n AS DOUBLE) / (SELECT COUNT(*) FROM r) >= 0.01
"""
