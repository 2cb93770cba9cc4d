"""Film recommendations: what may be recommended, and how often it is then rented."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
from pyspark.sql import functions as F

from roomreel import jobs
from roomreel.plans.recommend import film_recommendations
from tests.conftest import data_root, duck

# Hits of a list that gives every renter the most rented films which they haven't had.
POPULAR_HITS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, film_id, rental_date FROM rental JOIN inventory USING (inventory_id)),
past AS (SELECT * FROM r WHERE rental_date < DATE '2024-10-01'),
later AS (SELECT DISTINCT customer_id, film_id FROM r WHERE rental_date >= DATE '2024-10-01'),
popular AS (SELECT film_id, COUNT(*) AS n FROM past GROUP BY film_id),
taken AS (SELECT DISTINCT customer_id, film_id FROM past),
best AS (SELECT c.customer_id, p.film_id, ROW_NUMBER() OVER (PARTITION BY c.customer_id ORDER BY p.n DESC, p.film_id) AS rank
         FROM (SELECT DISTINCT customer_id FROM past) c CROSS JOIN popular p
         WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.customer_id = c.customer_id AND t.film_id = p.film_id))
SELECT COUNT(*) FROM best JOIN later USING (customer_id, film_id) WHERE rank <= 10
"""
RECOMMENDED_HITS_SQL = """
SELECT COUNT(*) FROM got JOIN (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)
                               WHERE rental_date >= DATE '2024-10-01') USING (customer_id, film_id)
"""


def test_recommendations_are_new_and_get_rented(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = jobs.film_recommendations(spark, tables_dir).toPandas()
    con: duckdb.DuckDBPyConnection = duck(tables_dir)
    con.register("got", got)
    renters, films = con.execute("""SELECT COUNT(DISTINCT customer_id), COUNT(DISTINCT film_id) FROM rental
        JOIN inventory USING (inventory_id) WHERE rental_date < DATE '2024-10-01'""").fetchone()
    assert got.customer_id.nunique() == renters and not got.duplicated(["customer_id", "film_id"]).any()
    again = con.execute("""SELECT COUNT(*) FROM got JOIN (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory
        USING (inventory_id) WHERE rental_date < DATE '2024-10-01') USING (customer_id, film_id)""").fetchone()[0]
    assert again == 0
    # Everybody gets ten films, or all that are left.
    short = con.execute("""SELECT g.customer_id FROM (SELECT customer_id, COUNT(*) AS n, MAX(rank) AS last FROM got GROUP BY 1) g
        JOIN (SELECT customer_id, COUNT(DISTINCT film_id) AS had FROM rental JOIN inventory USING (inventory_id)
              WHERE rental_date < DATE '2024-10-01' GROUP BY 1) h USING (customer_id)
        WHERE n <> last OR n <> LEAST(10, ? - had)""", [films]).fetchall()
    assert not short
    hits, popular = (con.execute(sql).fetchone()[0] for sql in (RECOMMENDED_HITS_SQL, POPULAR_HITS_SQL))
    print("hits", hits, popular)
    assert hits >= 0.6 * popular


def test_two_tastes_are_told_apart(spark):
    """Made-up renters: even ones take films 0 to 19, odd ones 100 to 119; each took sixteen of them."""
    draw = random.Random(3)
    rows = [(c, film + (c % 2) * 100) for c in range(400) for film in draw.sample(range(20), 16)]
    rentals = spark.createDataFrame([(i, film, c, dt.datetime(2024, 1, 1)) for i, (c, film) in enumerate(rows)],
                                    "rental_id long, inventory_id long, customer_id long, rental_date timestamp_ntz")
    copies = spark.createDataFrame([(f, f) for f in [*range(20), *range(100, 120)]], "inventory_id long, film_id long")
    got = film_recommendations(rentals, copies, k=4)
    right = got.where((F.col("film_id") >= 100) == (F.col("customer_id") % 2 == 1)).count()
    assert got.count() == 1600 and right > 1300  # half of them by chance
    assert film_recommendations(rentals.limit(0), copies).count() == 0
