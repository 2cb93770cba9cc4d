"""The rental mart: refreshes against one build, and against its definition in SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roomreel import jobs
from roomreel.sinks.rental_mart import RentalMart
from roomreel.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root, duck

RENTAL_MART_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental),
p AS (SELECT rental_id, COUNT(*) AS payments, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
n AS (SELECT fc.film_id, list_sort(list(c.name)) AS categories FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
      JOIN category c ON c.category_id = fc.category_id GROUP BY fc.film_id)
SELECT r.rental_id, CAST(date_trunc('month', r.rental_date) AS DATE), r.rental_date,
       (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0, r.customer_id, renter.city, i.store_id, i.film_id,
       f.title, COALESCE(n.categories, []), COALESCE(p.payments, 0), p.paid
FROM r LEFT JOIN renter ON renter.customer_id = r.customer_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN n ON n.film_id = f.film_id LEFT JOIN p ON p.rental_id = r.rental_id
"""


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_refreshes_equal_one_build(spark, scratch, name):
    tables_dir = os.path.join(data_root(), name)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such tables")
    t = Tables(spark, tables_dir)
    rental, payment = t.get("rental"), t.get("payment")
    # Payments come before, with and long after their rentals, and parts are delivered twice.
    for rentals, payments in (("rental_id % 3 = 0", "payment_id % 4 < 2"), ("rental_id % 3 < 2", "payment_id % 4 > 2"),
                              ("rental_id % 3 = 2", "payment_id % 4 > 0")):
        got = jobs.rental_mart(spark, tables_dir, f"{scratch}/mart", rental.where(rentals), payment.where(payments))
    expected = duck(tables_dir).execute(RENTAL_MART_SQL).fetchall()
    assert_same_rows(got.collect(), expected)
    assert_same_rows(jobs.rental_mart(spark, tables_dir).collect(), expected)


def test_refresh_writes_only_changed_months(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, tables_dir)
    rental, payment = t.get("rental"), t.get("payment")
    late = rental.where("rental_date >= '2023-03-05' AND rental_date < '2023-03-06'").select("rental_id").distinct()
    assert late.count()
    jobs.rental_mart(spark, tables_dir, f"{scratch}/mart", rental.join(late, "rental_id", "left_anti"), payment)
    mart = RentalMart(spark, f"{scratch}/mart")
    before = {e["month"]: e["version"] for e in mart._manifest()[1]}
    jobs.rental_mart(spark, tables_dir, f"{scratch}/mart", rental.join(late, "rental_id"), payment)
    after = {e["month"]: e["version"] for e in mart._manifest()[1]}
    changed = {str(month) for month in before if before[month] != after[month]}
    assert changed == {"2023-03-01", "None"}
    # The same deliveries again change nothing, not even the version.
    jobs.rental_mart(spark, tables_dir, f"{scratch}/mart", rental, payment)
    assert after == {e["month"]: e["version"] for e in mart._manifest()[1]}
    assert mart.rows().select(F.count("*"), F.countDistinct("rental_id")).first() == (rental.select("rental_id").distinct().count(),) * 2
