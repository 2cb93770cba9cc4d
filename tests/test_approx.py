"""Approximate statistics against exact answers computed by DuckDB, within their stated bounds."""

from __future__ import annotations

import math

import pytest

from roomreel import jobs
from tests.conftest import dataset_dirs, duck

ATTRIBUTED = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, customer_id, rental_date, return_date FROM rental),
names AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN category c ON c.category_id = fc.category_id
          JOIN film f ON f.film_id = fc.film_id)
SELECT r.*, names.name FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN names ON names.film_id = i.film_id
"""


@pytest.mark.parametrize("tables_dir", dataset_dirs())
def test_distinct_renters_within_five_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).sql(f"SELECT name, COUNT(DISTINCT customer_id) FROM ({ATTRIBUTED}) GROUP BY name")
                 .fetchall())
    got = {r.name: r.renters for r in jobs.approx_distinct_renters_by_category(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("tables_dir", dataset_dirs())
def test_hour_quantiles_rank_error(spark, tables_dir):
    rows = duck(tables_dir).sql(
        f"SELECT name, list((epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 ORDER BY 1) "
        f"FROM ({ATTRIBUTED}) WHERE return_date IS NOT NULL GROUP BY name").fetchall()
    exact = {name: sorted(values) for name, values in rows}
    got = {r.name: r for r in jobs.approx_rental_hours_quantiles(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for name, values in exact.items():
        n = len(values)
        assert got[name].rentals == n
        for q, value in ((0.5, got[name].p50_hours), (0.9, got[name].p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("tables_dir", dataset_dirs())
def test_top_films_bounds(spark, tables_dir):
    counts = dict(duck(tables_dir).sql(
        "SELECT i.film_id, COUNT(*) FROM (SELECT DISTINCT rental_id, inventory_id FROM rental) r "
        "JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.film_id: r.rentals_estimate for r in jobs.approx_top_films(spark, tables_dir).collect()}
    for film, n in counts.items():
        if n / total >= 0.001:
            assert film in got
        if n / total < 0.0008:
            assert film not in got
    assert all(abs(est - counts[f]) <= 0.0002 * total for f, est in got.items())


@pytest.mark.parametrize("tables_dir", dataset_dirs())
def test_monthly_active_renters(spark, tables_dir):
    exact = {m: (c, n) for m, c, n in duck(tables_dir).sql(
        "SELECT CAST(date_trunc('month', rental_date) AS DATE), COUNT(DISTINCT customer_id), COUNT(*) "
        "FROM (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental) GROUP BY 1").fetchall()}
    got = {r.month: (r.renters, r.rentals) for r in jobs.approx_monthly_active_renters(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for m, (c, n) in exact.items():
        assert got[m][1] == n and abs(got[m][0] - c) <= 0.05 * c
