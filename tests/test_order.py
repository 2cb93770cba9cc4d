"""Reports with a stated row order return their rows in that order."""

from __future__ import annotations

import pytest

from roomreel import jobs
from tests.conftest import dataset_dirs


def _non_increasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def _non_decreasing(values):
    return all(a <= b for a, b in zip(values, values[1:]))


@pytest.mark.parametrize("tables_dir", dataset_dirs())
def test_stated_orders(spark, tables_dir):
    assert _non_increasing([r.film_count for r in jobs.films_per_category(spark, tables_dir).collect()])
    assert _non_increasing([r.inactive_customers for r in jobs.renter_status_by_city(spark, tables_dir).collect()])
    assert _non_decreasing([r.id for r in jobs.room_occupancy(spark, tables_dir).collect()])
    assert _non_decreasing([r.film_id for r in jobs.unstocked_films(spark, tables_dir).collect()])
    assert _non_decreasing([r.city for r in jobs.top_category_by_city_hours(spark, tables_dir).collect()])
    actors = [(-r.appearance_number, r.first_name, r.last_name)
              for r in jobs.top_actors_in_category(spark, tables_dir).collect()]
    assert actors == sorted(actors)
