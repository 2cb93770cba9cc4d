"""Hand-worked edge cases on tiny made-up tables: empty groups, namesakes, leap days, NULL hours, ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomreel.plans import housing, rental
from tests.conftest import assert_same_rows

T = dt.datetime
AS_OF = dt.date(2023, 2, 28)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows: room 4, category Empty and actor 4 have no children; actors 1 and 2 share a
    # name; two city ids are called Aden; rental 3 is never returned; payments 0.10 + 0.20 tie 0.30.
    mk = spark.createDataFrame
    return {
        "rooms": mk([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "id long, name string"),
        "students": mk([
            (1, "Ann", T(2000, 2, 28), "F", 1), (2, "Bob", T(2000, 2, 29), "M", 1),
            (3, "Cy", T(2003, 2, 28, 10), "M", 2), (4, "Di", T(1990, 12, 31), "M", 2),
            (5, "Eve", T(2010, 1, 1), "F", 3), (6, "Fay", None, None, None),
        ], "id long, name string, birthday timestamp_ntz, sex string, room long"),
        "category": mk([(1, "Children"), (2, "Drama"), (3, "Empty")], "category_id long, name string"),
        "film": mk([(1, "F1"), (2, "F2"), (3, "F3")], "film_id long, title string"),
        "film_category": mk([(1, 1), (2, 2), (3, 1)], "film_id long, category_id long"),
        "actor": mk([(1, "Al", "X"), (2, "Al", "X"), (3, "Bo", "Y"), (4, "Cy", "Z")],
                    "actor_id long, first_name string, last_name string"),
        "film_actor": mk([(1, 1), (1, 3), (2, 1), (3, 2)], "actor_id long, film_id long"),
        "inventory": mk([(10, 1), (20, 2)], "inventory_id long, film_id long"),
        "rental": mk([
            (1, T(2022, 1, 1), 10, 1, T(2022, 1, 1, 1, 30)), (2, T(2022, 1, 1), 20, 2, T(2022, 1, 1, 1, 30)),
            (3, T(2022, 1, 1), 10, 3, None), (4, T(2022, 1, 1), 20, 3, T(2022, 1, 3)),
            (5, T(2022, 1, 1), 10, 4, T(2022, 1, 2)), (5, T(2022, 1, 1), 10, 4, T(2022, 1, 2)),
        ], "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
           "return_date timestamp_ntz"),
        "payment": mk([(1, 1, Decimal("0.10")), (2, 1, Decimal("0.20")), (3, 2, Decimal("0.30")),
                       (3, 2, Decimal("0.30"))], "payment_id long, rental_id long, amount decimal(5,2)"),
        "renter": mk([(1, 1, "Aden", 1), (2, 2, "Aden", 0), (3, 3, "Ba-Ba", None), (4, 4, "alto", 1)],
                     "customer_id long, city_id long, city string, active int"),
    }


def test_housing_reports(tables):
    r, s = tables["rooms"], tables["students"]
    assert [tuple(x) for x in housing.room_occupancy(r, s).collect()] == [(1, "A", 2), (2, "B", 2), (3, "C", 1),
                                                                         (4, "D", 0)]
    assert [tuple(x) for x in housing.youngest_rooms(r, s, AS_OF).collect()] == [
        (3, "C", 13.0), (1, "A", 22.5), (2, "B", 25.5), (4, "D", None)]
    assert [tuple(x) for x in housing.widest_age_gap_rooms(r, s, AS_OF).collect()] == [
        (2, "B", 13), (1, "A", 1), (3, "C", 0)]
    assert_same_rows(housing.mixed_sex_rooms(r, s).collect(), [(1, "A")])
    assert_same_rows(housing.room_sex_breakdown(r, s).collect(),
                     [(1, "A", 1, 1, 0), (2, "B", 2, 0, 0), (3, "C", 0, 1, 0), (4, "D", 0, 0, 0)])


def test_student_ages_leap_day_and_time_of_day(tables):
    ages = {x.id: x.age_years for x in housing.student_ages(tables["students"], AS_OF).collect()}
    assert ages == {1: 23, 2: 22, 3: 19, 4: 32, 5: 13, 6: None}
    later = {x.id: x.age_years for x in housing.student_ages(tables["students"], dt.date(2023, 3, 1)).collect()}
    assert later[2] == 23
    future = {x.id: x.age_years for x in housing.student_ages(tables["students"], dt.date(2000, 1, 1)).collect()}
    assert future[5] == -10 and future[2] == 0


def test_rental_reports(tables):
    t = tables
    assert_same_rows(rental.films_per_category(t["category"], t["film_category"]).collect(),
                     [("Children", 2), ("Drama", 1), ("Empty", 0)])
    assert_same_rows(rental.most_rented_actors(t["actor"], t["film_actor"], t["film"], t["inventory"],
                                               t["rental"]).collect(),
                     [("Al", "X", 3), ("Al", "X", 3), ("Bo", "Y", 2), ("Cy", "Z", 0)])
    assert_same_rows(rental.top_revenue_category(t["payment"], t["rental"], t["inventory"], t["film"],
                                                 t["film_category"], t["category"]).collect(),
                     [("Children", Decimal("0.30")), ("Drama", Decimal("0.30"))])
    assert [tuple(x) for x in rental.unstocked_films(t["film"], t["inventory"]).collect()] == [(3, "F3")]
    assert [tuple(x) for x in rental.top_actors_in_category(t["actor"], t["film_actor"], t["film"],
                                                            t["film_category"], t["category"]).collect()] == [
        (1, "Al", "X", 2, 1), (2, "Al", "X", 1, 2)]
    assert_same_rows(rental.renter_status_by_city(t["renter"]).collect(),
                     [("Aden", 1, 1), ("Ba-Ba", 0, 0), ("alto", 1, 0)])
    assert [tuple(x) for x in rental.top_category_by_city_hours(
        t["renter"], t["rental"], t["inventory"], t["film"], t["film_category"], t["category"]).collect()] in (
        [("Aden", "Children", 1.5), ("Aden", "Drama", 1.5), ("Ba-Ba", "Children", None)],
        [("Aden", "Drama", 1.5), ("Aden", "Children", 1.5), ("Ba-Ba", "Children", None)])


def test_category_matrix_counts_each_rental_once(tables):
    t = tables
    got = rental.category_hours_by_city(t["renter"], t["rental"], t["inventory"], t["film"], t["film_category"],
                                        t["category"]).collect()
    assert_same_rows(got, [("Aden", "Children", 1.5, 1), ("Aden", "Drama", 1.5, 1), ("Ba-Ba", "Children", None, 1),
                           ("Ba-Ba", "Drama", 48.0, 1), ("alto", "Children", 24.0, 1)])


def test_unknown_revenue_ranks_first_and_films_without_copies_are_listed(tables):
    t = tables
    unknown = t["payment"].withColumn("amount", F.lit(None).cast("decimal(5,2)"))
    drama_only = t["film_category"].join(t["category"].where("name = 'Drama'"), "category_id", "left_semi")
    films = drama_only.join(t["inventory"], "film_id").select("inventory_id").distinct()
    others = t["rental"].join(films, "inventory_id", "left_anti").select("rental_id")
    mixed = unknown.join(others, "rental_id", "left_anti").unionByName(t["payment"].join(others, "rental_id", "left_semi"))
    got = rental.top_revenue_category(mixed, t["rental"], t["inventory"], t["film"], t["film_category"], t["category"])
    assert ("Drama", None) in [tuple(x) for x in got.collect()]
    gaps = {x.film_id: tuple(x)[2:] for x in rental.film_stock_gaps(t["film"], t["inventory"], t["rental"]).collect()}
    assert gaps[3] == (0, 0, None, None) and len(gaps) == t["film"].count()
