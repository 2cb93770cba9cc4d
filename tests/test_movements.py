"""Reports on moves, capacity, counters, returning renters and demand."""

from __future__ import annotations

import datetime as dt

import pytest

from roomreel import jobs
from roomreel.plans import movements
from tests.conftest import assert_same_rows, dataset_dirs, duck

CASES = {
    "room_overbooking": (jobs.room_overbooking, movements.ROOM_OVERBOOKING_SQL),
    "room_move_history": (jobs.room_move_history, movements.ROOM_MOVE_HISTORY_SQL),
    "store_staff_monthly_revenue": (jobs.store_staff_monthly_revenue, movements.STORE_STAFF_MONTHLY_REVENUE_SQL),
    "renter_retention": (jobs.renter_retention, movements.RENTER_RETENTION_SQL),
}


@pytest.mark.parametrize("tables_dir", dataset_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir).collect(), duck(tables_dir).sql(sql).fetchall())


def test_linked_accounts_match_sql(spark):
    smallest = next(folder for folder in dataset_dirs() if folder.endswith("sf0.001"))
    expected = duck(smallest).sql(movements.LINKED_RENTER_ACCOUNTS_SQL).fetchall()
    assert_same_rows(jobs.linked_renter_accounts(spark, smallest).collect(), expected)


def test_chain_of_accounts_is_one_group(spark):
    # Made-up accounts: 1-2-...-40 share an address and an e-mail in turn; the last three link nobody.
    rows = [(i, i // 2, f"Mail{(i + 1) // 2}@x.test" if i % 3 else f"mail{(i + 1) // 2}@X.test") for i in range(1, 41)]
    rows += [(50, 900, ""), (51, 901, ""), (52, None, None)]
    renter = spark.createDataFrame(rows, "customer_id long, address_id long, email string")
    found = sorted(map(tuple, movements.linked_renter_accounts(renter).collect()))
    assert found == [(i, 1, 40) for i in range(1, 41)]


def test_moves_over_gaps_copies_and_no_room(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(1, 7, day[0]), (1, 7, day[0]), (1, None, day[2]), (1, None, day[3]), (1, 7, day[4]), (2, 5, day[1])]
    listings = spark.createDataFrame(rows, "student_id long, room long, loaded_at timestamp_ntz")
    found = sorted(map(tuple, movements.room_move_history(listings).collect()), key=lambda r: r[1])
    assert found == [(1, day[2], day[0], 7, None), (1, day[4], day[3], None, 7)]


def test_closed_and_unknown_capacity(spark):
    rooms = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id long, name string")
    students = spark.createDataFrame([(i, room) for i, room in enumerate([1, 1, 1, 2, 3])], "id long, room long")
    capacity = spark.createDataFrame([(1, 2), (2, 0), (4, 5), (9, 1)], "room_id long, capacity int")
    found = sorted(tuple(r)[2:] for r in movements.room_overbooking(rooms, students, capacity).collect() if r["id"] != 3)
    assert found == [(0, 5, 0.0, 0), (1, 0, None, 1), (3, 2, 1.5, 1)]
    assert [tuple(r)[2:] for r in movements.room_overbooking(rooms, students, capacity).where("id = 3").collect()] == [
        (1, None, None, None)]


def test_forecast_is_the_mean_week_before_the_cutoff(spark):
    cutoff = dt.date(2024, 10, 7)
    last_week, after = dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 7)
    rows = [(i, last_week, 1) for i in range(6)] + [(0, last_week, 1), (90, after, 1), (91, last_week, 99)]
    rows += [(10 + i, last_week - dt.timedelta(weeks=i), 2) for i in range(60)]
    rental = spark.createDataFrame(rows, "rental_id long, rental_date timestamp_ntz, inventory_id long")
    inventory = spark.createDataFrame([(1, 1), (2, 2)], "inventory_id long, store_id long")
    found = sorted(map(tuple, movements.store_demand_forecast(rental, inventory, cutoff, 2).collect()))
    assert found == [(store, day, mean) for store, mean in ((1, 6.0), (2, 1.0)) for day in (cutoff, dt.date(2024, 10, 14))]
