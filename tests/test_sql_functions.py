"""The SQL functions offered to caller SQL agree with the Column functions the reports use."""

from __future__ import annotations

import datetime as dt
import os

from roomreel import jobs
from roomreel.plans.batch import register_tables


def test_sql_age_and_hours_match(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    register_tables(spark, d)
    ages = {r.id: r.age_years for r in jobs.student_ages(spark, d, as_of=dt.date(2024, 2, 29)).collect()}
    sql_ages = {r.id: r.a for r in spark.sql("SELECT id, age_years(birthday, DATE'2024-02-29') AS a FROM students")
                .collect()}
    assert sql_ages == ages
    hours = {r.rental_id: r.hours for r in jobs.rental_hours(spark, d).collect()}
    sql_hours = {r.rental_id: r.h for r in spark.sql(
        "SELECT DISTINCT rental_id, elapsed_hours(rental_date, return_date) AS h FROM rental").collect()}
    assert sql_hours == hours
